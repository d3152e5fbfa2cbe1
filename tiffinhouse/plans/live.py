"""Ingestion directly from the three source systems instead of from extracts.

The two databases are read incrementally from the saved cursors. The courier system has no change
feed, so it is polled at most once a day, with a lookback window before the last date covered.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame

from tiffinhouse.model.tables import ALL_TABLES, STG_COURIERS, STG_DELIVERIES
from tiffinhouse.plans.refresh import refresh
from tiffinhouse.plans.staging import CURSOR_LOADS, stage_couriers, stage_deliveries
from tiffinhouse.runtime.files import Directory
from tiffinhouse.sources import schemas
from tiffinhouse.sources.api_window import ApiWindow
from tiffinhouse.sources.cursor_scans import (
    INITIAL_CURSOR_ID,
    INITIAL_CURSOR_TS,
    LAST_ID_KEY,
    LAST_TS_KEY,
)
from tiffinhouse.sources.databases import (
    DocumentDatabase,
    RelationalDatabase,
    as_read_log,
)
from tiffinhouse.sources.extracts import API_TABLES, Sources
from tiffinhouse.sources.paged_api import HttpEndpoint, PagedApi, append_api_snapshot
from tiffinhouse.storage.spec import TableSpec
from tiffinhouse.storage.warehouse import Warehouse

# Number of days after an order during which its rating and tip can still be updated.
LOOKBACK_DAYS = 21

COVERED_UNTIL_KEY = "covered_until"

# Table and collection names in the source systems, keyed by source name.
BONUS_TABLES = {
    "bonus_ranks": "ranks",
    "bonus_users": "users",
    "bonus_outbox": "outbox",
}
COLLECTIONS = {
    "restaurant_docs": "restaurants",
    "user_docs": "users",
    "order_docs": "orders",
}


@dataclass(frozen=True)
class SourceSystems:
    """Connections to the bonus system, the order system, and the two courier API endpoints."""

    bonus: RelationalDatabase
    orders: DocumentDatabase
    couriers: PagedApi
    deliveries: PagedApi

    @classmethod
    def from_settings(cls, settings: dict[str, dict[str, Any]]) -> "SourceSystems":
        """Build the connections from the settings of each database and each `HttpEndpoint`."""
        apis = (
            PagedApi(HttpEndpoint(**settings[name]))
            for name in ("couriers", "deliveries")
        )
        bonus = RelationalDatabase(**settings["bonus"])
        return cls(bonus, DocumentDatabase(**settings["orders"]), *apis)


def refresh_from_systems(
    warehouse: Warehouse,
    systems: SourceSystems,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    tables: Iterable[TableSpec] = ALL_TABLES,
) -> dict[TableSpec, int]:
    """Run the daily poll of the courier system, then `refresh` from the live source systems."""
    courier_count = poll_couriers(warehouse, systems.couriers, run_date)
    delivery_count = poll_deliveries(
        warehouse, systems.deliveries, run_date, lookback_days, True
    )
    row_counts = refresh(warehouse, read_live_sources(warehouse, systems), tables)
    return row_counts | {STG_COURIERS: courier_count, STG_DELIVERIES: delivery_count}


def poll_couriers(warehouse: Warehouse, api: PagedApi, run_date: date) -> int:
    """Fetch and stage the full courier list, and return the record count."""
    return _poll(warehouse, "courier_records", stage_couriers, run_date, lambda _: api)


def poll_deliveries(
    warehouse: Warehouse,
    api: PagedApi,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    open_ended: bool = False,
) -> int:
    """Fetch and stage deliveries ordered before `run_date`, or with no end date if `open_ended`.

    The first poll has no start date. Later polls start `lookback_days` before the last date
    covered, which backfills missed runs and picks up late updates. Returns the record count.
    """

    def build_request(covered_until: date | None) -> PagedApi:
        start = covered_until and covered_until - timedelta(lookback_days)
        return api.asking(
            ApiWindow(start, None if open_ended else run_date).parameters()
        )

    return _poll(
        warehouse, "delivery_records", stage_deliveries, run_date, build_request
    )


def read_polled_records(warehouse: Warehouse) -> Sources:
    """Return the read logs of all polls so far. `read_at` holds each poll's run date."""
    return Sources.in_folder(warehouse.spark, _get_read_log_dir(warehouse).path)


def read_live_sources(warehouse: Warehouse, systems: SourceSystems) -> Sources:
    """Return the database rows after the saved cursors, and courier data as of the last poll."""
    spark = warehouse.spark
    polled = read_polled_records(warehouse)
    staging_specs = {load.source: spec for spec, load in CURSOR_LOADS.items()}

    def read_source(name: str, _whole: bool) -> DataFrame:
        if name in API_TABLES:
            return polled[name]
        cursor = warehouse.cursors.get(staging_specs[name].name)
        schema = schemas.SOURCE_SCHEMAS[name]
        if name in BONUS_TABLES:
            last_id = cursor.get(LAST_ID_KEY, INITIAL_CURSOR_ID)
            return systems.bonus.read(spark, BONUS_TABLES[name], schema, last_id)
        fields = {
            field: dtype
            for field, dtype in schema.items()
            if field not in schemas.READ_LOG_COLUMNS
        }
        last_ts = cursor.get(LAST_TS_KEY, INITIAL_CURSOR_TS)
        return as_read_log(
            systems.orders.read(spark, COLLECTIONS[name], fields, last_ts)
        )

    return Sources(read_source)


def _poll(
    warehouse: Warehouse,
    log_name: str,
    stage: Callable[[Warehouse, Sources], int],
    run_date: date,
    build_request: Callable[[date | None], PagedApi],
) -> int:
    """Fetch and stage API records, unless `run_date` is already covered.

    The cursor is saved last, so if a page fails, the next run requests the same records again.
    """
    workflow = f"poll_{log_name}"
    saved_date = warehouse.cursors.get(workflow).get(COVERED_UNTIL_KEY)
    covered_until = saved_date and date.fromisoformat(saved_date)
    if covered_until and covered_until >= run_date:
        return 0
    path = _get_read_log_dir(warehouse).path_of(f"{log_name}.parquet")
    append_api_snapshot(warehouse.spark, build_request(covered_until), path, run_date)
    record_count = stage(warehouse, read_polled_records(warehouse))
    warehouse.cursors.save(workflow, {COVERED_UNTIL_KEY: run_date.isoformat()})
    return record_count


def _get_read_log_dir(warehouse: Warehouse) -> Directory:
    log_dir = Directory(warehouse.spark, f"{warehouse.path}/landing")
    for name in API_TABLES:
        log_dir.make_folder(f"{name}.parquet")
    return log_dir
