"""Loads from the source systems into staging.

Data is written before the cursor is saved. If a run fails between the two steps, the next run
reprocesses the same batch, which is safe because the write is idempotent.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.model import staging, tables
from tiffinhouse.operators.constraints import ERRORS_COLUMN
from tiffinhouse.operators.joins import union_all
from tiffinhouse.sources.api_window import ApiWindow
from tiffinhouse.sources.cursor_scans import (
    Batch,
    next_by_id,
    next_batch_by_read_position,
    next_by_time,
)
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.storage.scope import day_column_name
from tiffinhouse.storage.spec import TableSpec
from tiffinhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CursorLoad:
    """A source table, with the functions that read its next batch and convert it to staging rows."""

    source: str
    scan: Callable[..., Batch]
    to_rows: Callable[[DataFrame], DataFrame]


CURSOR_LOADS = {
    tables.STG_BONUS_RANKS: CursorLoad("bonus_ranks", next_by_id, staging.rank_rows),
    tables.STG_BONUS_USERS: CursorLoad("bonus_users", next_by_id, staging.account_rows),
    tables.STG_BONUS_EVENTS: CursorLoad("bonus_outbox", next_by_id, staging.event_rows),
    tables.STG_RESTAURANTS: CursorLoad(
        "restaurant_docs", next_by_time, staging.document_rows
    ),
    tables.STG_USERS: CursorLoad("user_docs", next_by_time, staging.document_rows),
    tables.STG_ORDERS: CursorLoad("order_docs", next_by_time, staging.document_rows),
}


def stage_by_cursor(
    warehouse: Warehouse, sources: Sources, spec: TableSpec, limit: int | None = None
) -> int:
    """Stage the rows after the table's cursor, up to `limit`, and return the number read.

    Rejected rows are quarantined and do not prevent the cursor from advancing.
    """
    batch = write_next_batch(warehouse, sources, spec, limit)
    return _advance_cursor(warehouse, spec.name, batch)


def write_next_batch(
    warehouse: Warehouse, sources: Sources, spec: TableSpec, limit: int | None = None
) -> Batch:
    """Upsert the next batch without advancing the cursor (the first step of `stage_by_cursor`)."""
    load = CURSOR_LOADS[spec]
    batch = load.scan(
        sources.whole(load.source), warehouse.cursors.get(spec.name), limit
    )
    if batch.size:
        warehouse.table(spec).upsert(load.to_rows(batch.rows))
    return batch


def stage_couriers(warehouse: Warehouse, sources: Sources) -> int:
    """Stage new snapshots of the courier list. Couriers removed from the source are retained."""
    records = sources["courier_records"]
    return _stage_records(warehouse, tables.STG_COURIERS, records, staging.courier_rows)


def stage_deliveries(
    warehouse: Warehouse, sources: Sources, window: ApiWindow | None = None
) -> int:
    """Stage new delivery records, optionally limited to deliveries ordered within `window`.

    Windowed loads parse each record once into an inbox table. Each window then incrementally reads
    the inbox records in its time range, along with the quarantined records.
    """
    spec = tables.DELIVERY_INBOX if window else tables.STG_DELIVERIES
    record_count = _stage_records(
        warehouse, spec, sources["delivery_records"], staging.delivery_rows
    )
    if window:
        _stage_window(warehouse, window)
    return record_count


def _stage_records(
    warehouse: Warehouse,
    spec: TableSpec,
    records: DataFrame,
    to_rows: Callable[[DataFrame], DataFrame],
) -> int:
    batch = next_batch_by_read_position(records, warehouse.cursors.get(spec.name))
    if batch.size:
        warehouse.table(spec).upsert(to_rows(batch.rows))
    return _advance_cursor(warehouse, spec.name, batch)


def _stage_window(warehouse: Warehouse, window: ApiWindow) -> None:
    source = tables.DELIVERY_INBOX
    target = tables.STG_DELIVERIES
    workflow = f"{target.name}_{window.start}_{window.end}"
    inbox = warehouse.table(source).snapshot()
    cursor = warehouse.cursors.get(workflow)
    pending = inbox.since(cursor[source.name]) if cursor else inbox
    if pending.loads:
        window_rows = pending.accepted(
            lambda df: df.where(window.holds(F.col(day_column_name("order_ts"))))
        )
        updates = union_all(
            [window_rows.withColumn(ERRORS_COLUMN, F.lit("")), pending.held()]
        )
        warehouse.table(target).upsert(updates)
        warehouse.cursors.save(workflow, {source.name: inbox.seq})


def _advance_cursor(warehouse: Warehouse, workflow: str, batch: Batch) -> int:
    if batch.size:
        warehouse.cursors.save(workflow, batch.cursor)
    log.info("%s: read %d rows, cursor at %s", workflow, batch.size, batch.cursor)
    return batch.size
