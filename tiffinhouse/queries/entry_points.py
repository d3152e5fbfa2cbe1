"""Entry points for scheduled jobs. Each loads a group of tables and returns its control totals."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.times import timestamp_literal
from tiffinhouse.model import tables
from tiffinhouse.operators.joins import union_all
from tiffinhouse.plans.controls import (
    control_sum,
    count,
    get_mart_totals,
    get_table_totals,
)
from tiffinhouse.plans.refresh import refresh
from tiffinhouse.sources.api_window import ApiWindow
from tiffinhouse.sources.cursor_scans import (
    INITIAL_CURSOR_ID,
    INITIAL_CURSOR_TS,
    LAST_ID_KEY,
    LAST_TS_KEY,
    RECORDS_READ_KEY,
)
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.storage.spec import TableSpec
from tiffinhouse.storage.table import Snapshot
from tiffinhouse.storage.warehouse import Warehouse

# Maps each model table to the staging table with one row per accepted or quarantined model row.
_STAGING_TABLE_BY_MODEL_TABLE = {
    tables.DM_USERS: tables.STG_USERS,
    tables.DM_RESTAURANTS: tables.STG_RESTAURANTS,
    tables.DM_TIMESTAMPS: tables.STG_ORDERS,
    tables.DM_ORDERS: tables.STG_ORDERS,
    tables.DM_COURIERS: tables.STG_COURIERS,
    tables.DM_DELIVERIES: tables.STG_DELIVERIES,
    tables.FCT_DELIVERIES: tables.STG_DELIVERIES,
}


def load_bonus_system(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Stage new ranks, accounts and events. Return stored and rejected row counts and cursors."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh(
        warehouse,
        Sources.in_folder(spark, source_dir),
        tables.BONUS_STAGING_TABLES,
        limit=limit,
    )

    def get_metrics(table: Snapshot) -> dict[str, Column]:
        last_id = warehouse.cursors.get(table.spec.name).get(
            LAST_ID_KEY, INITIAL_CURSOR_ID
        )
        return {
            "refused_rows": count(table.held_count),
            "last_loaded_id": count(last_id),
        }

    return get_table_totals(warehouse, tables.BONUS_STAGING_TABLES, get_metrics)


def load_order_system(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Stage changed restaurants, users and orders. Return read and stored counts and cursors."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = Sources.in_folder(spark, source_dir)
    documents_read = refresh(
        warehouse, sources, tables.ORDER_STAGING_TABLES, limit=limit
    )

    def get_metrics(table: Snapshot) -> dict[str, Column]:
        last_ts = timestamp_literal(
            warehouse.cursors.get(table.spec.name).get(LAST_TS_KEY, INITIAL_CURSOR_TS)
        )
        return {
            "documents_read": count(documents_read[table.spec]),
            "last_loaded_ts": last_ts,
        }

    totals = get_table_totals(warehouse, tables.ORDER_STAGING_TABLES, get_metrics)
    return totals.select(
        "table_name", "documents_read", "stored_rows", "last_loaded_ts"
    )


def load_delivery_system(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_run: date | None = None,
    last_run: date | None = None,
) -> DataFrame:
    """Stage couriers, and deliveries for a range of weekly Monday runs (all weeks by default).

    The returned counts cover every record in the read logs, except the latest records of
    deliveries that no run has requested yet.
    """
    if (first_run is None) != (last_run is None):
        raise ValueError("give both first_run and last_run, or neither")
    warehouse = Warehouse(spark, warehouse_dir)
    sources = Sources.in_folder(spark, source_dir)
    window = ApiWindow.for_runs(first_run, last_run) if first_run else None
    refresh(warehouse, sources, tables.DELIVERY_STAGING_TABLES, window=window)

    def get_read_count(spec: TableSpec) -> int:
        return warehouse.cursors.get(spec.name).get(RECORDS_READ_KEY, 0)

    deliveries_read = get_read_count(
        tables.DELIVERY_INBOX if window else tables.STG_DELIVERIES
    )
    if window:
        inbox, staged = map(
            warehouse.read, (tables.DELIVERY_INBOX, tables.STG_DELIVERIES)
        )
        deliveries_read -= inbox.join(staged, "read_seq", "anti").count()
    read_counts = get_read_count(tables.STG_COURIERS), deliveries_read
    return union_all(
        _reconcile_record_counts(warehouse, *pair)
        for pair in zip(tables.DELIVERY_STAGING_TABLES, read_counts)
    )


def build_order_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the sales model. Return stored and quarantined row counts and control sums."""
    warehouse = _get_refreshed_warehouse(
        spark, source_dir, warehouse_dir, tables.ORDER_MODEL_TABLES
    )
    amount_columns = {
        tables.DM_PRODUCTS: "product_price",
        tables.FCT_PRODUCT_SALES: "total_sum",
    }

    def get_metrics(table: Snapshot) -> dict[str, Column]:
        total = control_sum(table, amount_columns.get(table.spec))
        return {"held_back": _quarantined_count(warehouse, table), "control_sum": total}

    return get_table_totals(warehouse, tables.ORDER_MODEL_TABLES, get_metrics)


def build_delivery_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the delivery model. Return stored and quarantined row counts and control sums."""
    warehouse = _get_refreshed_warehouse(
        spark, source_dir, warehouse_dir, tables.DELIVERY_MODEL_TABLES
    )

    def get_metrics(table: Snapshot) -> dict[str, Column]:
        sums = {
            "control_sum": control_sum(table, "sum"),
            "tips_sum": control_sum(table, "tip_sum"),
        }
        return {"held_back": _quarantined_count(warehouse, table), **sums}

    return get_table_totals(warehouse, tables.DELIVERY_MODEL_TABLES, get_metrics)


def refresh_marts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the model and both downstream marts. Return each mart's monthly totals."""
    return get_mart_totals(
        _get_refreshed_warehouse(spark, source_dir, warehouse_dir, tables.MART_TABLES)
    )


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
    rebuild: bool = False,
) -> DataFrame:
    """Load every table, from the sources to the marts. Return row counts and control sums.

    With `strict`, an invalid row fails its table's load instead of being quarantined. With
    `rebuild`, the model and the marts are fully recomputed from staging.
    """
    warehouse = Warehouse(spark, warehouse_dir, strict=strict)
    refresh(warehouse, Sources.in_folder(spark, source_dir), rebuild=rebuild)

    def get_metrics(table: Snapshot) -> dict[str, Column]:
        return {
            "control_sum": control_sum(
                table, tables.CONTROL_TOTAL_COLUMNS.get(table.spec)
            )
        }

    return get_table_totals(warehouse, tables.PUBLISHED_TABLES, get_metrics)


def _get_refreshed_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    specs: Iterable[TableSpec],
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    refresh(warehouse, Sources.in_folder(spark, source_dir), specs)
    return warehouse


def _quarantined_count(warehouse: Warehouse, table: Snapshot) -> Column:
    if table.spec not in _STAGING_TABLE_BY_MODEL_TABLE:
        return count(None)
    staged = warehouse.table(_STAGING_TABLE_BY_MODEL_TABLE[table.spec]).snapshot()
    return count(staged.accepted_count - table.accepted_count)


def _reconcile_record_counts(
    warehouse: Warehouse, spec: TableSpec, records_read: int
) -> DataFrame:
    """Break down the distinct records read into stored, quarantined and superseded counts."""
    table = warehouse.table(spec).snapshot()
    return table.held().agg(
        F.lit(spec.name).alias("table_name"),
        count(records_read).alias("records_read"),
        F.count_if(F.col("object_id").isNull()).alias("keyless_records"),
        count(records_read - table.held_count - table.accepted_count).alias(
            "superseded_records"
        ),
        F.count("object_id").alias("undated_records"),
        count(table.accepted_count).alias("stored_rows"),
    )
