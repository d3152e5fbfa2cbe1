"""Streaming loads for the core warehouse tables.

Each micro-batch is staged, then propagated by the same incremental loads as a batch refresh.
Dimensions that a job does not load are read as stored. Rows with a late-arriving dimension are
resolved by the first micro-batch after that dimension is refreshed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tiffinhouse.model import staging, tables
from tiffinhouse.plans.refresh import load_downstream_tables
from tiffinhouse.sources.cursor_scans import document_in_scope, id_in_scope
from tiffinhouse.storage.spec import TableSpec
from tiffinhouse.storage.warehouse import Warehouse
from tiffinhouse.streaming.sink import for_each_batch

DELIVERY_TABLES = (tables.DM_DELIVERIES, tables.FCT_DELIVERIES)
SETTLEMENT_TABLES = (
    tables.PARSED_ORDERS,
    tables.PARSED_PAYMENTS,
    tables.DM_TIMESTAMPS,
    tables.DM_ORDERS,
    tables.FCT_PRODUCT_SALES,
    tables.SETTLEMENT_REPORT,
)


def keep_staged_events(warehouse: Warehouse, outbox: DataFrame) -> DataStreamWriter:
    """Write each bonus event to staging exactly once."""

    def process_batch(events_df: DataFrame) -> None:
        warehouse.table(tables.STG_BONUS_EVENTS).upsert(staging.event_rows(events_df))

    return for_each_batch(
        warehouse, "staged_events", process_batch, outbox.where(id_in_scope())
    )


def keep_delivery_facts(warehouse: Warehouse, records: DataFrame) -> DataStreamWriter:
    """Build facts from raw delivery records. An invalid revision deletes the previous fact."""
    return _build_delivery_writer(warehouse, "delivery_facts", records, DELIVERY_TABLES)


def keep_courier_ledger(warehouse: Warehouse, records: DataFrame) -> DataStreamWriter:
    """Load facts like `keep_delivery_facts` and recompute each affected courier-month."""
    target_tables = (*DELIVERY_TABLES, tables.COURIER_LEDGER)
    return _build_delivery_writer(warehouse, "courier_ledger", records, target_tables)


def keep_settlement_report(
    warehouse: Warehouse, order_docs: DataFrame, outbox: DataFrame
) -> DataStreamWriter:
    """Update settlements from orders and payments. The first to arrive is stored until matched."""

    def process_batch(documents_df: DataFrame, events_df: DataFrame) -> None:
        staging_batches = {
            tables.STG_ORDERS: staging.document_rows(documents_df),
            tables.STG_BONUS_EVENTS: staging.event_rows(events_df),
        }
        load_downstream_tables(warehouse, SETTLEMENT_TABLES, staging_batches)

    streams = order_docs.where(document_in_scope()), outbox.where(id_in_scope())
    return for_each_batch(warehouse, "settlement_report", process_batch, *streams)


def _build_delivery_writer(
    warehouse: Warehouse,
    job_name: str,
    records: DataFrame,
    target_tables: Sequence[TableSpec],
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame) -> None:
        staged_df = staging.delivery_rows(batch_df, micro_batch=True)
        load_downstream_tables(
            warehouse, target_tables, {tables.STG_DELIVERIES: staged_df}
        )

    return for_each_batch(warehouse, job_name, process_batch, records)
