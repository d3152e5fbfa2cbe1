"""Streaming jobs that replay full extracts into a new warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.model import tables
from tiffinhouse.model.dimensions import build_product_dimension
from tiffinhouse.model.views import DerivedModel
from tiffinhouse.plans.refresh import refresh
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.storage.spec import TableSpec
from tiffinhouse.storage.warehouse import Warehouse
from tiffinhouse.streaming import loads, monitors
from tiffinhouse.streaming.files import replay_in_batches

_DELIVERY_PARENT_TABLES = (tables.DM_COURIERS, tables.DM_ORDERS, tables.DM_TIMESTAMPS)


def stream_bonus_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the bonus outbox and return each complete event exactly once."""
    warehouse = _replay_stream(
        spark, source_dir, loads.keep_staged_events, "bonus_outbox"
    )
    return warehouse.read(tables.STG_BONUS_EVENTS)


def stream_order_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each order."""
    warehouse = _replay_stream(
        spark, source_dir, monitors.keep_current_orders, "order_docs"
    )
    return warehouse.read(monitors.CURRENT_ORDERS)


def stream_order_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate each restaurant's orders in 15-minute windows."""
    warehouse = _replay_stream(
        spark, source_dir, monitors.keep_order_intake, "order_docs"
    )
    return warehouse.read(monitors.ORDER_INTAKE)


def stream_order_payment_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each order to the bonus transactions recorded for it within the time limit."""
    job = monitors.keep_payment_matches
    warehouse = _replay_stream(spark, source_dir, job, "order_docs", "bonus_outbox")
    return warehouse.read(monitors.PAYMENT_MATCHES)


def stream_bonus_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest state of each bonus account."""
    warehouse = _replay_stream(
        spark, source_dir, monitors.keep_bonus_accounts, "bonus_outbox"
    )
    return warehouse.read(monitors.BONUS_ACCOUNTS)


def stream_delivery_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the delivery facts, joined to preloaded dimensions."""
    job = loads.keep_delivery_facts
    warehouse = _replay_stream(
        spark, source_dir, job, "delivery_records", loaded=_DELIVERY_PARENT_TABLES
    )
    surrogate_keys = (fk.surrogate for fk in tables.FCT_DELIVERIES.links)
    return warehouse.read(tables.FCT_DELIVERIES).drop("id", *surrogate_keys)


def stream_courier_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each courier's monthly earnings using preloaded dimensions."""
    job = loads.keep_courier_ledger
    warehouse = _replay_stream(
        spark, source_dir, job, "delivery_records", loaded=_DELIVERY_PARENT_TABLES
    )
    return warehouse.read(tables.COURIER_LEDGER).drop(
        "id", "courier_name", "order_processing_fee"
    )


def stream_settlement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute settlement amounts using preloaded restaurant, user and product dimensions."""
    warehouse = Warehouse(spark)
    sources = Sources.in_folder(spark, source_dir)
    refresh(warehouse, sources, [tables.DM_RESTAURANTS, tables.DM_USERS])
    # Build the product dimension directly from the extract, so that the stream stages the orders.
    product_observations = DerivedModel(sources).sightings_alone
    product_dim = build_product_dimension(
        product_observations, warehouse.read(tables.DM_RESTAURANTS)
    )
    warehouse.table(tables.DM_PRODUCTS).replace(product_dim)

    replay_in_batches(
        warehouse, sources, loads.keep_settlement_report, "order_docs", "bonus_outbox"
    )
    return warehouse.read(tables.SETTLEMENT_REPORT).drop("restaurant_name")


def _replay_stream(
    spark: SparkSession,
    source_dir: str,
    job: Callable,
    *streamed: str,
    loaded: tuple[TableSpec, ...] = (),
) -> Warehouse:
    warehouse = Warehouse(spark)
    sources = Sources.in_folder(spark, source_dir)
    refresh(warehouse, sources, loaded)
    replay_in_batches(warehouse, sources, job, *streamed)
    return warehouse
