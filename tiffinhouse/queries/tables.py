"""One job per warehouse table, which refreshes the table and returns its rows.

Foreign keys are returned as natural keys; their surrogate keys stay internal to the warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.model import tables
from tiffinhouse.model.views import open_model
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.plans.refresh import refresh
from tiffinhouse.sources.api_window import ApiWindow
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.storage.spec import TableSpec
from tiffinhouse.storage.warehouse import Warehouse


def stg_bonus_ranks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the bonus programme's ranks, excluding those with no name or a negative measure."""
    return _refresh_and_read(tables.STG_BONUS_RANKS, spark, source_dir, warehouse_dir)


def stg_bonus_users(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the mapping from bonus accounts to order system users."""
    return _refresh_and_read(tables.STG_BONUS_USERS, spark, source_dir, warehouse_dir)


def stg_bonus_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the bonus system's complete events with their raw payloads."""
    return _refresh_and_read(tables.STG_BONUS_EVENTS, spark, source_dir, warehouse_dir)


def stg_restaurants(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest version of each restaurant document as a JSON string."""
    return _refresh_and_read(tables.STG_RESTAURANTS, spark, source_dir, warehouse_dir)


def stg_users(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest version of each user document as a JSON string."""
    return _refresh_and_read(tables.STG_USERS, spark, source_dir, warehouse_dir)


def stg_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest version of each order document as a JSON string."""
    return _refresh_and_read(tables.STG_ORDERS, spark, source_dir, warehouse_dir)


def stg_couriers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest record for every courier ever listed, as a JSON string."""
    return _refresh_and_read(tables.STG_COURIERS, spark, source_dir, warehouse_dir)


def stg_deliveries(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: ApiWindow | None = None,
) -> DataFrame:
    """Return the latest JSON record for each timestamped delivery. `window` limits the load."""
    return _refresh_and_read(
        tables.STG_DELIVERIES, spark, source_dir, warehouse_dir, window
    )


def dm_users(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return users whose latest document has a name and a login."""
    return _refresh_and_read(tables.DM_USERS, spark, source_dir, warehouse_dir)


def dm_restaurants(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return restaurants whose latest document has a name, valid from their last update."""
    return _refresh_and_read(tables.DM_RESTAURANTS, spark, source_dir, warehouse_dir)


def dm_timestamps(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return order timestamps at one-second granularity, with their calendar attributes."""
    return _refresh_and_read(tables.DM_TIMESTAMPS, spark, source_dir, warehouse_dir)


def dm_products(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the most recently seen version of each ordered product."""
    return _refresh_and_read(tables.DM_PRODUCTS, spark, source_dir, warehouse_dir)


def dm_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return orders with restaurant, user and timestamp surrogate keys resolved to natural keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh(warehouse, Sources.in_folder(spark, source_dir), [tables.DM_ORDERS])
    foreign_keys = (tables.RESTAURANT_FK, tables.USER_FK, tables.TIMESTAMP_FK)
    orders = warehouse.read(tables.DM_ORDERS).drop(*(fk.key for fk in foreign_keys))
    for fk in foreign_keys:
        parent = warehouse.read(fk.parent).select(
            F.col("id").alias(fk.surrogate), F.col(fk.parent_key).alias(fk.key)
        )
        orders = lookup_join(orders, parent, fk.surrogate).drop(fk.surrogate)
    return orders


def fct_product_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return sales per product and non-cancelled order, with bonus points spent and earned."""
    return _refresh_and_read(tables.FCT_PRODUCT_SALES, spark, source_dir, warehouse_dir)


def dm_couriers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return couriers whose latest record has a name."""
    return _refresh_and_read(tables.DM_COURIERS, spark, source_dir, warehouse_dir)


def dm_deliveries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return deliveries with an address and a matching courier, order and timestamp."""
    return _refresh_and_read(tables.DM_DELIVERIES, spark, source_dir, warehouse_dir)


def fct_deliveries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the rating, order value and tip of each delivery in the model."""
    return _refresh_and_read(tables.FCT_DELIVERIES, spark, source_dir, warehouse_dir)


def settlement_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the amount owed to each restaurant per day.

    With `warehouse_dir`, refresh that warehouse and build the mart from its stored model and pay
    terms. Otherwise, compute the mart directly from the extracts without storing other tables.
    """
    if warehouse_dir:
        return _refresh_and_read(
            tables.SETTLEMENT_REPORT, spark, source_dir, warehouse_dir
        )
    return _write_and_read_back(
        tables.SETTLEMENT_REPORT, open_model(spark, source_dir).settlement
    )


def courier_ledger(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the amount owed per courier and month, excluding rows that fail a ledger constraint.

    `warehouse_dir` behaves as in `settlement_report`.
    """
    if warehouse_dir:
        return _refresh_and_read(
            tables.COURIER_LEDGER, spark, source_dir, warehouse_dir
        )
    return _write_and_read_back(
        tables.COURIER_LEDGER, open_model(spark, source_dir).courier_months
    )


def _write_and_read_back(spec: TableSpec, rows: DataFrame) -> DataFrame:
    warehouse = Warehouse(rows.sparkSession)
    warehouse.table(spec).replace(rows)
    return warehouse.read(spec)


def _refresh_and_read(
    spec: TableSpec,
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    window: ApiWindow | None = None,
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    refresh(warehouse, Sources.in_folder(spark, source_dir), [spec], window=window)
    return warehouse.read(spec).drop(*(fk.surrogate for fk in spec.links))
