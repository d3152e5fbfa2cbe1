"""Change history for attributes that the dimensions overwrite (SCD Type 1)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.predicates import all_not_null
from tiffinhouse.functions.times import timestamp_literal
from tiffinhouse.model.dimensions import OPEN_END_TS, PRODUCT_VERSION_COLUMNS
from tiffinhouse.model.documents import get_latest_orders
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.running import aggregate_as_of
from tiffinhouse.operators.surrogates import with_row_number
from tiffinhouse.operators.versions import latest
from tiffinhouse.runtime.scratch import materialize
from tiffinhouse.sources.extracts import Sources


def product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's (name, price, restaurant) versions, numbered in first-seen order."""
    fields = [
        F.col(f"order_items.{name}").alias(name) for name in ("id", "name", "price")
    ]
    sorted_items = F.sort_array(F.arrays_zip(*fields)).alias("shown")
    # `array_distinct` is quadratic on structs, so deduplicate by comparing adjacent sorted items.
    distinct_items = F.filter(
        "shown", lambda item, i: ~item.eqNullSafe(F.get("shown", i + 1))
    )
    order_docs = Sources.in_folder(spark, source_dir)["order_docs"]
    product_observations = get_latest_orders(
        order_docs, "restaurant_key", sorted_items
    ).select(
        F.inline(distinct_items).alias("product_key", "product_name", "product_price"),
        "restaurant_key",
        "update_ts",
    )
    versions = (
        product_observations.dropna()
        .groupBy(*PRODUCT_VERSION_COLUMNS)
        .agg(
            F.min("update_ts").alias("first_seen"),
            F.max("update_ts").alias("last_seen"),
            F.count("*").alias("orders_count"),
        )
    )
    # Number rows globally to avoid skew: a product with many versions can then span many tasks.
    sort_columns = [
        "product_key",
        "first_seen",
        "product_price",
        "product_name",
        "restaurant_key",
    ]
    numbered = with_row_number(versions, sort_columns, "number")
    offsets = numbered.groupBy("product_key").agg(F.min("number").alias("first"))
    version_no = (F.col("number") - F.col("first") + 1).cast("int").alias("version_no")
    return lookup_join(numbered, offsets, "product_key").select(
        "product_key",
        version_no,
        *PRODUCT_VERSION_COLUMNS[1:],
        "first_seen",
        "last_seen",
        "orders_count",
    )


def restaurant_name_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of restaurant names with contiguous validity periods."""
    key = ["restaurant_key"]
    time_column = "active_from"
    versions = Sources.in_folder(spark, source_dir)["restaurant_docs"].select(
        F.col("_id").alias("restaurant_key"),
        F.col("update_ts").alias(time_column),
        F.col("name").alias("restaurant_name"),
        "read_seq",
    )
    versions = versions.where(all_not_null(*versions.columns))
    names = latest(versions, [*key, time_column], ["read_seq"]).drop("read_seq")

    previous_names = names.withColumn(
        "before", F.struct(time_column, "restaurant_name")
    )
    with_previous = aggregate_as_of(
        names, previous_names, key, time_column, {"before": F.max}, inclusive=False
    )
    name_changed = ~F.col("before.restaurant_name").eqNullSafe(F.col("restaurant_name"))
    period_starts = materialize(with_previous.where(name_changed).drop("before"))

    next_starts = period_starts.withColumn("next", F.col(time_column))
    periods = aggregate_as_of(
        period_starts,
        next_starts,
        key,
        time_column,
        {"next": F.min},
        inclusive=False,
        backwards=True,
    )
    return periods.select(
        *key,
        time_column,
        F.coalesce("next", timestamp_literal(OPEN_END_TS)).alias("active_to"),
        "restaurant_name",
        F.col("next").isNull().alias("is_current"),
    )
