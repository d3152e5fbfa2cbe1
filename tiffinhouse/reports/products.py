"""Product reports: best sellers and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffinhouse.functions.money import coalesce_zero, total
from tiffinhouse.functions.times import month_start
from tiffinhouse.model.documents import get_closed_orders
from tiffinhouse.model.views import open_model
from tiffinhouse.operators.cooccurrence import count_frequent_pairs
from tiffinhouse.runtime.scratch import materialize_with_metrics
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.sources.schemas import CLOSED

# Per-task sketches are merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 64


def top_products(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    places: int = 3,
) -> DataFrame:
    """Return the top products by settled revenue per restaurant and month, with revenue share."""
    model = open_model(spark, source_dir, warehouse_dir)
    group_keys = ["restaurant_key", "month_start"]
    closed_orders = model.orders.where(F.col("order_status") == CLOSED).select(
        F.col("id").alias("order_id"),
        "restaurant_key",
        month_start("order_ts").alias("month_start"),
    )
    products = (
        model.booked_lines.join(closed_orders, "order_id")
        .groupBy(*group_keys, "product_key")
        .agg(total("total_sum").alias("revenue"), F.sum("count").alias("units"))
    )
    group_totals = products.groupBy(*group_keys).agg(F.sum("revenue").alias("overall"))
    # Spark applies the per-group top-N limit within each task before the shuffle.
    revenue_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("revenue"), "product_key"
    )
    ranked = products.withColumn("place", F.row_number().over(revenue_window))
    share = F.try_divide(
        F.col("revenue").cast("double"), F.col("overall").cast("double")
    )
    return (
        ranked.where(F.col("place") <= places)
        .join(group_totals, group_keys)
        .select(
            *group_keys,
            "place",
            "product_key",
            "revenue",
            "units",
            share.alias("revenue_share"),
        )
    )


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two closed orders, with their lift."""
    items = F.sort_array(F.array_distinct(F.array_compact("order_items.id"))).alias(
        "items"
    )
    orders = get_closed_orders(
        Sources.in_folder(spark, source_dir)["order_docs"], items
    )
    baskets = orders.where(F.size("items") > 0).select(
        F.col("order_key").alias("basket"), "items"
    )
    baskets, metrics = materialize_with_metrics(baskets, {"all": F.count("*")})
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = F.col("baskets").cast("double") * metrics["all"] / lift_denominator
    pairs = count_frequent_pairs(baskets).withColumnsRenamed(
        {"a": "product_a", "b": "product_b"}
    )
    return pairs.withColumn("lift", lift)


def approx_frequent_products(
    spark: SparkSession, source_dir: str, share: float = 0.001
) -> DataFrame:
    """Find products that account for more than `share` of the items in closed orders.

    Frequent-items sketches count them in fixed memory. The sketches are sized for an error below
    `share` / 4 and the threshold is 0.75 * `share`, so no product above `share` is missed and none
    below `share` / 2 is returned.
    """
    order_docs = Sources.in_folder(spark, source_dir)["order_docs"]
    orders = get_closed_orders(order_docs, F.col("order_items.id").alias("items"))
    merge_group = F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias(
        "merge_group"
    )
    items = orders.select(merge_group, F.explode("items").alias("item")).dropna()

    sketch_size = round(32 / share)
    summaries = items.groupBy("merge_group").agg(
        F.expr(f"approx_top_k(item, {sketch_size}, {sketch_size})").alias("top"),
        F.count("*").alias("n"),
    )
    summaries, metrics = materialize_with_metrics(
        summaries, {"items": coalesce_zero(F.sum("n"))}
    )
    return (
        summaries.select(F.inline("top").alias("product_key", "count"))
        .groupBy("product_key")
        .agg(F.sum("count").alias("items_estimate"))
        .where(F.col("items_estimate") >= 0.75 * share * metrics["items"])
        .withColumn("total_items", F.lit(metrics["items"]).cast("bigint"))
    )
