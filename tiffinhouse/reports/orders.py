"""Order reports: denormalized details, outcomes and stage durations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.money import basket_value, coalesce_zero, total
from tiffinhouse.functions.times import month_start, seconds_between
from tiffinhouse.model.documents import get_latest_orders
from tiffinhouse.model.marts import SALES_AMOUNT_COLUMNS
from tiffinhouse.model.views import open_model
from tiffinhouse.operators.quantiles import summarize_with_median
from tiffinhouse.runtime.scratch import materialize
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.sources.schemas import CANCELLED, CLOSED


def order_details(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Write one wide row per order to `target_dir`, which must not exist, and return the rows.

    Sales and deliveries are each pre-aggregated by order to avoid join fan-out.
    """
    model = open_model(spark, source_dir, warehouse_dir)
    order_sales = model.booked_lines.groupBy(F.col("order_key").alias("sold_in")).agg(
        F.count("*").alias("line_count"),
        *(total(name).alias(name) for name in SALES_AMOUNT_COLUMNS),
    )
    order_deliveries = model.labelled_deliveries.groupBy("order_key").agg(
        F.count("*").alias("deliveries"),
        total("tip_sum").alias("tip_sum"),
        F.max_by("courier_name", "delivery_key").alias("courier_name"),
        F.max_by("rate", "delivery_key").alias("rate"),
    )
    join_condition = F.expr(f"order_key = sold_in and order_status != '{CANCELLED}'")
    joined = model.labelled_orders.join(order_sales, join_condition, "left").join(
        order_deliveries, "order_key", "left"
    )

    measures = ("line_count", *SALES_AMOUNT_COLUMNS, "deliveries", "tip_sum")
    details = joined.select(
        "order_key",
        "order_ts",
        "order_status",
        "restaurant_name",
        "user_login",
        *(coalesce_zero(name).alias(name) for name in measures),
        "courier_name",
        "rate",
    )
    return materialize(details, target_dir)


def order_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order counts by outcome and the cancelled value, per restaurant and month."""
    orders = get_latest_orders(
        Sources.in_folder(spark, source_dir)["order_docs"],
        "order_status",
        "restaurant_key",
        "order_ts",
        basket_value().alias("value"),
        F.array_contains("statuses.status", CLOSED).alias("was_closed"),
    ).dropna(subset=["restaurant_key", "order_ts"])
    is_closed = F.col("order_status").eqNullSafe(CLOSED)
    is_cancelled = F.col("order_status").eqNullSafe(CANCELLED)
    return orders.groupBy(
        "restaurant_key", month_start("order_ts").alias("month_start")
    ).agg(
        F.count_if(is_closed).alias("closed_orders"),
        F.count_if(is_cancelled).alias("cancelled_orders"),
        F.count_if(~is_closed & ~is_cancelled).alias("other_orders"),
        F.count_if(is_cancelled & F.col("was_closed")).alias("cancelled_after_close"),
        total(F.when(is_cancelled, F.col("value"))).alias("cancelled_value"),
        (F.count_if(is_cancelled) / F.count("*")).alias("cancel_rate"),
    )


def order_stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the median and maximum duration of each order status transition per restaurant."""
    order_docs = Sources.in_folder(spark, source_dir)["order_docs"]
    orders = get_latest_orders(order_docs, "restaurant_key", "statuses")
    entries = F.transform(
        "statuses",
        lambda entry, i: F.struct(
            entry.dttm.alias("dttm"), i, entry.status.alias("status")
        ),
    )
    valid_entries = F.filter(
        entries, lambda entry: entry.dttm.isNotNull() & entry.status.isNotNull()
    )
    histories = orders.dropna(subset=["restaurant_key"]).withColumn(
        "history", F.sort_array(valid_entries)
    )
    next_entries = F.slice("history", 2, F.array_size("history")).alias("later")
    adjacent_pairs = histories.select(
        "restaurant_key", F.inline(F.arrays_zip("history", next_entries))
    )
    transitions = adjacent_pairs.dropna(subset=["later"]).select(
        "restaurant_key",
        F.col("history.status").alias("from_status"),
        F.col("later.status").alias("to_status"),
        seconds_between("history.dttm", "later.dttm").alias("seconds"),
    )
    group_keys = ["restaurant_key", "from_status", "to_status"]
    summary = summarize_with_median(transitions, group_keys, "seconds")
    return summary.toDF(*group_keys, "transitions", "median_seconds", "max_seconds")
