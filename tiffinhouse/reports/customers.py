"""Customer reports: active users, cohort retention, and bonus payments and ranks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffinhouse.functions.money import basket_value, coalesce_zero, total
from tiffinhouse.functions.times import month_start
from tiffinhouse.model.documents import get_closed_orders
from tiffinhouse.model.marts import aggregate_sales_by_order
from tiffinhouse.model.payments import get_effective_payments
from tiffinhouse.model.views import open_model
from tiffinhouse.operators.joins import lookup_join, union_all
from tiffinhouse.operators.versions import latest
from tiffinhouse.sources.extracts import Sources

# 2^14 HyperLogLog registers give a relative standard error of about 0.8%.
_SKETCH_BITS = 14
# Maximum number of digits before the decimal point in an amount.
_MAX_DIGITS = 16


def user_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention, orders and revenue for cohorts defined by first order month."""
    orders = get_closed_orders(
        Sources.in_folder(spark, source_dir)["order_docs"],
        "user_key",
        "order_ts",
        basket_value().alias("value"),
    )
    user_months = orders.groupBy(
        "user_key", month_start("order_ts").alias("month")
    ).agg(F.count("*").alias("orders"), F.sum("value").alias("value"))
    user_months = user_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_key"))
    )
    months_since = F.round(F.months_between("month", "cohort_month")).cast("int")
    cohorts = user_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        F.count("*").alias("active_users"),
        F.sum("orders").alias("orders_count"),
        total("value").alias("revenue"),
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retention", F.col("active_users") / cohort_size)


def approx_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct paying customers by restaurant and month, by month, and in total."""
    order_docs = Sources.in_folder(spark, source_dir)["order_docs"]
    orders = get_closed_orders(order_docs, "restaurant_key", "user_key", "order_ts")
    level = (
        F.when(F.grouping("month_start") == 1, "total")
        .when(F.grouping("restaurant_key") == 1, "month")
        .otherwise("restaurant_month")
    )
    # Hash the keys because the sketch ignores empty strings.
    user_count = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("user_key"), _SKETCH_BITS)
    )
    return (
        orders.withColumn("month_start", month_start("order_ts"))
        .rollup("month_start", "restaurant_key")
        .agg(
            level.alias("level"),
            F.count("*").alias("orders_count"),
            user_count.alias("users_estimate"),
        )
        .select(
            "level", "restaurant_key", "month_start", "orders_count", "users_estimate"
        )
    )


def bonus_payment_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return points spent and earned per order and product, from the latest event for each."""
    outbox = Sources.in_folder(spark, source_dir)["bonus_outbox"]
    return get_effective_payments(outbox, "event_ts", "account_id")


def bonus_rank_standing(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each account's bonus rank by spend net of points, and the gap to the next rank."""
    model = open_model(spark, source_dir, warehouse_dir)
    spending = (
        aggregate_sales_by_order(model.booked_lines, model.orders)
        .groupBy("user_key")
        .agg(total(F.col("total_sum") - F.col("bonus_payment")).alias("paid"))
    )
    accounts = model.accounts.toDF("account_id", "user_key")
    accounts = lookup_join(accounts, spending, "user_key").withColumn(
        "paid", coalesce_zero("paid")
    )

    paid = F.col("paid")
    lower = F.col("lower")
    upper = F.col("upper")
    in_range = (lower.isNull() | (lower <= paid)) & (upper.isNull() | (paid < upper))
    account_ranks = accounts.join(
        _build_rank_ranges(model.ranks),
        (_magnitude_bucket(paid) == F.col("band")) & in_range,
        "left",
    )
    to_next_rank = (upper - paid).cast("decimal(19,5)").alias("to_next_rank")
    return account_ranks.select(
        "account_id", "user_key", paid, "rank_id", "rank_name", to_next_rank
    )


def _build_rank_ranges(ranks: DataFrame) -> DataFrame:
    """Build the spend range for each rank, plus an unranked range below the lowest threshold.

    Each range is exploded into every bucket it overlaps, so the lookup can use an equi-join.
    """
    ranks = ranks.selectExpr(
        "min_payment_threshold as lower", "id as rank_id", "name as rank_name"
    )
    ranges = union_all(
        [latest(ranks, ["lower"], ["rank_id"]), ranks.sparkSession.range(1).select()]
    )
    ranges = ranges.withColumn("upper", F.lead("lower").over(Window.orderBy("lower")))
    first_bucket = F.coalesce(_magnitude_bucket(F.col("lower")), F.lit(-_MAX_DIGITS))
    last_bucket = F.coalesce(_magnitude_bucket(F.col("upper")), F.lit(_MAX_DIGITS))
    return ranges.withColumn("band", F.explode(F.sequence(first_bucket, last_bucket)))


def _magnitude_bucket(amount: Column) -> Column:
    """Return the signed count of integer digits, which is non-decreasing in `amount`."""
    return F.signum(amount).cast("int") * F.length(
        F.abs(amount).cast("bigint").cast("string")
    )
