"""Courier reports: itemised pay, tier transitions, shifts and delivery times."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffinhouse.functions.money import total
from tiffinhouse.functions.times import (
    SECONDS_PER_MINUTE,
    month_start,
    period_index,
    add_seconds,
    seconds_between,
)
from tiffinhouse.model import marts
from tiffinhouse.model.documents import get_deliveries_with_valid_times
from tiffinhouse.model.views import open_model
from tiffinhouse.operators.constraints import filter_valid
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.runtime.scratch import materialize
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.sources.schemas import DELIVERY_MEASURES

UNROUNDED_DECIMAL = "decimal(18,4)"


def courier_payslip_lines(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return unrounded pay per delivery for paid months. The lines reconcile with the ledger."""
    model = open_model(spark, source_dir, warehouse_dir)
    tariff, tier = model.tariff, F.col("tier")
    deliveries = materialize(
        model.deliveries.select(
            "delivery_key", "courier_key", "order_ts", *DELIVERY_MEASURES
        )
    )
    paid_months = filter_valid(marts.courier_months(deliveries, model.couriers, tariff))
    lines = lookup_join(
        marts.with_settlement_month(deliveries),
        paid_months.select(*marts.COURIER_MONTH_KEY, tier),
        *marts.COURIER_MONTH_KEY,
        how="inner",
    )
    pay_before_floor = tariff.for_tier(tier, lambda terms: F.col("sum") * terms.share)
    order_pay = tariff.for_tier(tier, lambda terms: terms.pay(F.col("sum")))
    return lines.select(
        "delivery_key",
        "courier_key",
        month_start("order_ts").alias("month_start"),
        tier,
        order_pay.cast(UNROUNDED_DECIMAL).alias("order_pay"),
        (order_pay > pay_before_floor).alias("floor_applied"),
        (F.col("tip_sum") * tariff.tip_share).cast(UNROUNDED_DECIMAL).alias("tip_pay"),
    )


def courier_tier_moves(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count couriers by month-over-month tier transition. Tier 0 marks an inactive month."""
    model = open_model(spark, source_dir, warehouse_dir)
    month = F.col("month_start")
    courier_months = model.deliveries.groupBy(
        "courier_key", month_start("order_ts").alias("month_start")
    )
    tiers = courier_months.agg(
        model.tariff.tier_number(F.sum("rate"), F.count("*")).alias("tier"),
        F.count("*").alias("deliveries"),
    )
    courier_window = Window.partitionBy("courier_key").orderBy(month)
    is_consecutive = F.lag(month).over(courier_window) == F.add_months(month, -1)
    previous_tier = F.when(
        is_consecutive, F.lag("tier").over(courier_window)
    ).otherwise(0)
    return (
        tiers.withColumn("previous_tier", previous_tier)
        .groupBy(month, "previous_tier", "tier")
        .agg(F.count("*").alias("couriers"), F.sum("deliveries").alias("deliveries"))
    )


def courier_shifts(
    spark: SparkSession, source_dir: str, break_minutes: int = 60
) -> DataFrame:
    """Sessionize each courier's deliveries into shifts, split at idle gaps over `break_minutes`.

    Orders in the same time bucket of that length always share a shift, so they are pre-aggregated.
    The window then processes at most one row per bucket, regardless of the courier's volume.
    """
    records = Sources.in_folder(spark, source_dir)["delivery_records"]
    gap_seconds = break_minutes * SECONDS_PER_MINUTE
    intervals = (
        get_deliveries_with_valid_times(records, "courier_id", "tip_sum")
        .dropna(subset=["courier_id"])
        .groupBy(
            F.col("courier_id").alias("courier_key"),
            period_index("order_ts", gap_seconds),
        )
        .agg(
            F.min("order_ts").alias("start"),
            F.max("delivery_ts").alias("end"),
            F.count("*").alias("deliveries"),
            F.sum("tip_sum").alias("tips"),
        )
    )
    courier_window = Window.partitionBy("courier_key").orderBy("start")
    max_prior_end = F.max("end").over(
        courier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_break", F.col("start") > add_seconds(max_prior_end, gap_seconds)
        )
        .withColumn("shift", F.count_if("after_break").over(courier_window))
        .groupBy("courier_key", "shift")
        .agg(
            F.min("start").alias("shift_start"),
            F.max("end").alias("shift_end"),
            F.sum("deliveries").alias("deliveries"),
            total("tips").alias("tips"),
        )
        .drop("shift")
    )


def approx_delivery_quantiles(
    spark: SparkSession, source_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times by month and hour (rank error <= 1 / `accuracy`)."""
    deliveries = get_deliveries_with_valid_times(
        Sources.in_folder(spark, source_dir)["delivery_records"]
    )
    percentiles = (50, 90, 99)
    duration = seconds_between("order_ts", "delivery_ts")
    quantiles = F.percentile_approx(
        duration, [pct / 100 for pct in percentiles], accuracy
    )
    month = month_start("order_ts")
    hour = F.hour("order_ts")
    return deliveries.groupBy(month.alias("month_start"), hour.alias("order_hour")).agg(
        F.count("*").alias("deliveries"),
        *(quantiles[i].alias(f"p{pct}_seconds") for i, pct in enumerate(percentiles)),
    )
