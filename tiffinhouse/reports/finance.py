"""Finance reports: totals, balances and restatements of the platform's payables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffinhouse.functions.money import MONEY_TOTAL_TYPE, coalesce_zero, total
from tiffinhouse.functions.times import month_start
from tiffinhouse.model.marts import (
    COURIER_MONTH_KEY,
    RESTAURANT_DAY_KEY,
    ledger_month_start,
)
from tiffinhouse.model.periods import QUARTER_CLOSE
from tiffinhouse.model.views import DerivedModel, Model, open_model
from tiffinhouse.operators.constraints import filter_valid
from tiffinhouse.operators.joins import union_all
from tiffinhouse.sources.extracts import Sources


def settlement_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate settlements by restaurant and month, by restaurant, by month, and in total."""
    amount_columns = (
        "orders_total_sum",
        "orders_bonus_payment_sum",
        "order_processing_fee",
        "restaurant_reward_sum",
    )
    sums = [
        F.sum("orders_count").alias("orders_count"),
        *(total(c).alias(c) for c in amount_columns),
    ]
    daily = open_model(spark, source_dir, warehouse_dir).settlement
    month = month_start("settlement_date").alias("month_start")
    # Pre-aggregate by month because the cube expands each input row into four.
    monthly = daily.groupBy("restaurant_key", month).agg(*sums)
    level = F.lit(["restaurant_month", "restaurant", "month", "total"])[
        F.grouping_id().cast("int")
    ]
    cubed = monthly.cube("restaurant_key", "month_start").agg(
        level.alias("level"),
        F.count_distinct("restaurant_key").alias("restaurants"),
        *sums,
    )
    return cubed.select(
        "level",
        "restaurant_key",
        "month_start",
        "restaurants",
        "orders_count",
        *amount_columns,
    )


def restaurant_debt_balance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute daily restaurant payouts, carrying negative balances forward against later earnings.

    Payouts are never clawed back, so the amount paid to date is the running maximum of cumulative
    earnings. This reduces the daily recurrence to two running aggregates over one row per day.
    """
    daily = open_model(spark, source_dir, warehouse_dir).settlement
    window = Window.partitionBy("restaurant_key").orderBy("settlement_date")
    earned = F.col("earned_to_date")
    paid = F.col("paid_to_date")
    return (
        daily.select(
            *RESTAURANT_DAY_KEY, F.col("restaurant_reward_sum").alias("reward")
        )
        .withColumn(
            "earned_to_date", F.sum("reward").over(window).cast(MONEY_TOTAL_TYPE)
        )
        .withColumn("paid_to_date", F.greatest(F.max(earned).over(window), F.lit(0)))
        .withColumn(
            "payout",
            (paid - coalesce_zero(F.lag(paid).over(window))).cast(MONEY_TOTAL_TYPE),
        )
        .withColumn("carried", (earned - paid).cast(MONEY_TOTAL_TYPE))
        .drop("paid_to_date")
    )


def platform_margin(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the monthly margin: restaurant fees plus tips collected, minus courier pay."""
    model = open_model(spark, source_dir, warehouse_dir)
    restaurant_entries = model.settlement.select(
        month_start("settlement_date").alias("month_start"),
        F.col("orders_total_sum").alias("turnover"),
        F.col("order_processing_fee").alias("fees"),
        F.col("restaurant_reward_sum").alias("restaurant_rewards"),
    )
    courier_entries = model.ledger.select(
        ledger_month_start().alias("month_start"),
        F.col("courier_tips_sum").alias("tips"),
        F.col("courier_reward_sum").alias("courier_rewards"),
    )
    entries = union_all([restaurant_entries, courier_entries])
    monthly = entries.groupBy("month_start").agg(
        *(total(c).alias(c) for c in entries.columns[1:])
    )
    return monthly.withColumn(
        "margin", F.expr("fees + tips - courier_rewards").cast(MONEY_TOTAL_TYPE)
    )


def settlement_restatement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    close: date = QUARTER_CLOSE,
) -> DataFrame:
    """Return adjustments for restaurant-days settled at `close` and corrected afterwards."""

    def get_closed_days(model: Model, prefix: str) -> DataFrame:
        return model.settlement.where(F.col("settlement_date") < close).select(
            *RESTAURANT_DAY_KEY,
            F.col("orders_count").alias(f"{prefix}_orders"),
            F.col("restaurant_reward_sum").alias(f"{prefix}_reward"),
        )

    as_of_model, current_model = _get_as_of_and_current_models(
        spark, source_dir, warehouse_dir, close
    )
    joined = get_closed_days(as_of_model, "old").join(
        get_closed_days(current_model, "new"), RESTAURANT_DAY_KEY, "full_outer"
    )
    change_type = (
        F.when(F.col("old_orders").isNull(), "added")
        .when(F.col("new_orders").isNull(), "removed")
        .otherwise("changed")
    )
    return joined.where(_measure_changed("orders") | _measure_changed("reward")).select(
        *RESTAURANT_DAY_KEY,
        change_type.alias("change"),
        "old_orders",
        "new_orders",
        *_reward_columns(),
    )


def ledger_restatement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    close: date = QUARTER_CLOSE,
) -> DataFrame:
    """Return courier-months paid at `close` and changed by late-arriving deliveries or ratings."""

    def get_closed_months(model: Model, prefix: str) -> DataFrame:
        return filter_valid(
            model.courier_months.where(ledger_month_start() < close)
        ).select(
            *COURIER_MONTH_KEY,
            F.col("tier").alias(f"{prefix}_tier"),
            F.col("courier_reward_sum").alias(f"{prefix}_reward"),
        )

    as_of_model, current_model = _get_as_of_and_current_models(
        spark, source_dir, warehouse_dir, close
    )
    joined = get_closed_months(as_of_model, "old").join(
        get_closed_months(current_model, "new"), COURIER_MONTH_KEY, "full_outer"
    )
    changed = joined.where(_measure_changed("tier") | _measure_changed("reward"))
    return changed.select(
        *COURIER_MONTH_KEY, "old_tier", "new_tier", *_reward_columns()
    )


def _get_as_of_and_current_models(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, close: date
) -> tuple[Model, Model]:
    current_model = open_model(spark, source_dir, warehouse_dir)
    return (
        DerivedModel(
            Sources.in_folder(spark, source_dir).known_before(close),
            current_model.tariff,
        ),
        current_model,
    )


def _measure_changed(measure: str) -> Column:
    return ~F.col(f"old_{measure}").eqNullSafe(F.col(f"new_{measure}"))


def _reward_columns() -> list[Column]:
    adjustment = (coalesce_zero("new_reward") - coalesce_zero("old_reward")).cast(
        MONEY_TOTAL_TYPE
    )
    return [F.col("old_reward"), F.col("new_reward"), adjustment.alias("adjustment")]
