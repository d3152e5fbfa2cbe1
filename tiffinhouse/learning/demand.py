"""Forecast daily closed orders per restaurant."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffinhouse.functions.money import coalesce_zero
from tiffinhouse.model.documents import get_closed_orders
from tiffinhouse.model.periods import HOLDOUT_START
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.runtime.scratch import materialize_with_metrics
from tiffinhouse.sources.api_window import DAYS_PER_WEEK
from tiffinhouse.sources.extracts import Sources

# Exponential decay with a half-life of four weeks.
_DAILY_DECAY = 0.5 ** (1 / 28)
# Zero-order days assumed before a restaurant's first order, so one order cannot inflate its share.
_PRIOR_DAYS = 3
# Pseudo-count added to each day of the week, so sparse data yields flat weekly seasonality.
_PRIOR_ORDERS = 10
# Ridge penalty that shrinks the trend until the history spans several weeks.
_TREND_PENALTY = 1000


def forecast_daily_orders(
    spark: SparkSession,
    source_dir: str,
    first_day: date = HOLDOUT_START,
    days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Return forecast and actual closed orders per restaurant for `days` days from `first_day`.

    Most restaurants have too few orders to estimate a trend or weekly seasonality. Both are fitted
    at platform level, and the forecast is allocated by each restaurant's recent share of orders.

    All earlier days are used, weighted by their age relative to the last day with orders. If that
    day is long before `first_day`, the forecast resumes from the level at the end of the history.
    """
    order_docs_df = Sources.in_folder(spark, source_dir)["order_docs"]
    forecast_date = F.col("forecast_date")
    order_count = F.col("orders")
    day_offset = F.datediff(forecast_date, F.lit(first_day))
    days_ago = F.when(day_offset < 0, -day_offset)
    daily_df, days_ago_range = materialize_with_metrics(
        get_closed_orders(order_docs_df, "restaurant_key", "order_ts")
        .groupBy("restaurant_key", F.to_date("order_ts").alias("forecast_date"))
        .agg(F.count("*").alias("orders")),
        {
            "newest": coalesce_zero(F.min(days_ago)),
            "oldest": coalesce_zero(F.max(days_ago)),
        },
    )
    age = days_ago - days_ago_range["newest"]
    history_df = daily_df.where(day_offset < 0).withColumns(
        {"age": age, "weight": order_count * F.pow(_DAILY_DECAY, age)}
    )

    last_day = first_day + timedelta(days - 1)
    actuals_df = daily_df.where(forecast_date.between(first_day, last_day))
    daily_totals = _forecast_daily_totals(
        history_df,
        days_ago_range["oldest"] - days_ago_range["newest"] + 1,
        days_ago_range["newest"] - 1,
        days,
    )
    return (
        _compute_restaurant_shares(history_df)
        .withColumn(
            "forecast_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
        .join(actuals_df, ["restaurant_key", "forecast_date"], "left")
        .select(
            "restaurant_key",
            forecast_date,
            coalesce_zero(order_count).alias("actual_orders"),
            (F.col("share") * F.get(F.lit(daily_totals.tolist()), day_offset)).alias(
                "forecast_orders"
            ),
        )
    )


def _compute_restaurant_shares(history_df: DataFrame) -> DataFrame:
    """Compute each restaurant's `share` of weighted orders since `_PRIOR_DAYS` before its first order."""
    # The unpartitioned window only processes one row per calendar day.
    exposure_window = Window.orderBy("age").rangeBetween(
        Window.unboundedPreceding, _PRIOR_DAYS
    )
    platform_df = history_df.groupBy("age").agg(
        F.sum(F.sum("weight")).over(exposure_window).alias("exposure")
    )
    restaurant_df = history_df.groupBy("restaurant_key").agg(
        F.max("age").alias("age"), F.sum("weight").alias("own")
    )
    return lookup_join(restaurant_df, platform_df, "age").selectExpr(
        "restaurant_key", "own / exposure as share"
    )


def _forecast_daily_totals(
    history_df: DataFrame, history_days: int, gap_days: int, days: int
) -> np.ndarray:
    """Forecast platform-wide daily totals as a linear trend times a day-of-week factor.

    Time index 0 is the day after the history ends. Spark aggregates the orders by day of week, so
    at most seven rows are collected to the driver.
    """
    time_index = -1 - F.col("age")
    agg_exprs = F.sum("weight"), F.sum(F.col("weight") * time_index)
    observed, moments = np.zeros((2, DAYS_PER_WEEK))
    for weekday, *values in (
        history_df.groupBy(F.pmod(time_index, F.lit(DAYS_PER_WEEK)))
        .agg(*agg_exprs)
        .collect()
    ):
        observed[weekday], moments[weekday] = values

    history_t = -1 - np.arange(history_days)
    future_t = np.arange(days)
    weights = _DAILY_DECAY ** (-1 - history_t)
    baseline = (
        np.bincount(history_t % DAYS_PER_WEEK, weights, DAYS_PER_WEEK)
        * observed.sum()
        / weights.sum()
    )
    seasonality = (observed + _PRIOR_ORDERS) / (baseline + _PRIOR_ORDERS)

    mean_t = np.average(history_t, weights=weights)
    sum_of_squares = weights @ (history_t - mean_t) ** 2
    slope = ((moments - mean_t * observed) / seasonality).sum() / (
        sum_of_squares + _TREND_PENALTY
    )
    trend = (observed / seasonality).sum() / weights.sum() + slope * (future_t - mean_t)
    return np.maximum(trend, 0) * seasonality[(future_t + gap_days) % DAYS_PER_WEEK]
