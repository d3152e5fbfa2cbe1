"""Exact medians from histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def summarize_with_median(
    df: DataFrame, key: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the `count`, exact `median` and `max` of an integer `value_column` per `key`.

    Rows are pre-aggregated by value before the shuffle, so each window has one row per distinct value.
    """
    histogram = df.groupBy(*key, value_column).count()
    key_window = Window.partitionBy(*key)
    cumulative_df = histogram.withColumns(
        {
            "up_to": F.sum("count").over(key_window.orderBy(value_column)),
            "total": F.sum("count").over(key_window),
        }
    )
    lower_median = F.min(
        F.when(2 * F.col("up_to") >= F.col("total"), F.col(value_column))
    )
    upper_median = F.min(
        F.when(2 * F.col("up_to") > F.col("total"), F.col(value_column))
    )
    return cumulative_df.groupBy(*key).agg(
        F.sum("count").alias("count"),
        ((lower_median + upper_median) / 2).alias("median"),
        F.max(value_column).alias("max"),
    )
