"""Skew-resistant time series aggregates that never send all of a key's rows to one task.

Rows are pre-aggregated by key and timestamp. Windows then run within short periods, and across
periods only over the per-period totals, so window size is bounded by time range, not row count.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffinhouse.functions.predicates import all_not_null
from tiffinhouse.functions.times import SECONDS_PER_MINUTE, period_index, add_seconds
from tiffinhouse.operators.joins import lookup_join, union_all

# Maps a column name to its aggregate function: `F.sum`, `F.max` or `F.min`.
Aggregates = Mapping[str, Callable[[str], Column]]

_COMBINERS = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.max: F.greatest,
    F.min: F.least,
}


def compute_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    time: str,
    aggregates: Aggregates,
    *,
    inclusive: bool = True,
    backwards: bool = False,
) -> DataFrame:
    """Return one row per `key` and timestamp, with the key's cumulative aggregates at that time.

    If `inclusive` is false, rows at the current timestamp are excluded. `backwards` aggregates later
    rows instead of earlier ones. An aggregate over no rows is null. Null keys and times are skipped.
    """
    sort_order = F.desc if backwards else F.asc
    # Both sides of the join below reuse this shuffle. Null checks inferred on one side of the join
    # would prevent exchange reuse, so keys and periods are made non-null up front.
    timestamp_aggs = (
        rows.where(all_not_null(*key, time))
        .groupBy(*key, time)
        .agg(*_build_agg_columns(aggregates))
    )
    timestamp_aggs = timestamp_aggs.withColumn(
        "_period", F.coalesce(period_index(time, SECONDS_PER_MINUTE), F.lit(0))
    )

    prior_window = Window.partitionBy(*key).orderBy(sort_order("_period"))
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    period_aggs = timestamp_aggs.groupBy(*key, "_period").agg(
        *_build_agg_columns(aggregates)
    )
    prior_aggs = period_aggs.select(
        *key,
        "_period",
        *(
            agg_fn(name).over(prior_window).alias(f"_{name}")
            for name, agg_fn in aggregates.items()
        ),
    )

    period_window = Window.partitionBy(*key, "_period").orderBy(sort_order(time))
    period_window = period_window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    running_columns = [
        _COMBINERS[agg_fn](F.col(f"_{name}"), agg_fn(name).over(period_window)).alias(
            name
        )
        for name, agg_fn in aggregates.items()
    ]
    return timestamp_aggs.join(prior_aggs, [*key, "_period"]).select(
        *key, time, *running_columns
    )


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    aggregates: Aggregates,
    **options: bool,
) -> DataFrame:
    """Add each probe row's per-key event aggregates as of its time; see `compute_running_aggregates`.

    For an as-of join, take the maximum of a struct whose first field is the event time. `probes` is
    read twice, so materialize it first if it is expensive to compute.
    """
    timeline = union_all(
        [events.select(*key, time, *aggregates), probes.select(*key, time)]
    )
    return lookup_join(
        probes,
        compute_running_aggregates(timeline, key, time, aggregates, **options),
        *key,
        time,
    )


def aggregate_forward_window(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    window_seconds: int,
    aggregates: Aggregates,
) -> DataFrame:
    """For each distinct probe, aggregate its key's events over the next `window_seconds`.

    Both bounds are inclusive. With time bucketed into periods of that length, each window is a
    suffix of one period plus a prefix of the next. Two running aggregates cover these, avoiding a
    range join that would pair every probe of a hot key with every event.
    """
    timestamp = F.col(time)
    is_suffix = F.col("_in_rest")
    suffix_flags = F.explode(F.array(F.lit(True), F.lit(False))).alias("_in_rest")
    window_bounds = probes.select(*key, time, suffix_flags, F.lit(True).alias("_probe"))
    window_bounds = window_bounds.withColumn(
        time,
        F.when(is_suffix, timestamp).otherwise(add_seconds(timestamp, window_seconds)),
    )
    timestamp_aggs = (
        union_all([events.select(*key, time, *aggregates, suffix_flags), window_bounds])
        .groupBy(*key, "_in_rest", time)
        .agg(F.max("_probe").alias("_probe"), *_build_agg_columns(aggregates))
    )
    period_window = Window.partitionBy(
        *key, is_suffix, period_index(time, window_seconds)
    ).orderBy(F.when(is_suffix, timestamp).desc(), timestamp)
    partial_aggs = timestamp_aggs.withColumns(
        {name: agg_fn(name).over(period_window) for name, agg_fn in aggregates.items()}
    )
    window_start = (
        F.when(is_suffix, timestamp)
        .otherwise(add_seconds(timestamp, -window_seconds))
        .alias(time)
    )
    return (
        partial_aggs.where("_probe")
        .groupBy(*key, window_start)
        .agg(*_build_agg_columns(aggregates))
    )


def _build_agg_columns(aggregates: Aggregates) -> list[Column]:
    return [agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
