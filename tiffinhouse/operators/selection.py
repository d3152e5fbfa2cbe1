"""Top-N selection on large tables without a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

_PROBE_ROWS = 64


def top_n_with_ties(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows by `order`, plus any rows tied with the last one."""
    return df.where(sorts_at_or_before(df, get_nth_sort_key(df, order, n)))


def get_nth_sort_key(df: DataFrame, order: Sequence[str], n: int) -> Row | None:
    """Return the `order` columns, as strings, of the n-th row, or the last row if there are fewer.

    Returns None for an empty table. The columns must not contain nulls.

    `orderBy().limit(n)` would send n rows from every partition to one task. Instead, a small
    sample estimates an upper bound covering about 2n rows, and only those are counted. The result
    is still exact: if the bound is too low, the search retries with a wider one.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    sort_keys = df.select(*order)
    string_columns = [F.col(name).cast("string").alias(name) for name in order]
    fraction = min(1.0, _PROBE_ROWS / (2 * n))
    while True:
        sample_df = (
            sort_keys.sample(fraction, seed=n).orderBy(*order).limit(_PROBE_ROWS)
        )
        sampled_keys = sample_df.select(string_columns).collect()
        has_bound = len(sampled_keys) == _PROBE_ROWS
        candidates = (
            sort_keys.where(sorts_at_or_before(sort_keys, sampled_keys[-1]))
            if has_bound
            else sort_keys
        )

        # The window processes at most n distinct values, regardless of the number of ties.
        key_counts = candidates.groupBy(*order).count().orderBy(*order).limit(n)
        ranked_df = key_counts.withColumn(
            "rank", F.sum("count").over(Window.orderBy(*order))
        )
        top_keys = ranked_df.where(F.col("rank") - F.col("count") < n)
        nth_key, rank = top_keys.agg(
            F.max_by(F.struct(*string_columns), "rank"), F.max("rank")
        ).first()
        if not has_bound or rank >= n:
            return nth_key
        fraction /= 4


def sorts_at_or_before(df: DataFrame, upper_bound: Row | None) -> Column:
    """Build a predicate for rows sorting at or before `upper_bound`, a `get_nth_sort_key` result."""
    if upper_bound is None:
        return F.lit(False)
    bounds = {
        name: F.lit(value).cast(df.schema[name].dataType)
        for name, value in upper_bound.asDict().items()
    }
    # Compare column by column, because struct comparisons do not support predicate pushdown.
    predicate = F.lit(True)
    for name, bound in reversed(bounds.items()):
        predicate = (F.col(name) < bound) | ((F.col(name) == bound) & predicate)
    return predicate
