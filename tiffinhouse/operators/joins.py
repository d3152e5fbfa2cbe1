"""Many-to-one joins and unions of multiple DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from tiffinhouse.functions.predicates import all_equal_null_safe, all_not_null


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *key: str, how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must be unique on `key`. Null keys never match.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits skewed partitions, but only if both sides of the join come directly from a shuffle. A
    lookup table just aggregated by `key` would skip its shuffle; null-safe equality hashes
    differently, which keeps that shuffle, and so the skew join optimization, in the plan.
    """
    key_aliases = {name: f"_parent_{name}" for name in key}
    lookup_df = lookup_df.where(all_not_null(*key)).withColumnsRenamed(key_aliases)
    return df.join(lookup_df, all_equal_null_safe(key_aliases.items()), how).drop(
        *key_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
