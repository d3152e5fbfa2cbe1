"""Last-write-wins deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.operators.membership import (
    build_bloom_filter,
    filter_bloom_matches,
    build_duplicate_key_filter,
    filter_bloom_misses,
)
from tiffinhouse.runtime.partitioning import is_large_scan


def latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per `key` by `order`, with nulls sorting lowest.

    Rows that tie on `order` must be identical. Partial aggregation runs before the shuffle, so
    keys with many versions do not cause skew. All columns are shuffled, so select the required
    ones first.
    """
    value_columns = [name for name in rows.columns if name not in key]
    latest_values = F.expr(
        f"max_by({_struct_sql(value_columns)}, {_struct_sql(order)}) as _latest"
    )
    return rows.groupBy(*key).agg(latest_values).select(*key, "_latest.*")


def latest_of_wide(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like `latest`, optimized for wide rows that are cheap to rescan.

    For large inputs, the latest versions are found from `key` and `order` alone and selected with a
    Bloom filter. A full row is shuffled only if a duplicate or a false positive also passes it.
    """
    if not is_large_scan(rows):
        return latest(rows, key, order)
    duplicate_filter = build_duplicate_key_filter(rows, key)
    version_key = [*key, *order]
    candidates = filter_bloom_matches(rows, duplicate_filter, key)
    latest_filter = build_bloom_filter(
        latest(candidates.select(*version_key), key, order), version_key
    )
    latest_df = latest_of_mostly_single(
        filter_bloom_matches(candidates, latest_filter, version_key), key, order
    )
    return latest_df.unionByName(filter_bloom_misses(rows, duplicate_filter, key))


def latest_of_mostly_single(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like `latest`, shuffling only the rows whose key may have multiple versions.

    The input is read three times, so it must be deterministic.
    """
    duplicate_filter = build_duplicate_key_filter(rows, key)
    latest_df = latest(filter_bloom_matches(rows, duplicate_filter, key), key, order)
    return latest_df.unionByName(filter_bloom_misses(rows, duplicate_filter, key))


def _struct_sql(columns: Sequence[str]) -> str:
    return "struct(" + ", ".join(f"`{name}`" for name in columns) + ")"
