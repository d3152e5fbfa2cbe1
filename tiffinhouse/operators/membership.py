"""Bloom filter semi-joins with a bounded broadcast size, regardless of the number of keys."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has at most this many rows of two 8-byte columns, 32 MiB in total. With ten million
# keys, the false positive rate is about 1%.
_WORDS = 1 << 21


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, key_mapping: Mapping[str, str]
) -> DataFrame:
    """Return all rows matching `keys_df`, plus a few false positives, without shuffling `df`.

    `key_mapping` maps columns of `df` to columns of `keys_df`, which must have the same types.
    """
    return filter_bloom_matches(
        df, build_bloom_filter(keys_df, key_mapping.values()), key_mapping
    )


def high_match_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Run an exact semi-join on the columns of `keys_df`, for wide rows with a high match rate.

    One Bloom filter finds the rows that may be unmatched, and a second finds the possible false
    positives among them. Only those few rows are shuffled with all their columns.
    """
    key = keys_df.columns
    unmatched_filter = build_bloom_filter(
        df.select(*key).join(keys_df, key, "left_anti"), key
    )
    false_positives = filter_bloom_matches(keys_df, unmatched_filter, key)
    candidates = filter_bloom_matches(
        filter_bloom_matches(df, unmatched_filter, key),
        build_bloom_filter(false_positives, key),
        key,
    )
    return filter_bloom_misses(df, unmatched_filter, key).unionByName(
        candidates.join(false_positives, key, "left_semi")
    )


def build_bloom_filter(df: DataFrame, key: Iterable[str]) -> DataFrame:
    """Build a blocked Bloom filter on `key`. Each key sets three bits in one word."""
    return _words(df, _key_hash_sql(key))


def build_duplicate_key_filter(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the duplicate keys. Only a hash of each key is shuffled.

    A single bigint key is shuffled unhashed, since ids compress better than their hashes.
    """
    is_bigint_key = [dict(df.dtypes)[name] for name in key] == ["bigint"]
    key_counts = df.groupBy(
        F.expr(key[0] if is_bigint_key else _key_hash_sql(key)).alias("value")
    ).count()
    return _words(
        key_counts.where(F.col("count") > 1),
        _key_hash_sql(["value"]) if is_bigint_key else "value",
    )


def filter_bloom_matches(
    df: DataFrame, bloom_filter: DataFrame, key: Iterable[str]
) -> DataFrame:
    """Return rows whose `key` is in the filter, plus a few false positives. Key types must match."""
    return df.join(F.broadcast(bloom_filter), _might_contain(key), "left_semi")


def filter_bloom_misses(
    df: DataFrame, bloom_filter: DataFrame, key: Iterable[str]
) -> DataFrame:
    """Return exactly the rows that `filter_bloom_matches` excludes."""
    return df.join(F.broadcast(bloom_filter), _might_contain(key), "left_anti")


def _words(df: DataFrame, hash_sql: str) -> DataFrame:
    word_index, mask = _bloom_word_and_mask(hash_sql)
    return df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def _might_contain(key: Iterable[str]) -> Column:
    word_index, mask = _bloom_word_and_mask(_key_hash_sql(key))
    return (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask)


def _key_hash_sql(key: Iterable[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def _bloom_word_and_mask(hash_sql: str) -> tuple[Column, Column]:
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return F.expr(f"pmod({hash_sql}, {_WORDS})"), F.expr(mask_sql)
