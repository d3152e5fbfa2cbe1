"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., TODS 1979).

Each row gets a binary hash address, and each shard is identified by the common prefix of its
addresses. A bucket is split on the next bit only if it exceeds the size limit, so rows in all other
shards keep their assignment as the corpus grows.

An address starts with the hash of `doc_id`, so documents can be located through the shard
directory. The remaining bits hash the full row, salted with a copy index for exact duplicates.
They are only used to split the rows of a single `doc_id` that do not fit in one shard.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinhouse.llm.batches import unique_column_name
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.runtime.scratch import materialize_with_metrics, temporary_path

DEFAULT_SHARD_BYTES = 64 << 20

_ID_BITS = 32
_ADDRESS_BITS = _ID_BITS + 64
_SPARE_BITS = 2
_BITS_PER_LEVEL = 16
_COPIES_PER_TASK = 1 << 14


def assign_shards(docs: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES) -> DataFrame:
    """Add a `shard` struct column with the shard's hash `prefix`, `n_rows` and `n_bytes` of text.

    Each shard holds at most `max_bytes` of UTF-8 text, except that an oversized text gets its own
    shard. Null text counts as zero bytes. Rows with null or duplicate IDs and exact duplicate rows
    are distributed like any others. The result is independent of row order and partitioning.
    """
    address_col, slot_col, shard_col = (
        unique_column_name(docs, name) for name in ("_address", "_slot", "_shard")
    )
    rows = _with_addresses(docs, address_col)
    sizes = rows.select(
        F.col(address_col).alias("address"), text_bytes().alias("n_bytes")
    )
    level_cols = []
    for depth, level in _build_shard_directory(sizes, max_bytes).items():
        level_cols.append(unique_column_name(docs, f"{shard_col}{depth}"))
        rows = rows.withColumn(slot_col, F.substring(address_col, 1, depth))
        rows = lookup_join(rows, level.toDF(slot_col, level_cols[-1]), slot_col)
    return rows.withColumn("shard", F.coalesce(*level_cols)).drop(
        address_col, slot_col, *level_cols
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = DEFAULT_SHARD_BYTES
) -> None:
    """Write one Parquet file per shard to `shard_id=N` under `path`, which must not exist yet."""
    backup_col = unique_column_name(docs, "_own_shard")
    assigned = assign_shards(docs.withColumnRenamed("shard", backup_col), max_bytes)
    rows = assigned.withColumn("shard_id", shard_id(F.col("shard.prefix"))).drop(
        "shard"
    )
    rows = rows.withColumnRenamed(backup_col, "shard")
    rows.repartition("shard_id").write.partitionBy("shard_id").parquet(path)


def shard_id(prefix: Column) -> Column:
    """Return the `<depth>-<prefix>` ID used in file paths, e.g. `3-010` (`0-` if the only shard)."""
    return F.concat_ws("-", F.length(prefix), prefix)


def text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")


def _build_shard_directory(sizes: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Return lookup tables keyed by depth, each mapping a `slot` of that many bits to its `shard`.

    The first level is slightly deeper than a uniform distribution requires and is usually enough.
    Slots that still exceed the limit get a null shard and are resolved at a deeper level.
    """
    with temporary_path(sizes.sparkSession, "addresses") as path:
        sizes, metrics = materialize_with_metrics(
            sizes, {"total": F.sum("n_bytes")}, path
        )
        estimated_shards = max(1, math.ceil((metrics["total"] or 0) / max_bytes))
        levels, start_depth, depth = (
            {},
            0,
            math.ceil(math.log2(estimated_shards)) + _SPARE_BITS,
        )
        while True:
            unassigned_metric = {"slots": F.count_if(F.col("shard").isNull())}
            level, metrics = materialize_with_metrics(
                _split(sizes, start_depth, depth, max_bytes), unassigned_metric
            )
            levels[depth] = level
            if not metrics["slots"]:
                return levels
            oversized = level.where(F.col("shard").isNull())
            sizes = sizes.join(
                oversized, F.substring("address", 1, depth) == F.col("slot"), "semi"
            )
            start_depth, depth = depth, min(depth + _BITS_PER_LEVEL, _ADDRESS_BITS)


def _split(sizes: DataFrame, start_depth: int, depth: int, max_bytes: int) -> DataFrame:
    """Split buckets from `start_depth` to `depth`, giving each slot its shortest prefix that fits."""
    slots = sizes.groupBy(F.substring("address", 1, depth).alias("slot")).agg(
        F.count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
    )
    prefixes = F.array(
        *(F.substring("slot", 1, n_bits) for n_bits in range(start_depth, depth + 1))
    )
    slot_prefixes = slots.withColumn("prefix", F.explode(prefixes))
    totals = [F.sum(name).alias(name) for name in ("n_rows", "n_bytes")]
    buckets = slot_prefixes.groupBy("prefix").agg(*totals)
    is_unsplittable = (F.col("n_rows") == 1) | (F.length("prefix") == _ADDRESS_BITS)
    is_eligible = (F.col("n_bytes") <= max_bytes) | is_unsplittable
    eligible_bucket = F.when(is_eligible, F.struct("prefix", "n_rows", "n_bytes"))
    candidates = lookup_join(slot_prefixes.select("slot", "prefix"), buckets, "prefix")
    return candidates.groupBy("slot").agg(F.min(eligible_bucket).alias("shard"))


def _with_addresses(docs: DataFrame, address: str) -> DataFrame:
    """Add a hash address column. Only rows with exact duplicates are shuffled."""
    input_aliases = [f"own{i}" for i in range(len(docs.columns))]
    hashes = F.xxhash64("doc_id"), F.xxhash64(F.to_json(F.struct("*")))
    rows = docs.select("*", *hashes).toDF(*input_aliases, "identity", "content")
    duplicate_hashes = (
        rows.groupBy("content").count().where(F.col("count") > 1).select("content")
    )
    duplicate_hashes, metrics = materialize_with_metrics(
        duplicate_hashes, {"rows": F.count("*")}
    )
    if metrics["rows"]:
        salted_rows = _salt_duplicates(rows.join(duplicate_hashes, "content", "semi"))
        rows = rows.join(duplicate_hashes, "content", "anti").unionByName(salted_rows)
    address_bits = F.concat(
        F.substring(_bits("identity"), 1, _ID_BITS), _bits("content")
    )
    return rows.select(*input_aliases, address_bits).toDF(*docs.columns, address)


def _salt_duplicates(rows: DataFrame) -> DataFrame:
    """Salt `content` with a copy index. Duplicates are counted, then regenerated across tasks."""
    row_counts = rows.groupBy(*rows.columns).count()
    chunk_start = F.explode(F.sequence(F.lit(1), "count", F.lit(_COPIES_PER_TASK)))
    chunks = row_counts.withColumn("first", chunk_start).repartition("content", "first")
    copy_indices = F.sequence(
        "first", F.least("count", F.col("first") + _COPIES_PER_TASK - 1)
    )
    indexed_rows = chunks.withColumn("copy", F.explode(copy_indices))
    return indexed_rows.withColumn("content", F.xxhash64("content", "copy")).select(
        rows.columns
    )


def _bits(col_name: str) -> Column:
    return F.lpad(F.bin(col_name), 64, "0")
