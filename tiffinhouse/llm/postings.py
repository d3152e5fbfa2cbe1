"""Find hashes shared by multiple documents, given roughly one hash per word of the corpus.

Shuffling one row per hash would move several times the corpus size. Instead, each batch does a
map-side combine: it resolves local matches, then emits one posting per distinct hash, packed into
one row per bucket. This also limits skew, since even a passage shared by a third of all documents
adds only one posting per batch to its bucket.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.llm.batches import to_binary_array, map_text_batches
from tiffinhouse.runtime.scratch import materialize
from tiffinhouse.runtime.session import setting

TEXT_BYTES_PER_BUCKET = 12 << 20
# With more buckets than this, a task processes several buckets sequentially.
MAX_TASKS = 1 << 17

_PACKED_SCHEMA = "bucket int, owners binary, keys binary"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Postings(NamedTuple):
    """Inverted index entries as parallel arrays: `owners[i]` contains the hash `keys[i]`.

    `routes` determines the bucket, so equal keys must have equal routes.
    """

    owners: np.ndarray
    keys: np.ndarray
    routes: np.ndarray


def find_shared_keys(
    docs: DataFrame,
    build_postings: Callable[[pa.RecordBatch], Postings],
    spare_least_owner: bool,
    path: str | None = None,
) -> DataFrame:
    """Return each `owner` with the distinct `keys` it shares with others, materialized at `path`.

    If `spare_least_owner` is true, a key is not reported for its minimum owner.
    """
    spark = docs.sparkSession
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = spark.sparkContext.defaultParallelism
    n_buckets = max(parallelism, math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET))

    def pack_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        owners, keys, routes = build_postings(batch)
        is_shared, is_representative = _compare_owners(owners, keys, spare_least_owner)
        bucket_ids = ((routes[is_representative] >> 32) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        used_buckets, sizes = np.unique(bucket_ids, return_counts=True)
        indices = np.concatenate(
            (np.flatnonzero(is_representative)[order], np.flatnonzero(is_shared))
        )
        offsets = np.concatenate(([0], np.cumsum(sizes), [len(indices)]))
        packed = {
            "owners": to_binary_array(offsets, owners[indices]),
            "keys": to_binary_array(offsets, keys[indices]),
        }
        return pa.record_batch(
            {"bucket": pa.array([*used_buckets.tolist(), None], pa.int32()), **packed}
        )

    def reduce_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for bucket, bucket_rows in itertools.groupby(
            rows, key=lambda row: row["bucket"]
        ):
            if bucket is None:
                yield from (
                    pa.record_batch(_unpack_postings([row]), ["owner", "key"])
                    for row in bucket_rows
                )
            else:
                owners, keys = _unpack_postings(bucket_rows)
                is_shared, _ = _compare_owners(owners, keys, spare_least_owner)
                yield pa.record_batch(
                    {"owner": owners[is_shared], "key": keys[is_shared]}
                )

    # Sort deterministically so a retried task forms the same batches and emits the same rows.
    packed = map_text_batches(
        docs.sortWithinPartitions(F.xxhash64(*docs.columns)),
        pack_postings,
        _PACKED_SCHEMA,
    )
    # Matches resolved within a batch have a null bucket and can pass through any partition.
    n_partitions = min(n_buckets, MAX_TASKS)
    partition_id = F.pmod(
        F.coalesce("bucket", F.hash("owners", "keys")), F.lit(n_partitions)
    )
    partitioned = packed.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("bucket")
    shared_keys = partitioned.mapInArrow(reduce_buckets, "owner bigint, key bigint")
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(
            shared_keys.groupBy("owner").agg(F.collect_set("key").alias("keys")), path
        )


def _compare_owners(
    owners: np.ndarray, keys: np.ndarray, spare_least_owner: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: shared postings to report, and one posting per key from its minimum owner."""
    is_shared = np.zeros(len(keys), bool)
    is_representative = np.ones(len(keys), bool)
    order = np.argsort(keys)
    is_duplicate = np.diff(keys[order]) == 0
    if not is_duplicate.any():
        return is_shared, is_representative

    order = order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    _, group_starts, counts = np.unique(
        keys[order], return_index=True, return_counts=True
    )
    grouped_owners = owners[order]
    min_owners = np.repeat(np.minimum.reduceat(grouped_owners, group_starts), counts)
    max_owners = np.repeat(np.maximum.reduceat(grouped_owners, group_starts), counts)
    is_shared[order] = (
        grouped_owners if spare_least_owner else max_owners
    ) != min_owners
    is_representative[order] = False
    is_representative[
        np.maximum.reduceat(
            np.where(grouped_owners == min_owners, order, -1), group_starts
        )
    ] = True
    return is_shared, is_representative


def _unpack_postings(rows: Iterable[dict]) -> list[np.ndarray]:
    owners, keys = bytearray(), bytearray()
    for row in rows:
        owners += row["owners"]
        keys += row["keys"]
    return [np.frombuffer(packed, np.int64) for packed in (owners, keys)]
