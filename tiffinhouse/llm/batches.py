"""Helpers for processing text with numpy inside Spark tasks, in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20

_SAMPLE_HASH_RANGE = 1 << 62
_VALUES_PER_SLICE = 1 << 13
_TASKS_PER_SUM = 1 << 10


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)


def row_key() -> Column:
    """Return a null-safe join key that distinguishes different texts with the same `doc_id`."""
    return F.struct("doc_id", F.xxhash64(sanitize_text()).alias("text_hash"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most `limit` rows for model fitting, by the hash of the `key` column."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(_SAMPLE_HASH_RANGE))
    candidates_df = rows.where(
        key_hash
        <= min(
            _SAMPLE_HASH_RANGE, 2 * limit * _SAMPLE_HASH_RANGE // max(1, rows.count())
        )
    )
    return candidates_df.orderBy(key_hash, key).limit(limit)


def apply_batch_udf(
    func: Callable[[pa.Array], pa.Array], values: Column, return_type: str
) -> Column:
    """Apply `func` to size-limited batches of `values` as an Arrow UDF returning `return_type`."""

    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, length in _iter_batch_slices(batch):
                yield func(batch.slice(start, length))

    # Mark as nondeterministic so the optimizer never duplicates the call in a filter or projection.
    return F.arrow_udf(apply_to_batches, return_type).asNondeterministic()(values)


def map_text_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map `func` over size-limited Arrow batches of `rows`, which must have a `text` column."""
    return rows.mapInArrow(lambda batches: map(func, split_batches(batches)), schema)


def sum_partition_vectors(
    rows: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length `size` that `func` computes from each partition's text batches.

    Vector slices are summed by two-level tree aggregation, so the driver collects one vector and
    no task receives more than about a thousand slices at once, even with a million partitions.
    """
    schema = "slice int, values binary"

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = func(split_batches(batches)).ravel()
        for start in range(0, size, _VALUES_PER_SLICE):
            values = vector[start : start + _VALUES_PER_SLICE]
            if values.any():
                yield from _pack_vector_slice(start, values).to_batches()

    def sum_slices(slices: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(values.as_buffer()) for values in slices["values"])
        return _pack_vector_slice(slices["slice"][0].as_py(), total)

    partition_group = F.floor(F.spark_partition_id() / _TASKS_PER_SUM)
    slices_df = rows.mapInArrow(compute_slices, schema).withColumn(
        "team", partition_group
    )
    subtotals_df = slices_df.groupBy("slice", "team").applyInArrow(sum_slices, schema)
    total = np.zeros(size)
    for start, values in (
        subtotals_df.groupBy("slice").applyInArrow(sum_slices, schema).collect()
    ):
        total[start : start + _VALUES_PER_SLICE] = np.frombuffer(values)
    return total


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most `BATCH_BYTES` of `text`, or a single oversized row."""
    for batch in batches:
        for start, length in _iter_batch_slices(batch["text"]):
            yield batch.slice(start, length)


def concat_text_bytes(texts: pa.Array, prefix: bytes) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each preceded by `prefix`, and the prefix and end offsets."""
    prefixed = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), prefix)
    offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
    return prefixed.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Like `to_list_array`, but pack each list as raw bytes, which Spark moves without decoding."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _pack_vector_slice(start: int, values: np.ndarray) -> pa.Table:
    packed = values.astype(np.float64).tobytes()
    return pa.table({"slice": pa.array([start], pa.int32()), "values": [packed]})


def _iter_batch_slices(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield `(start, length)` slices holding at most `BATCH_BYTES`, or a single oversized value."""
    if pa.types.is_list(values.type):
        sizes = pc.multiply(
            pc.list_value_length(values), values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values)
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + BATCH_BYTES, "right")) - 1,
        )
        yield start, end - start
        start = end
