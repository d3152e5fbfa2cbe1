"""When a shuffle pays: for costly per-row work on small inputs, and not for large scans."""

from pyspark.sql import DataFrame

_MIN_SHUFFLE_BYTES = 256 << 10
_SPLIT_BYTES = 32 << 20
# From this size on, reading files once more costs less than shuffling their rows.
LARGE_SCAN_BYTES = 8 << 20


def spread(rows: DataFrame) -> DataFrame:
    """Deal the rows out over all cores if they come in too few pieces to occupy them.

    An increment often arrives as a single file. A large input is left alone, since its scan is
    split anyway.
    """
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = _estimate_size_bytes(rows)
    if _MIN_SHUFFLE_BYTES < size < cores * _SPLIT_BYTES and 2 * _pieces(rows) < cores:
        return rows.repartition(cores)
    return rows


def is_large_scan(rows: DataFrame, micro_batch: bool = False) -> bool:
    """Whether the rows are many, and the same when read again: from files, or a `micro_batch`."""
    if rows.isStreaming:
        return False
    return _estimate_size_bytes(rows) >= LARGE_SCAN_BYTES and (
        micro_batch or bool(rows.inputFiles())
    )


def _pieces(rows: DataFrame) -> int:
    """A micro-batch does not name its files, but is split into tasks already."""
    return len(rows.inputFiles()) or rows.rdd.getNumPartitions()


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
