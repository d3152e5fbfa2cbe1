"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import itertools
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tiffinhouse.runtime.files import Directory

# Write options for tables and scratch files. Parquet v2 delta-encodes ids and timestamps.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. Only a local session may fall back to a local one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tiffinhouse-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path. Like a checkpoint, it is not cleaned up automatically."""
    return f"{get_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_path(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it on exit."""
    root = Directory(spark, get_scratch_root(spark))
    name = root.new_name(label)
    try:
        yield root.path_of(name)
    finally:
        root.discard(name)


@contextmanager
def temporary_paths(spark: SparkSession, label: str) -> Iterator[Iterator[str]]:
    """Yield an infinite iterator of unique scratch paths and delete them all on exit."""
    with temporary_path(spark, label) as root:
        yield (f"{root}/{step}" for step in itertools.count())


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back.

    This truncates the lineage like `checkpoint()` and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "rows")
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, metrics: Mapping[str, Column], path: str | None = None
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(df.observe(observation, *metric_exprs), path)
    return materialized_df, observation.get
