"""Spark session creation and the configuration that the jobs rely on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Keep the last value of a duplicate JSON key instead of rejecting the object.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

PREFERRED_SETTINGS = {
    # Split skewed join keys across tasks, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to sort-merge when all partitions of one side fit this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Stored data is highly compressed. Keep input partitions small enough to sort in memory, and
    # stop the planner from broadcasting a table just because its files are small.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.sources.fileCompressionFactor": "2",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each refresh compiles several hundred classes, which the next refresh reuses.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings, plus any preferred settings that are not already set."""
    defaults = {
        k: v for k, v in PREFERRED_SETTINGS.items() if spark.conf.get(k, None) is None
    }
    for name, value in (defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the warehouse session. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("tiffinhouse")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )
