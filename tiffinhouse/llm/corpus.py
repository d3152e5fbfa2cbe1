"""Read corpus tables from a directory of Parquet files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.llm.batches import BATCH_BYTES
from tiffinhouse.runtime.partitioning import spread
from tiffinhouse.runtime.session import configure_session

NUM_FOLDS = 5

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one corpus table: `documents`, `pages`, `benchmark` or `labels`."""
    return prepare_for_text_udfs(
        spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    )


def prepare_for_text_udfs(df: DataFrame) -> DataFrame:
    """Configure the session for small Arrow batches and partition `df` across all cores."""
    spark = configure_session(df.sparkSession)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        # Spark slightly overshoots the limit, so leave headroom to avoid tiny remainder batches.
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES * 15 // 16)
    return spread(df)


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` modulo `NUM_FOLDS` is `fold`; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)
