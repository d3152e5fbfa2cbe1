"""Read source tables as file streams and replay stored extracts through streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tiffinhouse.runtime.files import Directory
from tiffinhouse.runtime.scratch import PARQUET_OPTIONS, temporary_path
from tiffinhouse.sources.documents import infer_merged_schema
from tiffinhouse.sources.extracts import DOCUMENT_TABLES, Sources
from tiffinhouse.sources.schemas import SOURCE_SCHEMAS, to_ddl
from tiffinhouse.storage.warehouse import Warehouse

# Approximate micro-batch size when processing a backlog.
BATCH_BYTES = 256 << 30

_DUPLICATE_EVERY_N = 10


def read_stream(
    spark: SparkSession, table: str, source_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a source table's Parquet files from `source_dir` and its subdirectories.

    For document tables, the schema includes undeclared fields from the files present at startup.
    """
    schema = to_ddl(SOURCE_SCHEMAS[table])
    if table in DOCUMENT_TABLES:
        schema = infer_merged_schema(spark, source_dir, SOURCE_SCHEMAS[table])
    options = {"recursiveFileLookup": "true", "maxBytesPerTrigger": batch_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(source_dir)


def catch_up(writer: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_in_batches(
    warehouse: Warehouse,
    sources: Sources,
    job: Callable[..., DataStreamWriter],
    *tables: str,
    num_batches: int = 3,
) -> None:
    """Replay all rows of the source `tables` through a job that has not yet run in this warehouse.

    Rows arrive out of order in `num_batches` batches, with 10% duplicated in a second batch, and
    the job is restarted after each batch. If its output matches the batch pipeline's, the job
    handles late data, duplicates and restarts correctly.
    """
    spark = warehouse.spark
    with temporary_path(spark, "replay") as path:
        replay_dir = Directory(spark, path)
        for table in tables:
            source_df = sources[table]
            bucket = F.pmod(
                F.xxhash64(source_df.columns[0]),
                F.lit(num_batches * _DUPLICATE_EVERY_N),
            )
            duplicate_partition = F.when(
                bucket < num_batches, (bucket + 1) % num_batches
            )
            partition = F.explode(
                F.array_compact(F.array(bucket % num_batches, duplicate_partition))
            )
            writer = source_df.withColumn("part", partition).write.options(
                **PARQUET_OPTIONS
            )
            writer.partitionBy("part").parquet(f"{path}/due/{table}")
            replay_dir.make_folder(f"landed/{table}")

        streams = [
            read_stream(spark, table, f"{path}/landed/{table}") for table in tables
        ]
        for batch_index in range(num_batches):
            for table in tables:
                if replay_dir.has(f"due/{table}/part={batch_index}"):
                    replay_dir.move(
                        f"due/{table}/part={batch_index}",
                        f"landed/{table}/{batch_index}",
                    )
            catch_up(job(warehouse, *streams))
