"""The `foreachBatch` sink shared by all streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tiffinhouse.operators.joins import union_all
from tiffinhouse.runtime.scratch import materialize, temporary_path
from tiffinhouse.storage.warehouse import Warehouse


def for_each_batch(
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[..., None],
    *streams: DataFrame,
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` on each micro-batch, with one DataFrame per stream.

    The streams share one checkpoint in the warehouse. With multiple streams, the micro-batch is
    materialized first; otherwise each per-stream DataFrame would rescan every source.
    """
    tagged_df = union_all(
        stream.withColumn("_stream", F.lit(i)) for i, stream in enumerate(streams)
    )

    def split_and_process(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_path(warehouse.spark, job_name) as path:
            df = materialize(batch_df, path) if len(streams) > 1 else batch_df
            cols_to_drop = [set(df.columns) - set(stream.columns) for stream in streams]
            process_batch(
                *(
                    df.where(f"_stream = {i}").drop(*cols)
                    for i, cols in enumerate(cols_to_drop)
                )
            )

    checkpoint_path = f"{warehouse.path}/state/streams/{job_name}"
    return tagged_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(split_and_process)
