"""Parallel surrogate key generation without a central sequence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffinhouse.runtime.scratch import materialize


def assign_missing_ids(df: DataFrame, last_id: int) -> DataFrame:
    """Assign a unique id above `last_id` to each row with a null `id`. Ids are not consecutive.

    Each partition uses its own id range, so no shuffle is needed. The ids are only stable once the
    rows are written, which must be the next step; a retried task stays within its range.
    """
    new_id = F.monotonically_increasing_id() + (last_id + 1)
    return df.withColumn("id", F.coalesce("id", new_id))


def with_row_number(
    df: DataFrame, order: Sequence[str], output_column: str, first: int = 1
) -> DataFrame:
    """Add `output_column` with consecutive row numbers by `order`, starting at `first`.

    Rows are range-partitioned, sorted and numbered within each partition. The result is materialized
    before partition sizes are read, so executor loss cannot move a row to another partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per partition, which bounds the size of both the window and the broadcast.
    partition_stats = partitioned_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_place").alias("start")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = partition_stats.select(
        "_range", (preceding_count - F.col("start") + first).alias("_shift")
    )
    return partitioned_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_column)
    )
