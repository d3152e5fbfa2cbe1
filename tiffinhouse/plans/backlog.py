"""Report how far cursor-based loads lag their sources, without modifying tables or cursors."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.functions.times import timestamp_literal
from tiffinhouse.operators.joins import union_all
from tiffinhouse.plans.staging import CURSOR_LOADS
from tiffinhouse.sources.cursor_scans import (
    INITIAL_CURSOR_ID,
    INITIAL_CURSOR_TS,
    LAST_ID_KEY,
    LAST_TS_KEY,
    is_late_arrival,
)
from tiffinhouse.sources.extracts import DOCUMENT_TABLES, Sources
from tiffinhouse.storage.spec import TableSpec
from tiffinhouse.storage.warehouse import Warehouse


def get_load_status(warehouse: Warehouse, sources: Sources) -> DataFrame:
    """Return the `compute_backlog` result for each cursor-based load, using its saved cursor."""
    return union_all(
        compute_backlog(sources, spec, warehouse.cursors.get(spec.name))
        for spec in CURSOR_LOADS
    )


def compute_backlog(
    sources: Sources, spec: TableSpec, cursor: Mapping[str, Any]
) -> DataFrame:
    """Return one row with a staging table's cursor, source `high_water_mark` and backlog counts.

    `pending_rows` counts rows past the cursor, and `late_rows` counts rows that arrived behind it
    after it was saved. Duplicates of the same read are counted once.
    """
    source = CURSOR_LOADS[spec].source
    if source in DOCUMENT_TABLES:
        cursor_column = F.col("update_ts")
        dedup_key = F.col("read_seq")
        is_late = is_late_arrival(cursor)
        cursor_key = LAST_TS_KEY
        cursor_value = timestamp_literal(cursor.get(LAST_TS_KEY, INITIAL_CURSOR_TS))
    else:
        cursor_column = F.col("id")
        dedup_key = F.col("id")
        is_late = F.lit(False)
        cursor_key = LAST_ID_KEY
        cursor_value = F.lit(int(cursor.get(LAST_ID_KEY, INITIAL_CURSOR_ID))).cast(
            "bigint"
        )
    is_pending = cursor_column > cursor_value
    return (
        sources[source]
        .where(is_pending | is_late)
        .agg(
            F.lit(spec.name).alias("table_name"),
            F.lit(source).alias("source_table"),
            cursor_value.alias(cursor_key),
            F.greatest(F.max(cursor_column), cursor_value)
            .cast("string")
            .alias("high_water_mark"),
            F.count_distinct(F.when(is_pending, dedup_key)).alias("pending_rows"),
            F.count_distinct(F.when(is_late, dedup_key)).alias("late_rows"),
        )
    )
