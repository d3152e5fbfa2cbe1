"""Split a sorted sequence into batches of a minimum size, keeping tied rows together.

Each batch boundary depends on the previous one, but the first boundary in a segment of the sequence
can only fall near its start. Each segment therefore computes, in parallel, the exit position for
every candidate entry point. These mappings form a much shorter sequence of the same kind, which is
solved recursively to find each segment's actual entry point.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# Lets executors run the two pandas functions below without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRETCH_BATCHES = 32
_STEP_SCHEMA = "first bigint, last bigint, reach bigint"


def find_batch_starts(tie_groups: DataFrame, total: int, size: int) -> DataFrame:
    """Return the start position of each batch in the column `first`.

    `tie_groups` has one row per group of tied rows, with its `first` and `last` row positions.
    Positions run from 0 to `total` - 1. Each task processes at most `STRETCH_BATCHES * size` groups.
    """
    sentinel = tie_groups.sparkSession.sql("select -1L as first, -1L as last")
    # If a batch ends at this group, `reach` is the minimum end position of the next batch.
    steps = (
        tie_groups.select("first", "last")
        .union(sentinel)
        .withColumn("reach", F.col("last") + size)
    )

    def compute_exits(segment: pd.DataFrame) -> pd.DataFrame:
        return _compute_segment_exits(segment, size)

    def find_batch_ends(steps: DataFrame, segment_size: int) -> DataFrame:
        segments = _group_by_segment(steps, segment_size)
        entries = sentinel
        if total >= segment_size:
            entries = find_batch_ends(
                segments.applyInPandas(compute_exits, _STEP_SCHEMA),
                segment_size * STRETCH_BATCHES,
            )
        return segments.cogroup(_group_by_segment(entries, segment_size)).applyInPandas(
            _find_segment_batch_ends, _STEP_SCHEMA
        )

    batch_ends = find_batch_ends(steps, STRETCH_BATCHES * size)
    return batch_ends.selectExpr("last + 1 as first").where(F.col("first") < total)


def _group_by_segment(rows: DataFrame, segment_size: int) -> GroupedData:
    return rows.withColumn(
        "stretch", F.expr(f"(first + 1) div {segment_size}")
    ).groupBy("stretch")


def _compute_segment_exits(steps: pd.DataFrame, size: int) -> pd.DataFrame:
    """Return a segment's candidate entry groups, each with its first `reach` past the segment."""
    steps = steps.sort_values("first")
    last = steps["last"].to_numpy()
    reach = steps["reach"].to_numpy()
    entries = steps.loc[
        steps["first"] < steps["first"].iloc[0] + size, ["first", "last", "reach"]
    ]
    exits = entries["reach"].to_numpy(copy=True)
    while (in_segment := exits <= last[-1]).any():
        exits[in_segment] = reach[np.searchsorted(last, exits[in_segment])]
    return entries.assign(reach=exits)


def _find_segment_batch_ends(steps: pd.DataFrame, entry: pd.DataFrame) -> pd.DataFrame:
    """Return the groups in a segment that end a batch, starting from its entry group, if any."""
    steps = steps.sort_values("first")
    last = steps["last"].to_numpy()
    reach = steps["reach"].to_numpy()
    end_indices = []
    for position in entry["first"]:
        while position <= last[-1]:
            end_indices.append(np.searchsorted(last, position))
            position = reach[end_indices[-1]]
    return steps.iloc[end_indices][["first", "last", "reach"]]
