"""Incremental reads that select a source's next batch after a saved cursor.

Each batch is bounded on both sides by simple predicates. These are pushed down to the Parquet scan
or source database, and keep the batch stable if the source grows during the load. TIMESTAMP_NTZ
predicates are not pushed down to Parquet, so read log batches are also bounded by `read_seq`.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinhouse.functions.json_fields import parse_json_fields
from tiffinhouse.functions.times import TIMESTAMP_TYPE, timestamp_literal
from tiffinhouse.operators.membership import (
    filter_bloom_matches,
    build_duplicate_key_filter,
)
from tiffinhouse.operators.selection import get_nth_sort_key, sorts_at_or_before
from tiffinhouse.runtime.partitioning import is_large_scan

# Cursor values before the first run. Rows at or before these values are never loaded.
INITIAL_CURSOR_ID = -1
INITIAL_CURSOR_TS = "2022-01-01 00:00:00"

LAST_ID_KEY = "last_loaded_id"
LAST_TS_KEY = "last_loaded_ts"
LAST_READ_AT_KEY = "last_read_at"
LAST_READ_SEQ_KEY = "last_read_seq"
RECORDS_READ_KEY = "records_read"

_READ_DEDUP_KEY = ("read_seq", "_id")


@dataclass(frozen=True)
class Batch:
    """A batch of source rows, its record count, and the cursor to save once it is written."""

    rows: DataFrame
    size: int
    cursor: dict[str, Any]


def id_in_scope() -> Column:
    return F.col("id") > INITIAL_CURSOR_ID


def document_in_scope() -> Column:
    return F.col("update_ts") > timestamp_literal(INITIAL_CURSOR_TS)


def next_by_id(
    source: DataFrame, cursor: Mapping[str, Any], limit: int | None = None
) -> Batch:
    """Return the batch of rows with an `id` above the cursor, optionally the lowest `limit` ids."""
    last_id = int(cursor.get(LAST_ID_KEY, INITIAL_CURSOR_ID))
    pending_df = source.where(F.col("id") > last_id)
    if limit is not None:
        pending_df = pending_df.where(
            sorts_at_or_before(pending_df, get_nth_sort_key(pending_df, ["id"], limit))
        )
    size, max_id = pending_df.agg(
        F.count("*"), F.coalesce(F.max("id"), F.lit(last_id))
    ).first()
    return Batch(pending_df.where(F.col("id") <= max_id), size, {LAST_ID_KEY: max_id})


def next_by_time(
    source: DataFrame, cursor: Mapping[str, Any], limit: int | None = None
) -> Batch:
    """Return the batch of read log documents updated after the cursor.

    With `limit`, take the earliest `limit` documents plus ties: the cursor is exclusive, so any
    tied documents left out would never be loaded. Late arrivals (read since the last batch, by
    `read_seq` or `read_at`, but not newer than its cursor) are included in addition to the limit.
    Duplicates of the same read count as one document.
    """
    update_ts = F.col("update_ts")
    last_ts = timestamp_literal(cursor.get(LAST_TS_KEY, INITIAL_CURSOR_TS))
    is_new = update_ts > last_ts
    if limit is not None:
        documents_df = (
            source.where(is_new).select("read_seq", "_id", "update_ts").distinct()
        )
        is_new &= sorts_at_or_before(
            documents_df, get_nth_sort_key(documents_df, ["update_ts"], limit)
        )
    pending_df = source.where(is_new | is_late_arrival(cursor))

    is_large = is_large_scan(source)
    size, next_ts, first_seq, next_seq, next_read_at = pending_df.agg(
        F.count("*") if is_large else F.count_distinct(F.struct(*_READ_DEDUP_KEY)),
        F.greatest(F.max(update_ts), last_ts).cast("string"),
        *_read_bound_aggregates(cursor),
    ).first()
    if size == 0:
        return Batch(source.limit(0), 0, {LAST_TS_KEY: next_ts, **cursor})
    next_cursor = {
        LAST_TS_KEY: next_ts,
        LAST_READ_SEQ_KEY: next_seq,
        LAST_READ_AT_KEY: next_read_at,
    }
    batch_df = pending_df.where(
        (update_ts <= timestamp_literal(next_ts))
        & _is_in_read_range(first_seq, next_cursor)
    )
    return Batch(
        batch_df,
        size - _count_duplicate_reads(batch_df) if is_large else size,
        next_cursor,
    )


def is_late_arrival(cursor: Mapping[str, Any]) -> Column:
    """Return a predicate for documents read after the cursor but updated at or before it."""
    at_or_before_cursor = F.col("update_ts") <= timestamp_literal(
        cursor.get(LAST_TS_KEY, INITIAL_CURSOR_TS)
    )
    return _is_read_after_cursor(cursor) & at_or_before_cursor & document_in_scope()


def next_batch_by_read_position(source: DataFrame, cursor: Mapping[str, Any]) -> Batch:
    """Return the batch of rows appended to a read log after the cursor, by `read_seq` or `read_at`.

    The cursor also keeps a running count of distinct records across batches.
    """
    pending_df = (
        source.where(_is_read_after_cursor(cursor))
        if LAST_READ_SEQ_KEY in cursor
        else source
    )
    counts = F.count("*"), F.count_distinct("read_seq") + cursor.get(
        RECORDS_READ_KEY, 0
    )
    stats_df = pending_df.agg(*counts, *_read_bound_aggregates(cursor))
    size, records_read, first_seq, next_seq, next_read_at = stats_df.first()
    if size == 0:
        return Batch(source.limit(0), 0, dict(cursor))
    next_cursor = {
        LAST_READ_SEQ_KEY: next_seq,
        LAST_READ_AT_KEY: next_read_at,
        RECORDS_READ_KEY: records_read,
    }
    return Batch(
        pending_df.where(_is_in_read_range(first_seq, next_cursor)), size, next_cursor
    )


def read_saved_cursor(state_df: DataFrame, workflow: str) -> dict[str, str]:
    """Read a workflow's cursor from a state table, omitting missing or unparseable values."""
    fields = {LAST_ID_KEY: "bigint", LAST_TS_KEY: TIMESTAMP_TYPE}
    cursors_df = parse_json_fields(
        state_df.where(F.col("workflow_key") == workflow), "workflow_settings", fields
    )
    row = (
        cursors_df.orderBy(F.desc("id"))
        .select([F.col(n).cast("string") for n in fields])
        .first()
    )
    return {name: row[name] for name in fields if row and row[name] is not None}


def _count_duplicate_reads(df: DataFrame) -> int:
    """Count duplicate reads. Only a hash is shuffled for rows that are not duplicate candidates."""
    candidates_df = filter_bloom_matches(
        df, build_duplicate_key_filter(df, _READ_DEDUP_KEY), _READ_DEDUP_KEY
    )
    return candidates_df.agg(
        F.count("*") - F.count_distinct(F.struct(*_READ_DEDUP_KEY))
    ).first()[0]


def _get_read_position(cursor: Mapping[str, Any]) -> tuple[Column, Column]:
    return F.lit(cursor.get(LAST_READ_SEQ_KEY)).cast("bigint"), F.lit(
        cursor.get(LAST_READ_AT_KEY)
    ).cast(TIMESTAMP_TYPE)


def _is_read_after_cursor(cursor: Mapping[str, Any]) -> Column:
    last_seq, last_read_at = _get_read_position(cursor)
    return (F.col("read_seq") > last_seq) | (F.col("read_at") > last_read_at)


def _is_in_read_range(first_seq: int, end_cursor: Mapping[str, Any]) -> Column:
    return (F.col("read_seq") >= first_seq) & ~_is_read_after_cursor(end_cursor)


def _read_bound_aggregates(cursor: Mapping[str, Any]) -> tuple[Column, Column, Column]:
    """Return aggregates for a batch's first `read_seq` and the next cursor's read position.

    The position consists of `read_seq` and `read_at`, the latter cast to a string.
    """
    last_seq, last_read_at = _get_read_position(cursor)
    next_read_at = F.greatest(F.max("read_at"), last_read_at).cast("string")
    return F.min("read_seq"), F.greatest(F.max("read_seq"), last_seq), next_read_at
