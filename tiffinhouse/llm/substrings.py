"""Exact substring deduplication across documents (based on Lee et al., ACL 2022)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    map_text_batches,
    concat_ranges,
    sanitize_text,
)
from tiffinhouse.llm.postings import Postings, find_shared_keys
from tiffinhouse.llm.words import WHITESPACE_TABLE, SECOND_HASH_BASE, TokenizedTexts
from tiffinhouse.operators.joins import lookup_join

WINDOW_WORDS = 13

_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, end: bigint>>, text string
"""


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of `window` words that also occurs under a smaller `doc_id`.

    Returns `doc_id`, `n_words`, `n_removed`, the merged `removed` intervals (zero-based word
    indices, end exclusive) and `text`, the remaining words joined by single spaces. Words are split
    on ASCII whitespace and compared verbatim. Other columns are ignored.

    Windows are matched against the original input, so a passage is kept only in its first document.
    Duplicates within a document, or across rows with the same `doc_id`, are kept. Rows with a null
    `doc_id`, or whose text is null, empty or shorter than `window`, are excluded from matching.

    Windows are compared by a 64-bit Rabin-Karp hash within buckets assigned by a second hash. The
    bucket size is fixed, so the false positive rate is about 1 in 10^13 windows at any corpus size.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text())
    texts_with_id = texts.where(F.col("doc_id").isNotNull())
    duplicate_keys = find_shared_keys(
        texts_with_id, partial(_build_window_postings, window), spare_least_owner=True
    )
    texts_with_keys = lookup_join(
        texts, duplicate_keys.withColumnRenamed("owner", "doc_id"), "doc_id"
    )
    return map_text_batches(
        texts_with_keys, partial(_remove_windows, window), _RESULT_SCHEMA
    )


def merge_windows(starts: np.ndarray, window: int) -> np.ndarray:
    """Merge overlapping or adjacent windows into (start, end) rows. `starts` must be ascending."""
    is_interval_start = np.diff(starts, prepend=-window - 1) > window
    return np.column_stack(
        (starts[is_interval_start], starts[np.roll(is_interval_start, -1)] + window)
    )


def _build_window_postings(window: int, batch: pa.RecordBatch) -> Postings:
    words = TokenizedTexts(batch["text"], WHITESPACE_TABLE)
    starts, counts = words.windows(window)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
    return Postings(
        doc_ids,
        words.hashes(starts, window),
        words.hashes(starts, window, SECOND_HASH_BASE),
    )


def _remove_windows(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts(batch["text"], WHITESPACE_TABLE)
    starts, counts = words.windows(window)
    hashes = np.split(words.hashes(starts, window), lengths_to_offsets(counts)[1:-1])
    intervals = [
        (
            merge_windows(
                np.flatnonzero(np.isin(doc_hashes, duplicate_keys.values.to_numpy())),
                window,
            )
            if duplicate_keys.is_valid
            else np.empty((0, 2), np.int64)
        )
        for doc_hashes, duplicate_keys in zip(hashes, batch["keys"])
    ]
    interval_counts = np.array([len(doc_intervals) for doc_intervals in intervals])
    start, end = np.concatenate(intervals).T
    is_removed = np.zeros(len(words.codes), bool)
    is_removed[
        concat_ranges(
            start + np.repeat(words.bounds[:-1], interval_counts), end - start
        )
    ] = True
    spans = pa.StructArray.from_arrays(
        [pa.array(start), pa.array(end)], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(is_removed)[words.bounds]),
            "removed": to_list_array(lengths_to_offsets(interval_counts), spans),
            "text": words.joined(~is_removed),
        }
    )
