"""Detect benchmark contamination in a corpus with a prefix-filtered containment join.

Each sliding window of a benchmark item is a set of short positional shingles. A document span of
the same length contains the window if enough of those shingles match. Any such span must include
one of the window's rarest shingles, its *prefix* (for full containment, the single rarest one).
Only the prefixes are therefore joined with the corpus. Candidates that pass the length and
position filters are then verified against the actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffinhouse.llm.batches import (
    apply_batch_udf,
    lengths_to_offsets,
    unique_column_name,
    to_list_array,
    map_text_batches,
    concat_ranges,
    row_key,
    sanitize_text,
)
from tiffinhouse.llm.words import ALPHANUMERIC_LOWERCASE_TABLE, TokenizedTexts
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.runtime.scratch import materialize, temporary_paths

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

MAX_SIEVE_BITS = 1 << 27

_FILTER_BITS_PER_TOKEN = 1 << 11
_WINDOWS_SCHEMA = "item_id string, words array<string>, tokens array<bigint>"
_PROBES_SCHEMA = """
    n_words bigint,
    probes array<struct<token: bigint, position: bigint, lead: bigint, context: array<string>>>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = 100,
) -> DataFrame:
    """Find document spans that match `window` consecutive words of a `benchmark` item.

    Returns all columns except `text`, plus `n_words`, `n_hit` (words covered by any match),
    `hit_spans` (maximal runs of those words, as zero-based word indices, end exclusive) and
    `item_ids` (as sorted strings). A match needs at least `percent`% of the window's shingles.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than `window` forms a single window, and a null text or item is treated as empty.
    Benchmark rows that share an `item_id` are one item; a row with a null `item_id` still matches
    but is omitted from `item_ids`. Neither table needs to fit in memory.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    row_col, probes_col, hit_col = (
        unique_column_name(docs, name) for name in ("_row", "_probed", "_hit")
    )
    with temporary_paths(docs.sparkSession, "decontamination") as paths:
        items = benchmark.select(F.col("item_id").cast("string"), sanitize_text())
        windows = materialize(
            map_text_batches(items, partial(_windows, window), _WINDOWS_SCHEMA),
            next(paths),
        )
        prefixes = materialize(
            _select_prefix_tokens(docs, windows, percent), next(paths)
        )

        probes = apply_batch_udf(
            partial(_extract_probes, _Sieve.of(prefixes), window),
            sanitize_text(),
            _PROBES_SCHEMA,
        )
        indexed_docs = docs.withColumns(
            {probes_col: probes, row_col: F.monotonically_increasing_id()}
        )
        doc_probes = materialize(indexed_docs.drop("text"), next(paths))
        matches = _verify_candidates(
            doc_probes.select(F.col(row_col).alias("row"), f"{probes_col}.*"), prefixes
        )
        hits = _aggregate_hits(materialize(matches, next(paths)), windows).toDF(
            row_col, hit_col
        )

        hit_indices = F.coalesce(F.col(hit_col)["words"], F.array())
        result_columns = {
            "n_words": F.col(probes_col)["n_words"],
            "n_hit": F.size(hit_indices).cast("bigint"),
            "hit_spans": _consecutive_ranges(hit_indices),
            "item_ids": F.coalesce(F.col(hit_col)["item_ids"], F.array()),
        }
        joined = doc_probes.join(hits, row_col, "left")
        return materialize(
            joined.withColumns(result_columns).drop(row_col, probes_col, hit_col)
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = 100,
) -> DataFrame:
    """Return the rows, unchanged, in which `find_contamination` finds no match."""
    join_key = unique_column_name(docs, "_key")
    keyed_docs = docs.select(row_key().alias(join_key), "text")
    annotated_docs = find_contamination(keyed_docs, benchmark, window, percent)
    contaminated_keys = materialize(
        annotated_docs.where(F.col("n_hit") > 0).select(join_key).distinct()
    )
    return (
        docs.withColumn(join_key, row_key())
        .join(contaminated_keys, join_key, "anti")
        .drop(join_key)
    )


@dataclass(frozen=True)
class _Sieve:
    """A single-hash Bloom filter over a table's tokens, used to prune rows before a shuffle.

    Its size is capped at `MAX_SIEVE_BITS`. A very large benchmark only produces more false
    positives, which the exact join removes.
    """

    bits: np.ndarray
    shingle_sizes: list[int]

    @classmethod
    def of(cls, tokens: DataFrame) -> "_Sieve":
        token_count, shingle_sizes = tokens.agg(
            F.count("*"), F.collect_set(_shingle_size())
        ).first()
        bucket_count = (
            min(MAX_SIEVE_BITS, _FILTER_BITS_PER_TOKEN << token_count.bit_length())
            // 64
        )
        bucket = F.expr(f"shiftright(token, 6) & {bucket_count - 1} as cell")
        bucket_masks = (
            tokens.groupBy(bucket)
            .agg(F.expr("bit_or(shiftleft(1L, int(token & 63)))"))
            .toArrow()
        )
        bits = np.zeros(bucket_count, np.int64)
        bits[bucket_masks[0].to_numpy()] = bucket_masks[1].to_numpy()
        return cls(bits, shingle_sizes)

    def passed(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and token of each shingle that passes the filter, in word order."""
        candidates = np.concatenate(
            [np.empty((2, 0), np.int64), *self._by_size(words)], axis=1
        )
        starts, tokens = candidates[:, np.argsort(candidates[0], kind="stable")]
        return starts, tokens

    def _by_size(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for size in self.shingle_sizes:
            starts, _ = words.windows(size)
            tokens = words.hashes(starts, size)
            is_candidate = (
                self.bits[(tokens >> 6) & (len(self.bits) - 1)] >> (tokens & 63) & 1
                == 1
            )
            yield starts[is_candidate], tokens[is_candidate]


def _shingle_size() -> Column:
    return F.least(F.size("words"), F.lit(SHINGLE_WORDS))


def _windows(window: int, items: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per sliding window, with its `words` and its shingle hashes as `tokens`."""
    words = TokenizedTexts(items["text"], ALPHANUMERIC_LOWERCASE_TABLE)
    starts, sizes, _ = words.shingles(window)
    shingle_sizes = np.minimum(sizes, SHINGLE_WORDS)
    shingle_counts = sizes - shingle_sizes + 1
    tokens = words.hashes(
        concat_ranges(starts, shingle_counts), np.repeat(shingle_sizes, shingle_counts)
    )
    return pa.record_batch(
        {
            "item_id": items["item_id"].take(words.text_of(starts)),
            "words": words.spelled(starts, sizes),
            "tokens": to_list_array(lengths_to_offsets(shingle_counts), tokens),
        }
    )


def _select_prefix_tokens(
    docs: DataFrame, windows: DataFrame, percent: int
) -> DataFrame:
    """For each distinct window, select the `token` and `offset` of the shingles rarest in `docs`."""
    min_overlap = F.expr(f"(size(tokens) * {percent} + 99) div 100")
    shingles = (
        windows.select("words", "tokens")
        .distinct()
        .select(
            "words",
            min_overlap.alias("needed"),
            (F.size("tokens") - min_overlap + 1).alias("prefix_size"),
            F.posexplode("tokens").alias("offset", "token"),
        )
    )
    sieve = _Sieve.of(windows.select("words", F.explode("tokens").alias("token")))

    def count_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, tokens = sieve.passed(
            TokenizedTexts(batch["text"], ALPHANUMERIC_LOWERCASE_TABLE)
        )
        return pa.record_batch(list(np.unique_counts(tokens)), ["token", "count"])

    batch_counts = map_text_batches(
        docs.select(sanitize_text()), count_tokens, "token bigint, count bigint"
    )
    frequencies = batch_counts.groupBy("token").agg(F.sum("count").alias("frequency"))
    by_frequency = Window.partitionBy("words").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    ranked = lookup_join(shingles, frequencies, "token").withColumn(
        "rank", F.rank().over(by_frequency)
    )
    prefixes = ranked.where(
        (F.col("rank") <= F.col("prefix_size")) & (F.col("frequency") > 0)
    )
    return prefixes.select("token", "offset", "words", "needed")


def _extract_probes(sieve: _Sieve, window: int, texts: pa.Array) -> pa.Array:
    """Return each text's shingles that pass the filter, with the context needed to verify them."""
    words = TokenizedTexts(texts, ALPHANUMERIC_LOWERCASE_TABLE)
    starts, tokens = sieve.passed(words)
    text_indices = words.text_of(starts)
    context_starts = np.maximum(
        starts - max(0, window - SHINGLE_WORDS), words.bounds[text_indices]
    )
    context_ends = np.minimum(starts + window, words.bounds[text_indices + 1])
    fields = {
        "token": tokens,
        "position": starts - words.bounds[text_indices],
        "lead": starts - context_starts,
        "context": words.spelled(context_starts, context_ends - context_starts),
    }
    probes = to_list_array(
        np.searchsorted(starts, words.bounds), pa.record_batch(fields).to_struct_array()
    )
    return pa.record_batch(
        {"n_words": words.counts, "probes": probes}
    ).to_struct_array()


def _verify_candidates(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the `row`, `start` and benchmark window `words` of each verified match."""
    length = F.size("words")
    start = F.col("position") - F.col("offset")
    candidates = doc_probes.select("row", "n_words", F.inline("probes")).join(
        prefixes, "token"
    )
    in_bounds = candidates.where((start >= 0) & (start + length <= F.col("n_words")))
    span = F.slice("context", (F.col("lead") - F.col("offset") + 1).cast("int"), length)
    compared = in_bounds.withColumn(
        "same", F.zip_with(span, "words", lambda a, b: a == b)
    )

    def shingle_matches_at(position: Column) -> Column:
        return F.array_min(F.slice("same", position, _shingle_size()))

    overlap = F.size(
        F.filter(F.sequence(F.lit(1), length - _shingle_size() + 1), shingle_matches_at)
    )
    return compared.where(overlap >= F.col("needed")).select(
        "row", start.alias("start"), "words"
    )


def _aggregate_hits(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate matches by `row` into a struct of matched word indices (`words`) and `item_ids`."""
    word_index = F.explode(F.sequence("start", F.col("start") + F.size("words") - 1))
    matched_items = (
        matches.select("row", "words")
        .distinct()
        .join(windows, "words")
        .select("row", "item_id")
    )
    hits = matches.select("row", word_index.alias("word")).unionByName(
        matched_items, allowMissingColumns=True
    )
    hit_indices = F.sort_array(F.collect_set("word")).alias("words")
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return hits.groupBy("row").agg(F.struct(hit_indices, item_ids))


def _consecutive_ranges(values: Column) -> Column:
    """Collapse consecutive values in a sorted array into ranges of `start` and exclusive `end`."""
    starts = F.filter(values, lambda n, i: ~F.get(values, i - 1).eqNullSafe(n - 1))
    inclusive_ends = F.filter(
        values, lambda n, i: ~F.get(values, i + 1).eqNullSafe(n + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")),
    )
