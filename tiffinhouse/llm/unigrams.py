"""Corpus word counts and a smoothed unigram language model."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinhouse.llm.batches import (
    apply_batch_udf,
    lengths_to_offsets,
    unique_column_name,
    to_list_array,
    split_batches,
    sanitize_text,
)
from tiffinhouse.llm.words import WHITESPACE_LOWERCASE_TABLE, TokenizedTexts
from tiffinhouse.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_path,
)

MAX_COMMON_WORDS = 1 << 18
MAX_COMMON_BYTES = 40

TOKEN_STATS_SCHEMA = (
    "struct<n_tokens: bigint, n_known: bigint, log_counts: double, rare: array<string>>"
)

_SMOOTHING = 0.5
_BATCHES_PER_COUNT = 8


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model over words split on ASCII whitespace, with A-Z lowercased.

    `words` holds the `count` of each `word`. Every text also has one end-of-sequence (EOS) token,
    which is included in `tokens` and `distinct`.
    """

    words: DataFrame
    ends: int
    tokens: int
    distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Count tokens across all rows, including duplicate rows."""
        partial_counts = docs.select(sanitize_text()).mapInArrow(
            _count_words, "word string, count bigint"
        )
        totals = {"tokens": F.zeroifnull(F.sum("count")), "distinct": F.count("*")}
        word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        (words, metrics), eos_count = (
            materialize_with_metrics(word_counts, totals),
            docs.count(),
        )
        return cls(
            words,
            eos_count,
            metrics["tokens"] + eos_count,
            metrics["distinct"] + bool(eos_count),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `n_tokens`, `n_known` and `base_score`, and drop `text`.

        `base_score` is the text's log10 probability with add-0.5 smoothing, treating all unknown
        words as one vocabulary entry. Null texts and texts with no words have only the EOS token.
        """
        stats_col = unique_column_name(docs, "_tally")
        common_words = self.common_words()
        eos_count = self.ends

        def compute_token_stats(texts: pa.Array) -> pa.Array:
            words = TokenizedTexts(texts, WHITESPACE_LOWERCASE_TABLE)
            return tally(words, lookup_word_stats(words, common_words), eos_count)

        token_stats = apply_batch_udf(
            compute_token_stats, sanitize_text(), TOKEN_STATS_SCHEMA
        )
        with temporary_path(docs.sparkSession, "unigrams") as path:
            stats_df = materialize(
                docs.withColumn(stats_col, numbered(token_stats)).drop("text"), path
            )
            return materialize(self.score_tallied(stats_df, stats_col))

    def score_tallied(self, stats_df: DataFrame, column: str) -> DataFrame:
        """Like `score`, for materialized rows whose `column` holds token stats from `numbered`."""
        stats = F.col(column)
        id_col = unique_column_name(stats_df, "_row")
        sums_col = unique_column_name(stats_df, "_rest")
        rare_words = stats_df.select(
            stats["row"].alias(id_col), F.explode(stats["rare"]).alias("word")
        )
        log_counts = F.sum(F.log10(F.zeroifnull("count") + _SMOOTHING)).alias(
            "log_counts"
        )
        sums = F.struct(F.count("count").alias("n_known"), log_counts).alias(sums_col)
        rare_stats = (
            rare_words.join(self.words, "word", "left").groupBy(id_col).agg(sums)
        )

        n_known, log_counts = (
            stats[name] + F.zeroifnull(F.col(sums_col)[name])
            for name in ("n_known", "log_counts")
        )
        log_total = float(np.log10(self.tokens + _SMOOTHING * (self.distinct + 1)))
        base_score = log_counts - stats["n_tokens"] * log_total
        results = {
            "n_tokens": stats["n_tokens"],
            "n_known": n_known,
            "base_score": base_score,
        }
        common_stats = stats_df.withColumn(column, stats.dropFields("rare")).withColumn(
            id_col, stats["row"]
        )
        return (
            common_stats.join(rare_stats, id_col, "left")
            .withColumns(results)
            .drop(id_col, column, sums_col)
        )

    def common_words(self) -> pa.Table:
        """Collect up to `MAX_COMMON_WORDS` of the most frequent short words as a lookup table.

        Every task holds a copy, so most words avoid a shuffle and `score_tallied` only has to join
        infrequent words.
        """
        short_words = self.words.where(F.octet_length("word") <= MAX_COMMON_BYTES)
        count_bits = F.length(F.bin("count"))
        capacity, min_bits = MAX_COMMON_WORDS, 64
        for bits, n_words in sorted(
            short_words.groupBy(count_bits).agg(F.count("*")).collect(), reverse=True
        ):
            if (capacity := capacity - n_words) >= 0:
                min_bits = bits
        return short_words.where(count_bits >= min_bits).toArrow().combine_chunks()


def numbered(token_stats: Column) -> Column:
    """Add a `row` id to the token stats. Ids are only stable once the rows are materialized."""
    return token_stats.withField("row", F.monotonically_increasing_id())


def lookup_word_stats(words: TokenizedTexts, common_words: pa.Table) -> pa.Table:
    """Look up the batch's vocabulary in `common_words`, returning nulls for rare words."""
    return common_words.drop_columns("word").take(
        pc.index_in(words.vocabulary, common_words["word"])
    )


def tally(words: TokenizedTexts, word_stats: pa.Table, eos_count: int) -> pa.Array:
    """Return `TOKEN_STATS_SCHEMA` per text: sums over EOS and common words, plus the rare words."""
    counts = word_stats["count"].fill_null(0).to_numpy()
    n_texts = len(words.counts)
    log_counts = np.where(counts > 0, np.log10(counts + _SMOOTHING), 0)[words.codes]
    text_indices = np.repeat(np.arange(n_texts), words.counts)
    is_rare = (counts == 0)[words.codes]
    n_rare = np.bincount(text_indices[is_rare], minlength=n_texts)
    fields = {
        "n_tokens": words.counts + 1,
        "n_known": words.counts - n_rare + bool(eos_count),
        "log_counts": np.bincount(text_indices, log_counts, n_texts)
        + np.log10(eos_count + _SMOOTHING),
        "rare": to_list_array(
            lengths_to_offsets(n_rare), words.vocabulary.take(words.codes[is_rare])
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts over several batches, halving the rows Spark has to aggregate."""
    tokenized = (
        TokenizedTexts(batch["text"], WHITESPACE_LOWERCASE_TABLE)
        for batch in split_batches(batches)
    )
    batch_counts = ((words.vocabulary, words.frequencies()) for words in tokenized)
    while chunk := list(itertools.islice(batch_counts, _BATCHES_PER_COUNT)):
        vocabularies, frequencies = zip(*chunk)
        merged = pa.concat_arrays(vocabularies).dictionary_encode()
        counts = np.bincount(merged.indices, np.concatenate(frequencies)).astype(
            np.int64
        )
        yield pa.record_batch({"word": merged.dictionary, "count": counts})
