"""Score texts with a causal self-attention model over subwords, trained on the corpus itself.

The model uses a class-based softmax (Goodman, ICASSP 2001): the network predicts the class of the
next subword, and the probability within that class comes from corpus counts. The product is a
normalized distribution over the whole vocabulary that only needs a softmax over about 100 classes.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinhouse.llm.attention import (
    NO_INPUT,
    AttentionNetwork,
    AttentionConfig,
    Windows,
)
from tiffinhouse.llm.batches import (
    apply_batch_udf,
    to_binary_array,
    lengths_to_offsets,
    unique_column_name,
    concat_text_bytes,
    to_list_array,
    sum_partition_vectors,
    sanitize_text,
)
from tiffinhouse.llm.descent import Adam
from tiffinhouse.llm.unigrams import (
    TOKEN_STATS_SCHEMA,
    UnigramModel,
    lookup_word_stats,
    numbered,
    tally,
)
from tiffinhouse.llm.words import WHITESPACE_LOWERCASE_TABLE, TokenizedTexts
from tiffinhouse.runtime.scratch import materialize, temporary_path

# The corpus is hashed into eight splits. Each training phase is a (splits, learning rate) pair.
_NUM_DATA_SPLITS = 8
_TRAINING_PHASES = ((range(0, 1), 0.02), (range(1, 4), 0.01), (range(4, 8), 0.004))

_WINDOWS_PER_BATCH = 192
_TARGET_STEPS = 200
_MAX_EPOCHS = 8
_WORD_PIECE_PATTERN = r" ?[^ ]{1,64}"


def score_corpus(
    docs: DataFrame,
    is_training: Column,
    ranks: Mapping[bytes, int],
    config: AttentionConfig = AttentionConfig(),
) -> DataFrame:
    """Fit a `LanguageModel` and a `UnigramModel` on the `is_training` rows, then score all rows.

    Returns all columns except `text`, plus those added by each model's `score` and `train_tokens`.
    Each text is tokenized once for both models, and training and scoring reuse its subword IDs.
    """
    tokenizer = SubwordTokenizer(ranks)
    unigram_model = UnigramModel.fit(docs.where(is_training))
    ids_col, stats_col, is_training_col = (
        unique_column_name(docs, name) for name in ("_ids", "_tally", "_trains")
    )
    common_words, ends = unigram_model.common_words(), unigram_model.ends
    common_words = common_words.append_column(
        "ids", tokenizer.of_words(common_words["word"].combine_chunks())
    )

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, WHITESPACE_LOWERCASE_TABLE)
        word_stats = lookup_word_stats(words, common_words)
        packed = tokenizer.pack(words, word_stats["ids"].combine_chunks())
        return pa.StructArray.from_arrays(
            [packed, tally(words, word_stats, ends)], ["ids", "tally"]
        )

    tokenized = docs.withColumn(
        stats_col,
        apply_batch_udf(
            tokenize_batch, sanitize_text(), f"ids binary, tally {TOKEN_STATS_SCHEMA}"
        ),
    )
    columns = {
        ids_col: F.col(stats_col)["ids"],
        stats_col: numbered(F.col(stats_col)["tally"]),
        is_training_col: is_training,
    }
    with temporary_path(docs.sparkSession, "subwords") as path:
        features = materialize(tokenized.withColumns(columns).drop("text"), path)
        model = LanguageModel.fit(
            features.where(is_training_col), tokenizer, config, F.col(ids_col)
        )
        scored = unigram_model.score_tallied(
            model.score(features, F.col(ids_col)).drop(ids_col, is_training_col),
            stats_col,
        )
        return materialize(scored).withColumn(
            "train_tokens", F.lit(unigram_model.tokens).cast("bigint")
        )


class SubwordTokenizer:
    """Byte-level BPE tokenizer that encodes each word with a leading space."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.end = max(ranks.values()) + 1
        self._id_type = np.min_scalar_type(self.end)
        self._lengths = np.zeros(self.end, np.int64)
        self._lengths[list(ranks.values())] = list(map(len, ranks))

    def of_text(self) -> Column:
        """Encode the `text` column as packed token IDs."""

        def encode(texts: pa.Array) -> pa.Array:
            return self.pack(TokenizedTexts(texts, WHITESPACE_LOWERCASE_TABLE))

        return apply_batch_udf(encode, sanitize_text(), "binary")

    def of_words(self, words: pa.Array) -> pa.ListArray:
        data, byte_offsets = concat_text_bytes(words, b" ")
        ids = self._encoding.encode_to_numpy(data.decode(), disallowed_special=())
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._lengths[ids]), byte_offsets
        )
        return to_list_array(token_offsets, ids.astype(self._id_type))

    def pack(
        self, words: TokenizedTexts, cached_ids: pa.ListArray | None = None
    ) -> pa.Array:
        """Pack each text's token IDs, followed by the `end` token, into one binary value.

        `cached_ids` optionally provides precomputed IDs for the batch's vocabulary, with nulls for
        words that still need encoding.
        """
        cached_ids = (
            self.of_words(words.vocabulary) if cached_ids is None else cached_ids
        )
        missing = cached_ids.is_null().to_numpy(zero_copy_only=False)
        ids_by_word = pa.concat_arrays(
            [cached_ids, self.of_words(words.vocabulary.filter(missing))]
        )
        indices = np.where(
            missing, len(cached_ids) + missing.cumsum() - 1, np.arange(len(cached_ids))
        )
        encoded = ids_by_word.take(indices[words.codes])
        offsets = encoded.offsets.to_numpy()[words.bounds]
        terminated_ids = np.insert(encoded.values.to_numpy(), offsets[1:], self.end)
        return to_binary_array(offsets + np.arange(len(offsets)), terminated_ids)

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count per text."""
        data, offsets = concat_text_bytes(packed, b"")
        return (
            np.frombuffer(data, self._id_type),
            np.diff(offsets) // self._id_type.itemsize,
        )

    def counts(self, docs: DataFrame, ids: Column) -> np.ndarray:
        """Count the occurrences of each token ID in the packed `ids` of all rows."""

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            totals = np.zeros(self.end + 1, np.int64)
            for batch in batches:
                np.add.at(totals, self.unpack(batch["text"])[0], 1)
            return totals

        return sum_partition_vectors(
            docs.select(ids.alias("text")), count_tokens, self.end + 1
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_encoding"
        }

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "subwords",
            pat_str=_WORD_PIECE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


@dataclass(frozen=True)
class LanguageModel:
    """Class-based subword language model.

    `inputs`, `classes` and `log_shares` map each subword ID to its network input index, its class
    and its log probability within that class.
    """

    subwords: SubwordTokenizer
    shape: AttentionConfig
    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        tokenizer: SubwordTokenizer,
        config: AttentionConfig = AttentionConfig(),
        ids: Column | None = None,
    ) -> "LanguageModel":
        """Train on every token in `docs`, using the precomputed packed `ids` if given.

        In each phase, every task trains on its own partition starting from the shared weights, and
        the results are averaged, weighted by token count (federated averaging; McMahan et al.,
        AISTATS 2017). The weights therefore depend slightly on the partitioning. Empty input
        yields a uniform model.
        """
        ids = tokenizer.of_text() if ids is None else ids
        model = cls.untrained(tokenizer, tokenizer.counts(docs, ids), config)
        split_id = F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_DATA_SPLITS))
        for splits, learning_rate in _TRAINING_PHASES:
            texts = docs.where(split_id.isin(*splits)).select(ids.alias("text"))
            weighted_sums = sum_partition_vectors(
                texts, partial(model._descend, learning_rate), len(model.weights) + 1
            )
            if n_tokens := weighted_sums[-1]:
                model = replace(
                    model, weights=(weighted_sums[:-1] / n_tokens).astype(np.float32)
                )
        return model

    @classmethod
    def untrained(
        cls, tokenizer: SubwordTokenizer, counts: np.ndarray, config: AttentionConfig
    ) -> "LanguageModel":
        """Initialize a model that predicts each subword's smoothed frequency regardless of context.

        The most frequent subwords get their own input index and class. The rest share the last
        quarter of the input indices and are grouped into classes by their first byte.
        """
        counts = counts + 0.5
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        n_shared = config.inputs // 4
        inputs = NO_INPUT + 1 + rank
        inputs = np.where(
            inputs < config.inputs - n_shared,
            inputs,
            config.inputs - 1 - rank % n_shared,
        )

        first_bytes = np.zeros(len(counts), np.int64)
        first_bytes[list(tokenizer.ranks.values())] = [
            sum(token[:1]) for token in tokenizer.ranks
        ]
        is_singleton = rank < (n_singletons := config.classes * 5 // 8)
        byte_counts = np.bincount(
            first_bytes[~is_singleton], counts[~is_singleton], 256
        )
        byte_rank = np.argsort(np.argsort(-byte_counts, kind="stable"))
        byte_classes = np.minimum(
            n_singletons + byte_rank[first_bytes], config.classes - 1
        )
        classes = np.where(is_singleton, rank, byte_classes)

        class_totals = np.bincount(classes, counts, config.classes)
        weights = AttentionNetwork.initial_weights(
            config, class_totals / class_totals.sum()
        )
        lookup_tables = (
            x.astype(np.min_scalar_type(-x.max() - 1)) for x in (inputs, classes)
        )
        return cls(
            tokenizer,
            config,
            *lookup_tables,
            np.log(counts / class_totals[classes]),
            weights,
        )

    def score(self, docs: DataFrame, ids: Column | None = None) -> DataFrame:
        """Add `score` (log10 probability of the text's subwords and end token) and `n_subwords`.

        Words are tokenized as in `UnigramModel`, so case and whitespace differences are ignored.
        A null or blank text is scored as just the end token. Each text is scored independently of
        other rows and without truncation, using overlapping windows.
        """
        ids = self.subwords.of_text() if ids is None else ids
        score_struct = apply_batch_udf(
            self._score_packed, ids, "score double, n_subwords bigint"
        )
        result_cols = {name: F.col("score")[name] for name in ("n_subwords", "score")}
        return docs.withColumn("score", score_struct).withColumns(result_cols)

    def _score_packed(self, packed: pa.Array) -> pa.StructArray:
        ids, lengths = self.subwords.unpack(packed)
        windows = self._windows(ids, lengths)
        network = AttentionNetwork(self.shape, self.weights)
        window_log_probs = np.empty(len(windows.owners))
        for start in range(0, len(window_log_probs), _WINDOWS_PER_BATCH):
            rows = slice(start, start + _WINDOWS_PER_BATCH)
            log_probs = network.log_probabilities(
                windows.inputs[rows], windows.targets[rows]
            )
            window_log_probs[rows] = log_probs.sum(axis=1, dtype=np.float64)
        ids_by_text = np.split(ids, lengths_to_offsets(lengths)[1:-1])
        within_class_log_probs = [
            self.log_shares.take(token_ids).sum() for token_ids in ids_by_text
        ]
        scores = (
            np.bincount(windows.owners, window_log_probs) + within_class_log_probs
        ) / np.log(10)
        return pa.record_batch(
            {"score": scores, "n_subwords": lengths}
        ).to_struct_array()

    def _windows(self, ids: np.ndarray, lengths: np.ndarray) -> Windows:
        return Windows.over(self.shape, self.inputs[ids], self.classes[ids], lengths)

    def _descend(
        self, learning_rate: float, batches: Iterator[pa.RecordBatch]
    ) -> np.ndarray:
        """Train on one partition and return the weights scaled by its token count, then that count."""
        network = AttentionNetwork(self.shape, self.weights.copy())
        optimizer = Adam(network.vector, learning_rate)
        rng = np.random.default_rng(0)
        n_tokens = 0

        def train_epoch(windows: Windows) -> None:
            order = rng.permutation(len(windows.owners))
            for rows in np.split(
                order, range(_WINDOWS_PER_BATCH, len(order), _WINDOWS_PER_BATCH)
            ):
                optimizer.step(
                    network.gradient(windows.inputs[rows], windows.targets[rows])
                )

        for batch in batches:
            ids, lengths = self.subwords.unpack(batch["text"])
            windows, n_tokens = self._windows(ids, lengths), n_tokens + len(ids)
            train_epoch(windows)
        # Run extra epochs on small partitions, where a single pass would barely change the weights.
        for _ in range(_MAX_EPOCHS - 1):
            if 0 < optimizer.steps < _TARGET_STEPS:
                train_epoch(windows)
        return np.append(network.vector.astype(np.float64), 1) * n_tokens
