"""Word vectors by random indexing (Kanerva et al. 2000; Sahlgren 2005), pooled per document.

Every word and spelling feature has a fixed, sparse, random *index vector*. Half of a word's vector
is the sum of its neighbours' index vectors over the whole corpus. The other half is the sum over
its spelling features, which gives rare words a useful representation too. Words are hashed into
`NUM_HASH_BUCKETS` buckets, so the table size is independent of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffinhouse.llm.batches import (
    concat_text_bytes,
    sum_partition_vectors,
    sanitize_text,
)
from tiffinhouse.llm.words import HASH_BASE, WHITESPACE_TABLE, TokenizedTexts

NUM_HASH_BUCKETS = 1 << 15
HALF_DIM = 32
EMBEDDING_DIM = 2 * HALF_DIM
POOLED_DIM = 2 * EMBEDDING_DIM + 3

_SIGNS = (1, 1, -1, -1)
_WORDS_AT_ONCE = 1 << 13
_LETTERS = bytes(range(ord("a"), ord("z") + 1))
_CHAR_CLASS_TABLE = bytes.maketrans(
    _LETTERS + _LETTERS.upper() + b"0123456789" + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class WordVectors:
    """Stores the index vectors' nonzero positions (`places`) and context vectors (`contexts`)."""

    places: np.ndarray
    contexts: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, seed: int = 0) -> "WordVectors":
        """Build context vectors by summing neighbours' index vectors in one pass over `docs`."""
        permutations = (
            np.random.default_rng(seed)
            .random((HALF_DIM, NUM_HASH_BUCKETS))
            .argsort(axis=0)
        )
        nonzero_positions = permutations[: len(_SIGNS)].astype(np.uint8)

        def sum_neighbour_vectors(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            sums = np.zeros(NUM_HASH_BUCKETS * HALF_DIM, np.int64)
            for batch in batches:
                words = TokenizedTexts(batch["text"], WHITESPACE_TABLE)
                buckets, (starts, _) = _hash_to_bucket(words.vocabulary_hashes)[
                    words.codes
                ], words.windows(2)
                bigrams = buckets[starts], buckets[starts + 1]
                for word, neighbour in (bigrams, bigrams[::-1]):
                    for positions, sign in zip(nonzero_positions, _SIGNS):
                        np.add.at(sums, word * HALF_DIM + positions[neighbour], sign)
            return sums

        sums = sum_partition_vectors(
            docs.select(sanitize_text()),
            sum_neighbour_vectors,
            NUM_HASH_BUCKETS * HALF_DIM,
        )
        contexts = _l2_normalize(sums.reshape(NUM_HASH_BUCKETS, HALF_DIM))
        # Subtract the mean to remove the effect of the few frequent neighbours all words share.
        contexts[contexts.any(axis=1)] -= contexts.sum(axis=0) / max(
            1, contexts.any(axis=1).sum()
        )
        return cls(nonzero_positions, _l2_normalize(contexts).astype(np.float16))

    def of(self, words: TokenizedTexts) -> np.ndarray:
        """Return a vector for each word in the batch's vocabulary."""
        vocab_size = len(words.vocabulary)
        spelling_vectors = np.zeros(vocab_size * HALF_DIM, np.float32)
        offsets = np.arange(vocab_size) * HALF_DIM
        for feature_index, values in enumerate(
            _extract_word_features(words.vocabulary)
        ):
            buckets = _hash_to_bucket(
                (values.astype(np.uint64) << 8 | feature_index) * np.uint64(HASH_BASE)
            )
            for positions, sign in zip(self.places, _SIGNS):
                spelling_vectors[offsets + positions[buckets]] += sign
        contexts = self.contexts.astype(np.float32)[
            _hash_to_bucket(words.vocabulary_hashes)
        ]
        return np.hstack(
            (contexts, _l2_normalize(spelling_vectors.reshape(vocab_size, HALF_DIM)))
        )

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool all of each text's word vectors into `POOLED_DIM` features (zeros if it has none).

        The features are the mean and standard deviation of the word vectors, the mean dot product
        of adjacent vectors, the L2 norm of the mean, and the log word count.
        """
        words = TokenizedTexts(texts, WHITESPACE_TABLE)
        vectors = self.of(words)
        sums, sum_squares = np.zeros((2, len(texts), EMBEDDING_DIM))
        dot_products = np.zeros(len(texts))
        for text_index, (text_start, text_end) in enumerate(
            zip(words.bounds, words.bounds[1:])
        ):
            for start in range(text_start, text_end, _WORDS_AT_ONCE):
                chunk_with_overlap = vectors[
                    words.codes[start : min(start + _WORDS_AT_ONCE + 1, text_end)]
                ]
                chunk = chunk_with_overlap[:_WORDS_AT_ONCE]
                sums[text_index] += np.einsum("ij->j", chunk)
                sum_squares[text_index] += np.einsum("ij,ij->j", chunk, chunk)
                dot_products[text_index] += np.vdot(
                    chunk_with_overlap[:-1], chunk_with_overlap[1:]
                )

        counts = np.maximum(words.counts, 1)
        means = sums / counts[:, None]
        stds = np.sqrt(np.maximum(sum_squares / counts[:, None] - means**2, 0))
        scalar_features = (
            dot_products / counts,
            np.linalg.norm(means, axis=1),
            np.log1p(words.counts),
        )
        return np.column_stack((means, stds, *scalar_features)).astype(np.float32)


def _extract_word_features(vocabulary: pa.Array) -> list[np.ndarray]:
    """Return each word's 1- and 2-byte suffixes, character classes at both ends and log2 length."""
    data, offsets = concat_text_bytes(vocabulary, b"  ")
    byte_values, char_classes = (
        np.frombuffer(buffer + b" ", np.uint8).astype(np.int32)
        for buffer in (data, data.translate(_CHAR_CLASS_TABLE))
    )
    first, last = offsets[:-1] + 2, offsets[1:] - 1
    return [
        byte_values[last],
        byte_values[last - 1] << 8 | byte_values[last],
        char_classes[last - 1] << 8 | char_classes[last],
        char_classes[first] << 8 | char_classes[first + 1],
        np.log2(last - first + 1).astype(np.int32),
    ]


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes // np.uint64((1 << 64) // NUM_HASH_BUCKETS)).astype(np.intp)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, 1e-9)[:, None]
