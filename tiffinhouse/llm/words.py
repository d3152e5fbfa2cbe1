"""Vectorized word tokenization of text batches and Rabin-Karp hashing of word n-grams."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tiffinhouse.llm.batches import (
    lengths_to_offsets,
    concat_text_bytes,
    to_list_array,
    concat_ranges,
)

# Odd multipliers for two independent polynomial hashes modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15
SECOND_HASH_BASE = 0xD1342543DE82EF95

_SPACE = b" "


def build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a byte table mapping the regex class `separators` to spaces; optionally lowercase A-Z."""
    table = bytes(range(256))
    return re.sub(separators, _SPACE, table.lower() if fold_case else table)


WHITESPACE_TABLE = build_translation_table(rb"[\x20\x09-\x0D]", fold_case=False)
WHITESPACE_LOWERCASE_TABLE = build_translation_table(
    rb"[\x20\x09-\x0D]", fold_case=True
)
ALPHANUMERIC_LOWERCASE_TABLE = build_translation_table(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", fold_case=True
)


class TokenizedTexts:
    """A batch of texts stored as one flat, dictionary-encoded sequence of words.

    Text `i` has `counts[i]` words, at indices `bounds[i]` to `bounds[i + 1]` (exclusive). Word `j`
    is `vocabulary[codes[j]]`, so per-word values are computed once per distinct word in the batch.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        data, text_offsets = concat_text_bytes(texts, _SPACE)
        data = data.translate(translation_table) + _SPACE
        is_word_byte = np.frombuffer(data, np.uint8) != ord(_SPACE)
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(starts, text_offsets)
        self.counts = np.diff(self.bounds)

        offsets = lengths_to_offsets(ends - starts).astype(np.int32)
        buffers = pa.py_buffer(offsets), pa.py_buffer(data.translate(None, _SPACE))
        encoded = pa.StringArray.from_buffers(len(starts), *buffers).dictionary_encode()
        self.vocabulary: pa.StringArray = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each vocabulary word."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of every `size`-word window within a text, and the count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return shingle start indices, sizes and counts per text.

        Like `windows`, except that a text with 1 to `size - 1` words yields one shorter shingle.
        """
        sizes = np.clip(self.counts, 1, size)
        counts = self.counts - sizes + 1
        return concat_ranges(self.bounds[:-1], counts), np.repeat(sizes, counts), counts

    def hashes(
        self, starts: np.ndarray, sizes: np.ndarray | int, base: int = HASH_BASE
    ) -> np.ndarray:
        """Hash each n-gram as a polynomial in `base` over its word hashes, as signed 64-bit ints.

        The rolling hash is computed for all texts at once as a difference of prefix sums, rescaled
        by the modular inverse of the base, so the cost is independent of the n-gram size.
        """
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(
            self.vocabulary_hashes[self.codes] * self._powers(base), out=prefix_sums[1:]
        )
        scale = self._powers(pow(base, -1, 1 << 64))[starts]
        return ((prefix_sums[starts + sizes] - prefix_sums[starts]) * scale).view(
            np.int64
        )

    def spelled(self, starts: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        """Return the list of words in each n-gram."""
        return to_list_array(
            lengths_to_offsets(sizes),
            self.vocabulary.take(self.codes[concat_ranges(starts, sizes)]),
        )

    def joined(self, mask: np.ndarray) -> pa.StringArray:
        """Rebuild each text from the words selected by `mask`, separated by single spaces."""
        word_lists = to_list_array(
            lengths_to_offsets(mask)[self.bounds],
            self.vocabulary.take(self.codes[mask]),
        )
        return pc.binary_join(word_lists, " ")

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.codes), base, np.uint64))
