"""Byte-level BPE in linear time, by backtracking from longest matches.

A token sequence equals the result of merging by rank if and only if every adjacent pair is
*compatible*, meaning that encoding the pair's bytes yields the same two tokens (Berglund and van
der Merwe, NCMA 2023). So instead of merging, the encoder takes the longest token compatible with
the previous one and backtracks if there is none, marking that position so it is never retried.
"""

import base64
import os
import struct
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.llm.batches import (
    apply_batch_udf,
    concat_text_bytes,
    to_list_array,
    sanitize_text,
)

RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the `RANK_FILE` vocabulary. Each piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16.0. `regex` recognises them, but tiktoken treats them
# as unassigned and splits them like symbols.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CODE_POINTS_PATTERN = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS
    )
    + "]"
)
_PLACEHOLDER_SYMBOL = "\N{REPLACEMENT CHARACTER}"

TOKEN_ID_BYTES = 4

_MAX_CACHE_SIZE = 1 << 18
_MAX_CACHED_PIECE_CHARS = 64


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read base64 tokens and their ranks from `path`, by default `RANK_FILE` in `$TOKENIZER_DIR`."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class BytePairEncoding:
    """A BPE tokenizer over a ranked vocabulary. Token bytes are stored as Latin-1 strings."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self._split_pattern = split_pattern
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._tokens: list[str | None] = [None] * (max(ranks.values()) + 1)
        self._halves: list[tuple[int, int] | None] = [None] * len(self._tokens)
        for token, rank in self._ranks.items():
            self._tokens[rank], self._halves[rank] = token, self._last_merge(token)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids packed into little-endian uint32 bytes."""
        get_ids = self._pieces.__getitem__
        return pa.array(
            [b"".join(map(get_ids, pieces)) for pieces in self._split(texts)],
            pa.binary(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or has an unknown id."""
        values = ids.values
        in_range = pc.and_(
            pc.greater_equal(values, 0), pc.less(values, len(self._tokens))
        )
        token_bytes = self._spellings.take(pc.if_else(in_range, values, None))
        joined = pc.binary_join(to_list_array(ids.offsets, token_bytes), pa.scalar(b""))
        return pc.if_else(ids.is_valid(), joined, None)

    def encode_piece(self, piece: str) -> list[int]:
        """Return the token ids of one piece, whose bytes are given as a Latin-1 string."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        tokens = self._tokens
        longest_prefix = self._shorter
        is_compatible = self._compatible
        # Positions are counted from the end of the piece because the automaton scans in reverse.
        longest_match: dict[int, int | None] = {}
        for position, token_id in self._automaton.iter(piece[::-1]):
            if position not in longest_match:
                longest_match[position] = token_id

        ids, position = [], len(piece) - 1
        token_id = longest_match[position]
        while True:
            if token_id is None:
                longest_match[position] = None
                position += len(tokens[ids[-1]])
                token_id = longest_prefix[ids.pop()]
            elif ids and not is_compatible(ids[-1], token_id):
                token_id = longest_prefix[token_id]
            else:
                ids.append(token_id)
                position -= len(tokens[token_id])
                if position < 0:
                    return ids
                token_id = longest_match[position]

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling; tasks rebuild the automaton and caches."""
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(type(self), name)
        }

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Pre-tokenize each text into pieces, using Unicode 16.0 character classes."""
        pattern = regex.compile(self._split_pattern)
        for value, has_newer_chars in zip(
            texts,
            pc.match_substring_regex(texts, _NEWER_CODE_POINTS_PATTERN).to_pylist(),
        ):
            text = value.as_py()
            if has_newer_chars:
                matches = pattern.finditer(
                    regex.sub(_NEWER_CODE_POINTS_PATTERN, _PLACEHOLDER_SYMBOL, text)
                )
                yield [text[match.start() : match.end()] for match in matches]
            else:
                yield pattern.findall(text)

    def _last_merge(self, token: str) -> tuple[int, int] | None:
        """Return the ids of the pair that merges into `token`, or None for a single byte."""
        parts, rank = list(token), self._ranks[token]
        while len(parts) > 2:
            pair_ranks = [
                self._ranks.get(left + right, rank)
                for left, right in zip(parts, parts[1:])
            ]
            merge_idx = pair_ranks.index(min(pair_ranks))
            if pair_ranks[merge_idx] >= rank:
                raise ValueError(
                    f"token {rank} is no merge of two tokens of lower rank"
                )
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return (
            (self._ranks[parts[0]], self._ranks[parts[1]]) if len(parts) == 2 else None
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo merges at the token boundary, latest first, checking no earlier merge crosses it."""
        ranks = self._ranks
        tokens = self._tokens
        merge_pairs = self._halves
        rank_limit = len(tokens)
        while ranks.get(tokens[left] + tokens[right], rank_limit) >= rank_limit:
            if merge_pairs[right] and (right >= left or not merge_pairs[left]):
                # Rank ties go to the leftmost merge, here the one that crosses the boundary.
                rank_limit = right + 1
                right = merge_pairs[right][0]
            elif merge_pairs[left]:
                rank_limit, left = left, merge_pairs[left][1]
            else:
                return True
        return False

    @cached_property
    def _compatible(self) -> Callable[[int, int], bool]:
        return lru_cache(_MAX_CACHE_SIZE // 2)(self._stay_apart)

    @cached_property
    def _pieces(self) -> "_PieceMemo":
        return _PieceMemo(self.encode_piece)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton of reversed tokens; yields each position's matches longest first."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self._ranks.items():
            automaton.add_word(token[::-1], rank)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> list[int | None]:
        """The id of each token's longest proper prefix in the vocabulary, if any."""

        def find_longest_prefix(token: str) -> int | None:
            token = token[:-1]
            while token and token not in self._ranks:
                token = token[:-1]
            return self._ranks[token] if token else None

        return [find_longest_prefix(token or "") for token in self._tokens]

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(
            [token and token.encode("latin-1") for token in self._tokens], pa.binary()
        )


class _PieceMemo(dict):
    """A cache of packed token ids for short pieces, cleared when full."""

    def __init__(self, encode_piece: Callable[[str], list[int]]):
        self._encode_piece = encode_piece

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode_piece(piece.encode().decode("latin-1"))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_CHARS:
            self[piece] = packed
        return packed


def encode_texts(
    docs: DataFrame, encoding: BytePairEncoding, packed: bool = False
) -> DataFrame:
    """Tokenize `text` without special tokens, adding `token_ids` and `n_tokens` columns.

    The ids are an `array<int>` or, if `packed`, a binary value of little-endian uint32s, the format
    that training jobs memory-map. Null or empty text yields no ids. Each row is encoded
    independently, in time linear in its length even if it is a single very long word.
    """
    if packed:
        ids = apply_batch_udf(encoding.encode, sanitize_text(), "binary")
        n_tokens = F.octet_length("token_ids") / TOKEN_ID_BYTES
    else:
        ids = apply_batch_udf(
            lambda texts: _unpack_token_ids(encoding.encode(texts)),
            sanitize_text(),
            "array<int>",
        )
        n_tokens = F.size("token_ids")
    return docs.withColumn("token_ids", ids).withColumn(
        "n_tokens", n_tokens.cast("bigint")
    )


def decode_ids(df: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Decode packed or unpacked `token_ids` into a `decoded` column.

    The column is binary because a slice of ids may end mid-character. It is null if the ids are
    null or any id is out of vocabulary.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return encoding.decode(
            ids if pa.types.is_list(ids.type) else _unpack_token_ids(ids)
        )

    return df.withColumn(
        "decoded", apply_batch_udf(decode_batch, F.col("token_ids"), "binary")
    )


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    data, byte_offsets = concat_text_bytes(packed.fill_null(b""), b"")
    offsets = pa.array(byte_offsets // TOKEN_ID_BYTES, pa.int32())
    ids = np.frombuffer(data, "<i4")
    return pa.ListArray.from_arrays(offsets, ids, mask=packed.is_null())
