import os
import random
import struct
import time
import unicodedata

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, build_reference_encoder
from tests.support import create_df, read_source, rows
from tiffinhouse.llm.bpe import BytePairEncoding, decode_ids, encode_texts, read_ranks

ALPHABETS = [
    "ab",
    "aA ",
    "-=_*.",
    "01 ",
    " \n\t\x1c\x85\xa0x",
    "the ring's",
    "éñß漢\U0001f35c²٣́",
]


def encode_to_ids(encoding: BytePairEncoding, texts: list[str]) -> list[list[int]]:
    packed = encoding.encode(pa.array(texts)).to_pylist()
    return [[token for (token,) in struct.iter_unpack("<I", ids)] for ids in packed]


@pytest.fixture(scope="module")
def encoding() -> BytePairEncoding:
    return BytePairEncoding(read_ranks())


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken(data_dir, file):
    ranks = read_ranks(f"{os.environ['TOKENIZER_DIR']}/{file}")
    rng = random.Random(1)
    texts = [row["text"] for row in read_source(data_dir / "sf0.001", "documents")]
    for alphabet in ALPHABETS:
        texts += [
            "".join(rng.choices(alphabet, k=rng.randint(0, 90))) for _ in range(500)
        ]
    texts += [char * count for char in "a-= 0" for count in range(150)] + [
        "<|endoftext|>"
    ]
    expected = build_reference_encoder(ranks).encode_ordinary_batch(texts)
    assert encode_to_ids(BytePairEncoding(ranks), texts) == expected


def test_pretokenization_matches_tiktoken_for_assigned_and_unassigned_code_points(
    encoding,
):
    # Unicode planes beyond the first four contain no letters, numbers or whitespace.
    code_points = [n for n in range(0x40000) if unicodedata.category(chr(n)) != "Cs"]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    reference = build_reference_encoder(read_ranks())
    mismatches = [
        hex(code_point)
        for code_point, text, ids in zip(
            code_points, texts, encode_to_ids(encoding, texts)
        )
        if ids != reference.encode_ordinary(text)
    ]
    assert mismatches == []


@pytest.mark.parametrize("seed", range(5))
def test_encoding_matches_tiktoken_when_vocabulary_forces_backtracking(seed):
    rng = random.Random(seed)
    ranks = {bytes([byte]): byte for byte in range(256)}
    texts = ["".join(rng.choices("aab", k=rng.randint(2, 60))) for _ in range(400)]
    while len(ranks) < 300:
        reference = build_reference_encoder(ranks)
        ids = reference.encode_ordinary(rng.choice(texts))
        position = rng.randrange(len(ids))
        ranks.setdefault(
            reference.decode_bytes(ids[position : position + 2]), len(ranks)
        )
    expected = build_reference_encoder(ranks).encode_ordinary_batch(texts)
    assert encode_to_ids(BytePairEncoding(ranks), texts) == expected


def test_encodes_very_long_word_in_linear_time(encoding):
    def measure_cpu_seconds(length: int) -> float:
        word = "".join(random.Random(1).choices("etaoin", k=length))
        start = time.process_time()
        encoding.encode_piece(word)
        return time.process_time() - start

    assert measure_cpu_seconds(400_000) < 40 * measure_cpu_seconds(40_000)


def test_rejects_invalid_bpe_vocabulary():
    with pytest.raises(ValueError, match="no merge"):
        BytePairEncoding({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairEncoding({b"a": 0})


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, encoding, packed):
    docs = documents(spark, [*EDGE_CASE_TEXTS, (3, "one"), (None, "Hello world")])
    docs = docs.withColumns(
        {"token_ids": F.lit("x"), "decoded": F.lit(1), "other": F.lit(2)}
    )
    result = decode_ids(encode_texts(docs, encoding, packed), encoding).collect()
    reference = build_reference_encoder(read_ranks())
    assert len(result) == len(EDGE_CASE_TEXTS) + 2
    for row in result:
        ids = reference.encode_ordinary(row.text or "")
        assert row.token_ids == (struct.pack(f"<{len(ids)}I", *ids) if packed else ids)
        assert (row.n_tokens, row.decoded, row.other) == (
            len(ids),
            (row.text or "").encode(),
            2,
        )
    assert encode_texts(documents(spark, []), encoding, packed).collect() == []


def test_unknown_ids_decode_to_null(spark, encoding):
    ids = [[15496, 995], [], None, [15496, 10**6], [-1], [None], [127]]
    df = create_df(spark, "id int, token_ids array<int>", list(enumerate(ids)))
    decoded = [value for _, value in rows(decode_ids(df, encoding), "id", "decoded")]
    assert decoded == [b"Hello world", b"", None, None, None, None, b"\xc3"]
