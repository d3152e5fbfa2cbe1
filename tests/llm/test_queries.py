"""Test the corpus jobs end to end against reference SQL and a reference tokenizer."""

import hashlib
import re
import struct

import pytest

import corpus_pipeline
from tests.llm.support import build_reference_encoder, run_corpus_sql
from tests.support import assert_same_rows, read_source, rows
from tiffinhouse.crosscheck import load_statement
from tiffinhouse.llm import queries
from tiffinhouse.llm.bpe import read_ranks
from tiffinhouse.llm.corpus import read_table

QUERIES_WITH_SQL = [
    queries.benchmark_overlap,
    queries.repeated_passages,
    queries.near_duplicate_components,
]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("job", QUERIES_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    folder = str(data_dir / "sf0.01")
    actual = job(spark, folder).toArrow()
    expected = run_corpus_sql(folder, load_statement(job.__name__))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def test_token_round_trip_returns_token_id_and_text_digests(spark, data_dir):
    encoder = build_reference_encoder(read_ranks())
    expected = []
    for row in read_source(data_dir / "sf0.01", "documents"):
        token_ids = encoder.encode_ordinary(row["text"])
        digests = sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)), sha256(
            row["text"].encode()
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert rows(queries.token_round_trip(spark, str(data_dir / "sf0.01"))) == sorted(
        expected
    )
