"""Small synthetic corpora and pure-Python reference implementations of word tokenization."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df
from tiffinhouse.llm.bpe import SPLIT_PATTERN

TABLES = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ÄB ü İ K \U0001f35c\U0001f35c 漢字 x\x00y\x1fz",
    "same " * 300,
    "w" * 20_000,
]


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text in which lower-numbered words are more frequent."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def documents(spark: SparkSession, rows: list, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs. A bare text uses its index as its ID."""
    return create_df(
        spark, "doc_id bigint, text string", with_row_ids(rows)
    ).repartition(partitions)


def with_row_ids(rows: list) -> list[tuple]:
    return [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def build_reference_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def write_corpus(corpus_dir: Path, **tables: list[dict]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name, columns in TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def run_corpus_sql(corpus_dir: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(
                f"create view {name} as select * from '{corpus_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
