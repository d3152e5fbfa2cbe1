import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, with_row_ids
from tests.support import rows
from tiffinhouse.llm import sharding
from tiffinhouse.llm.sharding import assign_shards, write_shards

MAX_SHARD_BYTES = 2000


def generate_corpus(count: int) -> list[tuple]:
    rng = random.Random(1)
    return [
        (doc_id, "é" * int(rng.expovariate(1 / 60)))
        for doc_id in range(100, 100 + count)
    ]


def size(text: str | None) -> int:
    return len((text or "").encode())


def reference_shard_prefixes(
    hashed_rows: list[tuple], prefix: str = ""
) -> dict[int, str]:
    """Assign shard prefixes to (doc_id, hash bits, size) rows by recursive extendible hashing."""
    if len(hashed_rows) == 1 or sum(row[2] for row in hashed_rows) <= MAX_SHARD_BYTES:
        return {row[0]: prefix for row in hashed_rows}
    buckets = {
        bit: [row for row in hashed_rows if row[1].startswith(prefix + bit)]
        for bit in "01"
    }
    return reference_shard_prefixes(
        buckets["0"], prefix + "0"
    ) | reference_shard_prefixes(buckets["1"], prefix + "1")


def collect_shard_prefixes(docs) -> dict[int, str]:
    return dict(rows(assign_shards(docs, MAX_SHARD_BYTES), "doc_id", "shard.prefix"))


def test_splits_only_oversized_buckets(spark):
    docs = documents(spark, generate_corpus(600) + [(1, "x" * 3 * MAX_SHARD_BYTES)])
    doc_hashes = rows(docs.select("doc_id", F.xxhash64("doc_id"), "text"))
    hashed_rows = [
        (doc_id, f"{id_hash % 2**64:064b}", size(text))
        for doc_id, id_hash, text in doc_hashes
    ]
    actual = collect_shard_prefixes(docs)
    assert actual == reference_shard_prefixes(hashed_rows)
    assert len({len(prefix) for prefix in actual.values()}) > 2


def test_adding_documents_only_splits_existing_shards(spark):
    before = collect_shard_prefixes(
        documents(spark, generate_corpus(500), partitions=1)
    )
    after = collect_shard_prefixes(documents(spark, generate_corpus(530), partitions=7))
    assert all(after[doc_id].startswith(prefix) for doc_id, prefix in before.items())
    assert sum(after[doc_id] == prefix for doc_id, prefix in before.items()) > 350


def test_size_limit_holds_with_hot_keys_and_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_COPIES_PER_TASK", 64)
    input_rows = (
        with_row_ids(EDGE_CASE_TEXTS) + generate_corpus(200) + [(77, "copy " * 9)] * 300
    )
    input_rows += [(None, f"no id {i} " * 5) for i in range(200)]
    colliding_columns = dict.fromkeys(
        ["shard", "_address", "_slot", "row", "content", "count"], F.lit("x")
    )
    docs = documents(spark, input_rows).withColumns(colliding_columns)
    result = assign_shards(docs, MAX_SHARD_BYTES)
    assert result.columns == docs.columns

    sizes_by_shard = defaultdict(list)
    output_rows = result.collect()
    for row in output_rows:
        sizes_by_shard[row.shard].append(size(row.text))
    assert Counter((row.doc_id, row.text) for row in output_rows) == Counter(input_rows)
    assert {row["_address"] for row in output_rows} == {"x"}
    for shard, sizes in sizes_by_shard.items():
        assert (shard.n_rows, shard.n_bytes) == (len(sizes), sum(sizes))
        assert sum(sizes) <= MAX_SHARD_BYTES or len(sizes) == 1
    prefixes = sorted(shard.prefix for shard in sizes_by_shard)
    assert not any(
        next_prefix.startswith(prefix)
        for prefix, next_prefix in zip(prefixes, prefixes[1:])
    )


def test_small_table_has_one_shard_and_empty_table_has_none(spark):
    assert collect_shard_prefixes(documents(spark, ["a", None])) == {0: "", 1: ""}
    assert collect_shard_prefixes(documents(spark, [])) == {}


def test_writes_one_file_per_shard(spark, tmp_path):
    docs = documents(spark, generate_corpus(100)).withColumn("shard", F.lit("own"))
    write_shards(docs, str(tmp_path / "shards"), MAX_SHARD_BYTES)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, *docs.columns) == rows(docs)
    sizes = rows(written_df.groupBy("shard_id").agg(F.sum(F.octet_length("text"))))
    assert len(written_df.inputFiles()) == len(sizes) > 4
    assert max(total for _, total in sizes) <= MAX_SHARD_BYTES


def test_plan_has_no_python_udfs_or_hash_shuffle(spark, data_dir, capsys):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assign_shards(docs, 50_000).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Exchange hashpartitioning")
    )
