import hashlib

from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import create_df, rows
from tiffinhouse.llm.fingerprints import (
    diff_paragraphs,
    fingerprint_texts,
    first_diff_offset,
    dice_similarity,
    merkle_tree,
)

LINES = [prose(seed, 8) for seed in range(120)]


def hash_node(level: str, content: str) -> str:
    return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()


def reference_root_hash(text: str | None) -> str:
    sections = [""]
    for line in (text or "").split("\n"):
        sections[-1] += (leaf_hash := hash_node("paragraph", line))
        if not line or leaf_hash[0] in "01":
            sections.append("")
    return hash_node(
        "document",
        "".join(hash_node("section", leaves) for leaves in sections if leaves),
    )


def create_versions_df(spark, *pairs: tuple[str, str]):
    df = create_df(
        spark, "doc_id int, a string, b string", [(n, *p) for n, p in enumerate(pairs)]
    )
    return df.withColumns(
        {"before": merkle_tree(F.col("a")), "after": merkle_tree(F.col("b"))}
    )


def test_fingerprints_match_reference_and_are_unique_per_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n",
        "\n\n",
        "a\n",
        "\na",
        "a\nb",
        "b\na",
        "a\n\nb",
        "\n".join(LINES),
    ]
    texts.append("\n".join(map(str, range(30_000))))
    docs = documents(spark, [*texts, (3, "one"), (None, "one")]).withColumn(
        "tree", F.lit(1)
    )
    actual = fingerprint_texts(docs).select("text", "fingerprint").collect()
    assert len(actual) == len(texts) + 2
    assert all(fingerprint == reference_root_hash(text) for text, fingerprint in actual)
    assert len({fingerprint for _, fingerprint in actual}) == len(
        {text or "" for text in texts}
    )
    assert fingerprint_texts(documents(spark, [])).collect() == []


def test_inserting_paragraph_changes_only_one_section_hash(spark):
    row = create_versions_df(
        spark, ("\n".join(LINES), "\n".join([*LINES[:5], "new", *LINES[5:]]))
    ).first()
    before, after = (
        {node.hash for node in tree.sections} for tree in (row.before, row.after)
    )
    assert len(before) > 8 and len(before - after) == 1


def test_dice_similarity_is_fraction_of_shared_length(spark):
    pairs = [
        ("", ""),
        ("abc", "abd"),
        ("abc\nxyz", "abc\nuvw"),
        ("a\nb", "b\na"),
        ("a", "a\nbbb"),
    ]
    result_df = create_versions_df(spark, *pairs).select(
        "doc_id", dice_similarity(F.col("before"), F.col("after"))
    )
    assert [value for _, value in rows(result_df)] == [1.0, 0.0, 0.5, 1.0, 0.5]


def test_first_diff_offset_locates_edit_in_any_paragraph(spark):
    text = "\n".join(LINES)
    edited = [
        "\n".join([*LINES[:n], "edit", *LINES[n + 1 :]]) for n in range(len(LINES) + 1)
    ]
    truncated = ["\n".join(LINES[:n]) for n in range(1, len(LINES))]
    versions_df = create_versions_df(
        spark, *((text, other) for other in [*edited, *truncated, text])
    )
    actual = rows(
        versions_df.select("doc_id", first_diff_offset(F.col("before"), F.col("after")))
    )
    offsets = [sum(len(line) + 1 for line in LINES[:n]) for n in range(len(LINES) + 1)]
    assert [offset for _, offset in actual] == [*offsets, *offsets[1:-1], None]


def test_diff_paragraphs_locates_changes_in_both_versions(spark):
    texts = {"before": "\n".join(LINES)}
    texts["after"] = "\n".join(
        [*LINES[:9], "né\U0001f35c", *LINES[9:70], *LINES[71:], "end"]
    )
    versions_df = create_versions_df(spark, tuple(texts.values()), ("same", "same"))
    actual = rows(diff_paragraphs(versions_df.union(versions_df)))
    assert [
        (doc_id, side, texts[side][start:end]) for doc_id, side, start, end in actual
    ] == [
        (0, "after", "né\U0001f35c"),
        (0, "after", "end"),
        (0, "before", LINES[70]),
    ]


def test_plan_has_no_python_udfs_or_shuffles(spark, data_dir, capsys):
    fingerprint_texts(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
