import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    with_row_ids,
    prose,
    word_ngrams,
    split_on_whitespace,
)
from tests.support import rows
from tiffinhouse.llm import batches, jaccard, overlap
from tiffinhouse.llm.jaccard import drop_near_duplicates, link_similar_documents
from tiffinhouse.llm.overlap import overlap_counts


def brute_force_components(
    doc_rows: list[tuple], shingle_size: int, percent: int
) -> Counter:
    doc_words = [split_on_whitespace(lowercase_ascii(text)) for _, text in doc_rows]
    shingles = [
        set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()
        for words in doc_words
    ]
    components = [{index} for index in range(len(doc_rows))]
    n_links = Counter()
    for a, b in itertools.combinations(range(len(doc_rows)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            n_links.update((a, b))
            for member in (merged := components[a] | components[b]):
                components[member] = merged

    def get_component_id(component: set[int]) -> int | None:
        return min({doc_rows[member][0] for member in component} - {None}, default=None)

    return Counter(
        (doc_id, len(shingles[n]), get_component_id(components[n]), n_links[n])
        for n, (doc_id, _) in enumerate(doc_rows)
    )


def collect_components(docs, *args) -> Counter:
    result_df = link_similar_documents(docs, *args)
    return Counter(rows(result_df, "doc_id", "n_shingles", "component_id", "n_links"))


def generate_near_duplicate_families(seed: int) -> list[str]:
    """Generate clusters that share passages, deriving each text by lightly editing an earlier one."""
    rng, texts = random.Random(seed), []
    for cluster in range(12):
        members = [
            f"{prose(cluster, rng.randint(3, 150))} {prose(99, cluster * 6)}".split()
        ]
        for _ in range(rng.choice([0, 2, 8, 70])):
            words = list(rng.choice(members))
            for _ in range(rng.randint(0, 3)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randint(0, 2)] = [
                    f"Edit{rng.randrange(9)}"
                ]
            members.append(words)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (2, 55)])
def test_components_match_brute_force_across_many_blocks(
    spark, monkeypatch, size, percent
):
    monkeypatch.setattr(batches, "BATCH_BYTES", 8000)
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 16)
    monkeypatch.setattr(jaccard, "BLOCK_ENTRIES", 1500)
    texts = generate_near_duplicate_families(size)
    doc_rows = with_row_ids(
        texts + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS + ["ONE", "one one", "Same " * 7]
    )
    doc_rows += [
        doc_rows[4],
        (9, texts[10]),
        (None, texts[0]),
        (None, "alone"),
        (None, None),
    ]
    assert collect_components(
        documents(spark, doc_rows), size, percent
    ) == brute_force_components(doc_rows, size, percent)


def generate_edited_copies(edit_counts: list[int]) -> list[str]:
    """Generate one copy of a 200-word text per edit count, replacing that many words in it."""
    rng, texts = random.Random(1), []
    for copy_id, count in enumerate(edit_counts):
        edit_positions = rng.sample(range(4, 196, 5), count)
        texts.append(
            " ".join(
                f"e{copy_id}" if n in edit_positions else f"w{n}" for n in range(200)
            )
        )
    return texts


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Use small blocks and record how many rows each matrix product replicates to its tiles."""
    row_counts, original_visits = [], jaccard._visits

    def spy_visits(blocked_df):
        row_counts.append(original_visits(blocked_df).count())
        return original_visits(blocked_df)

    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 16)
    monkeypatch.setattr(jaccard, "_visits", spy_visits)
    return row_counts


@pytest.mark.parametrize("edits", [2, 6], ids=["all linked", "none linked"])
def test_skips_matrix_product_for_cluster_resolved_by_bounds(spark, visits, edits):
    doc_rows = with_row_ids(generate_edited_copies([edits] * 150))
    assert collect_components(documents(spark, doc_rows)) == brute_force_components(
        doc_rows, 5, 80
    )
    assert visits == [0]


def test_preserves_links_between_clique_and_rest_of_cluster(spark, visits):
    texts = generate_edited_copies([0, 0] + [1, 2] * 70 + [3, 4, 5] * 4)
    doc_rows = with_row_ids(texts + texts[::9])
    assert collect_components(documents(spark, doc_rows)) == brute_force_components(
        doc_rows, 5, 80
    )
    assert sum(visits) < 4 * len(texts)


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    words = [f"w{index}" for index in range(200)]
    texts = [" ".join(words[: n_shingles + 4]) for n_shingles in (125, 100, 80, 64, 51)]
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(["row", "_match", "size"], F.lit("x"))
    )
    assert sorted(collect_components(docs)) == [
        (0, 125, 0, 1),
        (1, 100, 0, 2),
        (2, 80, 0, 2),
        (3, 64, 0, 1),
        (4, 51, 4, 0),
    ]


def test_handles_empty_table(spark):
    assert collect_components(documents(spark, [])) == Counter()


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text, other_text = prose(1, 200), prose(2, 200)
    doc_rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (3, other_text),
    ]
    doc_rows += [(7, None), (8, ""), (9, ""), (None, "alone")]
    docs = documents(spark, doc_rows).withColumns({"_key": F.lit(1), "match": F.lit(2)})
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(rows(deduped_df, "doc_id", "text")) == Counter(
        [doc_rows[1], *doc_rows[4:]]
    )


def test_overlap_counts_match_set_intersections_with_sparse_and_dense_columns(
    monkeypatch,
):
    monkeypatch.setattr(overlap, "_PANEL_CELLS", 500)
    monkeypatch.setattr(overlap, "_PAIRS_AT_ONCE", 50)
    rng = random.Random(1)
    left, right = (
        [{int(3000 ** rng.random()) for _ in range(60)} for _ in range(count)]
        for count in (70, 50)
    )
    counts = overlap_counts(pa.array(map(list, left)), pa.array(map(list, right)))
    assert counts.tolist() == [[len(a & b) for b in right] for a in left]
