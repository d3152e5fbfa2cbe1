import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_row_ids,
    prose,
    word_ngrams,
    split_on_whitespace,
)
from tiffinhouse.llm import batches, postings
from tiffinhouse.llm.substrings import merge_windows, remove_repeated_passages


def brute_force_passage_removal(rows: list[tuple], window: int) -> Counter:
    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in (
            word_ngrams(split_on_whitespace(text), window) if doc_id is not None else []
        ):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    results = Counter()
    for doc_id, text in rows:
        words, removed = split_on_whitespace(text), set()
        for start, ngram in enumerate(
            word_ngrams(words, window) if doc_id is not None else []
        ):
            if min_doc_ids[ngram] < doc_id:
                removed.update(range(start, start + window))
        deduplicated_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results[doc_id, len(words), len(removed), deduplicated_text] += 1
    return results


def collect_passage_removal(docs, window: int) -> Counter:
    result = remove_repeated_passages(docs, window).drop("removed")
    return Counter(map(tuple, result.collect()))


@pytest.mark.parametrize("window", [1, 4, 13])
def test_matches_brute_force_across_batches_and_buckets(spark, monkeypatch, window):
    monkeypatch.setattr(batches, "BATCH_BYTES", 2000)
    monkeypatch.setattr(postings, "TEXT_BYTES_PER_BUCKET", 9000)
    monkeypatch.setattr(postings, "MAX_TASKS", 3)
    rng = random.Random(window)
    passages = [prose(seed, rng.randint(3, 40), vocabulary=30) for seed in range(60)]
    texts = ["\n".join(rng.choices(passages, k=rng.randint(1, 5))) for _ in range(150)]
    rows = with_row_ids(texts + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS)
    rows += [rows[3], rows[140], (7, texts[8]), (None, texts[0]), (None, texts[0])]
    rows += [(-(2**63), texts[50]), (2**63 - 1, texts[51])]
    assert collect_passage_removal(
        documents(spark, rows), window
    ) == brute_force_passage_removal(rows, window)


def test_keeps_repeated_passage_only_in_lowest_doc_id(spark):
    passage = prose(1, 60)
    rows = [(9, f"a {passage} b"), (2, f"{passage}\t\t{passage}"), (5, passage.upper())]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert (result[9].text, result[9].removed) == ("a b", [(1, 61)])
    assert result[2].text == f"{passage} {passage}" and result[5].n_removed == 0


def test_merges_overlapping_and_adjacent_windows():
    assert merge_windows(np.array([0, 1, 4, 8, 20]), 3).tolist() == [
        [0, 7],
        [8, 11],
        [20, 23],
    ]
    assert merge_windows(np.array([], np.int64), 3).shape == (0, 2)


def test_handles_empty_table_and_column_name_collisions(spark):
    assert collect_passage_removal(documents(spark, []), 13) == Counter()
    colliding_columns = dict.fromkeys(
        ["keys", "owner", "n_words", "_parent_doc_id"], F.lit("x")
    )
    docs = documents(spark, ["a b c", "a b d"]).withColumns(colliding_columns)
    assert collect_passage_removal(docs, 2) == Counter(
        [(0, 3, 0, "a b c"), (1, 3, 2, "d")]
    )
