import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    with_row_ids,
    prose,
    word_ngrams,
)
from tests.support import create_df, rows
from tiffinhouse.llm import batches, decontamination
from tiffinhouse.llm.decontamination import drop_contaminated, find_contamination


def create_benchmark_df(spark, items: list[tuple]):
    return create_df(spark, "item_id bigint, text string", items)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def contains(doc_ngram: tuple, item_ngram: tuple, percent: int) -> bool:
    size = min(3, len(item_ngram))
    matches = [
        a == b
        for a, b in zip(word_ngrams(doc_ngram, size), word_ngrams(item_ngram, size))
    ]
    return 100 * sum(matches) >= percent * len(matches)


def brute_force_contamination(
    doc_rows: list[tuple], items: list[tuple], window: int, percent: int
) -> Counter:
    benchmark_ngrams = {
        (item_id, item_ngram)
        for item_id, text in items
        if (item_words := tokenize_words(text))
        for item_ngram in word_ngrams(item_words, min(window, len(item_words)))
    }
    results = Counter()
    for doc_id, text in doc_rows:
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for item_id, item_ngram in benchmark_ngrams:
            for start, doc_ngram in enumerate(word_ngrams(words, len(item_ngram))):
                if (
                    doc_ngram == item_ngram
                    or percent < 100
                    and contains(doc_ngram, item_ngram, percent)
                ):
                    hit_positions.update(range(start, start + len(item_ngram)))
                    item_ids.add(item_id)
        results[
            doc_id,
            len(words),
            frozenset(hit_positions),
            *sorted(map(str, item_ids - {None})),
        ] += 1
    return results


def collect_contamination(docs, benchmark_df, *args) -> Counter:
    results = Counter()
    for row in find_contamination(docs, benchmark_df, *args).collect():
        hit_positions = frozenset(
            i for start, end in row.hit_spans for i in range(start, end)
        )
        assert row.n_hit == len(hit_positions) and not any(
            end in hit_positions for _, end in row.hit_spans
        )
        results[row.doc_id, row.n_words, hit_positions, *row.item_ids] += 1
    return results


@pytest.mark.parametrize(
    ("window", "percent", "sieve_bits"), [(10, 100, 1 << 20), (7, 40, 64)]
)
def test_contamination_matches_brute_force(
    spark, monkeypatch, window, percent, sieve_bits
):
    monkeypatch.setattr(batches, "BATCH_BYTES", 1500)
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", sieve_bits)
    rng = random.Random(window)
    passages = [
        prose(seed, length, 40)
        for seed, length in enumerate([2, 3, 6, 9, 10, 11, 20, 30])
    ]
    items = [
        *enumerate(passages, start=7),
        (2, passages[-1]),
        (2, "One"),
        (None, "same same"),
    ]
    items += [(3, None), (4, "?!"), (5, "äb Ü"), (6, "Äb, ü"), items[0]]

    def make_fragment() -> str:
        words = rng.choice(passages).split()[rng.choice([0, 0, 1, 5]) :]
        leaked_text = rng.choice([" ", ", ", "_\n"]).join(
            words[: rng.choice([9, 10, 99])]
        )
        return rng.choice(
            [leaked_text, leaked_text.upper(), prose(rng.random(), 8, 40)]
        )

    texts = [
        " ".join(make_fragment() for _ in range(rng.randint(1, 4))) for _ in range(70)
    ]
    doc_rows = with_row_ids(texts + EDGE_CASE_TEXTS) + [
        (1, texts[1]),
        (1, texts[2]),
        (None, passages[6]),
    ]
    actual = collect_contamination(
        documents(spark, doc_rows), create_benchmark_df(spark, items), window, percent
    )
    assert actual == brute_force_contamination(doc_rows, items, window, percent)


def test_handles_empty_tables(spark):
    assert collect_contamination(
        documents(spark, ["a b", None]), create_benchmark_df(spark, [])
    ) == Counter([(0, 2, frozenset()), (1, 0, frozenset())])
    assert (
        collect_contamination(
            documents(spark, []), create_benchmark_df(spark, [(1, "a b")])
        )
        == Counter()
    )


def test_drops_only_contaminated_rows_and_preserves_columns(spark):
    item = prose(1, 30)
    nine_words = " ".join(item.split()[5:14])
    doc_rows = [
        (1, f"x {item}"),
        (1, "clean"),
        (2, f"x {nine_words} x"),
        (None, item),
        (3, None),
    ]
    conflicting_columns = dict.fromkeys(["_key", "row", "n_hit", "words"], F.lit("x"))
    docs = documents(spark, doc_rows + doc_rows).withColumns(conflicting_columns)
    clean_df = drop_contaminated(docs, create_benchmark_df(spark, [(1, item)]))
    assert clean_df.columns == docs.columns
    assert Counter(rows(clean_df, "doc_id", "text")) == Counter(
        [doc_rows[1], doc_rows[2], doc_rows[4]] * 2
    )
