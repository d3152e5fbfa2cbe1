import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    with_row_ids,
    prose,
    split_on_whitespace,
)
from tests.support import rows
from tiffinhouse.llm import unigrams
from tiffinhouse.llm.attention import (
    NO_TARGET,
    AttentionNetwork,
    AttentionConfig,
    Windows,
)
from tiffinhouse.llm.bpe import read_ranks
from tiffinhouse.llm.corpus import in_fold, read_table
from tiffinhouse.llm.descent import allocate_parameters
from tiffinhouse.llm.language_model import LanguageModel, SubwordTokenizer, score_corpus
from tiffinhouse.llm.unigrams import UnigramModel
from tiffinhouse.llm.words import WHITESPACE_LOWERCASE_TABLE, TokenizedTexts

SMALL_CONFIG = AttentionConfig(
    inputs=7, classes=5, width=4, hidden=3, window=6, overlap=2
)


@pytest.fixture
def network() -> AttentionNetwork:
    return AttentionNetwork(
        SMALL_CONFIG,
        np.random.default_rng(1).normal(
            size=len(allocate_parameters(SMALL_CONFIG.weights))
        ),
    )


@pytest.fixture(scope="module")
def subwords() -> SubwordTokenizer:
    return SubwordTokenizer(read_ranks())


def build_windows(*sequences: list[int]) -> Windows:
    tokens = np.concatenate(sequences)
    return Windows.over(
        SMALL_CONFIG, tokens + 1, tokens, np.array(list(map(len, sequences)))
    )


def target_log_probs(network: AttentionNetwork, *sequences: list[int]) -> np.ndarray:
    inputs, targets, _ = build_windows(*sequences)
    return network.log_probabilities(inputs, targets)[targets != NO_TARGET]


def test_overlapping_windows_predict_each_token_once():
    inputs, targets, sequence_ids = build_windows([0, 1, 2, 3, 4], [2])
    assert inputs.tolist() == [
        [0, 0, 0, 1, 2, 3],
        [2, 3, 4, 5, 0, 0],
        [0, 0, 0, 3, 0, 0],
    ]
    assert targets.tolist() == [[0, 1, 2, 3], [4, -1, -1, -1], [2, -1, -1, -1]]
    assert sequence_ids.tolist() == [0, 0, 1]


def test_attention_is_causal_and_ignores_other_sequences(network):
    sequence = [3, 1, 4, 1, 0, 2, 2, 4, 0, 3, 1]
    expected = target_log_probs(network, sequence)
    for length in range(1, len(sequence)):
        actual = target_log_probs(network, [4, 4], sequence[:length] + [2, 0])
        assert actual[2 : 2 + length] == pytest.approx(expected[:length])


def test_next_class_probabilities_sum_to_one(network):
    log_probs = [
        target_log_probs(network, [3, 1, 4, 1, 0, target])[-1]
        for target in range(SMALL_CONFIG.classes)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    sequences = [3, 1, 4, 1, 0, 2, 2], [4, 0]
    gradient = network.gradient(*build_windows(*sequences)[:2])
    baseline = target_log_probs(network, *sequences).mean()
    for index, analytic_grad in enumerate(gradient):
        network.vector[index] += 1e-7
        numeric_grad = (baseline - target_log_probs(network, *sequences).mean()) / 1e-7
        assert numeric_grad == pytest.approx(analytic_grad, abs=1e-5)
        network.vector[index] -= 1e-7


def test_subwords_decode_to_normalized_text(subwords):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["Hello,  <|endoftext|>\nWorld"]
    ids, lengths = subwords.unpack(
        subwords.pack(TokenizedTexts(pa.array(texts), WHITESPACE_LOWERCASE_TABLE))
    )
    id_to_token = {rank: token for token, rank in subwords.ranks.items()} | {
        subwords.end: b"\n"
    }
    decoded = [
        b"".join(map(id_to_token.get, text_ids))
        for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ]
    normalized = [
        "".join(f" {word}" for word in split_on_whitespace(lowercase_ascii(text)))
        for text in texts
    ]
    assert decoded == [f"{line}\n".encode() for line in normalized]


def test_attention_learns_dependency_several_words_back(spark, subwords):
    rng = random.Random(1)
    colours = ["red", "blue", "green", "black", "white"]

    def make_text(repeat: bool) -> str:
        first_colours = rng.choices(colours, k=60)
        return " ".join(
            f"if {c} then so {c if repeat else rng.choice(colours)}"
            for c in first_colours
        )

    model = LanguageModel.fit(
        documents(spark, [make_text(True) for _ in range(2000)]), subwords
    )
    scored_df = model.score(documents(spark, [make_text(True), make_text(False)]))
    (_, repeated_score), (_, random_score) = rows(scored_df, "doc_id", "score")
    assert repeated_score == pytest.approx(60 * math.log10(1 / 5), rel=0.2)
    assert random_score < 2 * repeated_score


def test_trained_model_beats_frequency_baseline_on_held_out_documents(
    spark, data_dir, subwords
):
    docs = read_table(spark, str(data_dir / "sf0.01"), "documents")
    train_df = docs.where(~in_fold(1))
    held_out_df = docs.where(in_fold(1))
    trained_model = LanguageModel.fit(train_df, subwords)
    counts = subwords.counts(train_df, subwords.of_text())
    trained_score, baseline_score = (
        model.score(held_out_df).agg(F.sum("score")).first()[0]
        for model in (
            trained_model,
            LanguageModel.untrained(subwords, counts, AttentionConfig()),
        )
    )
    assert 0.92 * baseline_score < trained_score < 0
    class_prob_sums = np.bincount(
        trained_model.classes, np.exp(trained_model.log_shares)
    )
    assert class_prob_sums[class_prob_sums > 0] == pytest.approx(1)


def test_edge_case_scores_depend_only_on_text(spark, subwords):
    doc_rows = with_row_ids([*EDGE_CASE_TEXTS, prose(1, 30_000)]) + [
        (3, "one"),
        (None, "ONE\n"),
    ]
    docs = documents(spark, doc_rows).withColumns(
        dict.fromkeys(["score", "n_subwords"], F.lit("x"))
    )
    model = LanguageModel.fit(docs, subwords, replace(AttentionConfig(), classes=16))
    scored_rows = rows(model.score(docs), "text", "score")
    score_by_text = dict(scored_rows)
    assert len(scored_rows) == len(doc_rows) and all(
        -math.inf < score < 0 for _, score in scored_rows
    )
    assert score_by_text[None] == pytest.approx(score_by_text[""], rel=1e-4)
    assert score_by_text["ONE\n"] == pytest.approx(score_by_text["one"], rel=1e-4)


def test_models_fitted_on_empty_table_are_uniform(spark, subwords):
    empty_df = documents(spark, [])
    docs = documents(spark, ["the"])
    model = LanguageModel.fit(empty_df, subwords)
    unigram_model = UnigramModel.fit(empty_df)
    assert model.score(docs).first().score == pytest.approx(
        -2 * math.log10(50_257), rel=1e-4
    )
    assert rows(unigram_model.score(docs)) == [(0, 2, 0, 0.0)]
    assert unigram_model.score(model.score(empty_df)).collect() == []


def test_unigram_scores_match_brute_force_for_common_and_rare_words(spark, monkeypatch):
    monkeypatch.setattr(unigrams, "MAX_COMMON_WORDS", 20)
    train_texts = [prose(seed, 80) for seed in range(30)] + EDGE_CASE_TEXTS
    doc_rows = with_row_ids(train_texts[20:] + [prose(99, 300)]) + [
        (1, train_texts[21]),
        (None, "New ONE"),
    ]

    def tokenize(text: str | None) -> list:
        return [*split_on_whitespace(lowercase_ascii(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    conflicting_columns = {
        "source": F.col("text"),
        **dict.fromkeys(["word", "_row", "_ids"], F.lit(1)),
    }
    docs = documents(
        spark, doc_rows + [(-1, text) for text in train_texts]
    ).withColumns(conflicting_columns)
    scored_rows = score_corpus(docs, F.col("doc_id") == -1, read_ranks()).collect()

    assert len(scored_rows) == len(doc_rows) + len(train_texts)
    assert {row.train_tokens for row in scored_rows} == {counts.total()}
    for row in scored_rows:
        token_counts = [counts[token] for token in tokenize(row.source)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
