import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import create_df, rows
from tiffinhouse.llm import word_vectors
from tiffinhouse.llm.corpus import read_table
from tiffinhouse.llm.quality import Network, QualityClassifier, fit_temperature
from tiffinhouse.llm.queries import quality_scores
from tiffinhouse.llm.word_vectors import HALF_DIM, POOLED_DIM, WordVectors
from tiffinhouse.llm.words import WHITESPACE_TABLE, TokenizedTexts


def labels(spark, values: list[tuple]):
    return create_df(spark, "doc_id bigint, quality int", values)


def test_classifies_held_out_documents_accurately(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored = quality_scores(spark, folder).where("held_out")
    labeled = scored.join(read_table(spark, folder, "labels"), "doc_id").toPandas()
    assert len(labeled) > 700
    assert (labeled.predicted == labeled.quality).groupby(
        labeled.quality
    ).mean().min() > 0.98
    assert ((labeled.score - labeled.quality) ** 2).mean() < 0.01


def test_words_with_same_context_have_similar_vectors(spark):
    texts = [f"the {pet} sleeps" for pet in ("cat", "dog")] + [
        "to run fast",
        prose(1, 500),
    ]
    vectors = WordVectors.fit(documents(spark, texts))
    cat, dog, run = vectors.of(
        TokenizedTexts(pa.array(["cat dog run"]), WHITESPACE_TABLE)
    )[:, :HALF_DIM]
    assert cat @ dog > 0.99 and cat @ run < 0.6
    repartitioned = WordVectors.fit(documents(spark, texts[::-1], partitions=1))
    assert np.array_equal(vectors.contexts, repartitioned.contexts)


def test_pooling_is_independent_of_chunk_size(spark, monkeypatch):
    texts = pa.array([prose(1, 1000), "", "one"])
    vectors = WordVectors.fit(documents(spark, texts.to_pylist()))
    unchunked = vectors.pool(texts)
    monkeypatch.setattr(word_vectors, "_WORDS_AT_ONCE", 7)
    assert vectors.pool(texts) == pytest.approx(unchunked, abs=1e-3)
    assert not unchunked[1].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    outcomes = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, outcomes.astype(float)) == pytest.approx(
        3, rel=0.1
    )


def test_network_learns_nonlinear_decision_boundary():
    features = np.zeros((3000, POOLED_DIM), np.float32)
    features[:, :2] = np.random.default_rng(1).normal(size=(3000, 2))
    same_sign = (features[:, 0] * features[:, 1] > 0).astype(np.float32)
    network = Network.fit(features[:2000], same_sign[:2000])
    assert (
        (network.probabilities(features[2000:]) > 0.5) == same_sign[2000:]
    ).mean() > 0.95


def test_handles_edge_case_rows_and_invalid_labels(spark):
    texts = [
        prose(seed, 60).replace(" ", " " if seed % 2 else "!! ") for seed in range(80)
    ]
    input_rows = [
        *texts,
        *EDGE_CASE_TEXTS,
        (1, texts[1]),
        (None, texts[0]),
        (900, texts[1]),
    ]
    label_rows = [(seed, seed % 2) for seed in range(60)]
    label_rows += [(1, 1), (2, None), (None, 1), (3, 7), (-5, 0)]
    docs = documents(spark, input_rows).withColumns(
        dict.fromkeys(["score", "label"], F.lit("x"))
    )
    classifier = QualityClassifier.fit(docs, labels(spark, label_rows), max_examples=50)
    scored = rows(classifier.score(docs), "text", "score")

    assert len(scored) == len(input_rows) and all(
        0 <= score <= 1 for _, score in scored
    )
    score_by_text = dict(scored)
    assert all(
        score == pytest.approx(score_by_text[text], abs=1e-9) for text, score in scored
    )
    assert score_by_text[None] == pytest.approx(score_by_text[""])
    assert [round(score_by_text[text]) for text in texts[60:]] == [0, 1] * 10


def test_handles_empty_labels_and_empty_corpus(spark):
    docs = documents(spark, ["a b"])
    empty_df = documents(spark, [])
    assert rows(
        QualityClassifier.fit(docs, labels(spark, [])).score(docs), "score"
    ) == [(0.5,)]
    assert (
        QualityClassifier.fit(empty_df, labels(spark, [(1, 1)]))
        .score(empty_df)
        .collect()
        == []
    )
