"""Document quality scoring with a small neural network over pooled word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.llm.batches import apply_batch_udf, bounded_sample, sanitize_text
from tiffinhouse.llm.descent import Adam, parameter_views, allocate_parameters
from tiffinhouse.llm.word_vectors import POOLED_DIM, WordVectors

MAX_EXAMPLES = 40_000
QUALITY_THRESHOLD = 0.3

_HIDDEN_UNITS = 32
_PARAMETER_SHAPES = {
    "hidden": (POOLED_DIM, _HIDDEN_UNITS),
    "hidden_bias": (_HIDDEN_UNITS,),
    "output": (_HIDDEN_UNITS,),
    "output_bias": (1,),
}
_TRAINING_STEPS = 1500
_BATCH_SIZE = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-4
_FEATURE_LIMIT = 8
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 121)


@dataclass
class Network:
    """Two-layer MLP over standardised features, calibrated by dividing logits by `temperature`."""

    centre: np.ndarray
    scale: np.ndarray
    vector: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> "Network":
        """Fit the weights on 80% of the examples and the temperature on the held-out 20%."""
        if not len(labels):
            return cls(
                np.zeros(POOLED_DIM),
                np.ones(POOLED_DIM),
                allocate_parameters(_PARAMETER_SHAPES),
            )
        network = cls(
            features.mean(axis=0),
            features.std(axis=0) + 1e-3,
            allocate_parameters(_PARAMETER_SHAPES),
        )
        held_out = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
        network._descend(
            features[~held_out], labels[~held_out], np.random.default_rng(seed)
        )
        if held_out.any():
            network.temperature = fit_temperature(
                network.logits(features[held_out]), labels[held_out]
            )
        return network

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(self._standardised(features.astype(np.float64)))[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def _standardised(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.centre) / self.scale, -_FEATURE_LIMIT, _FEATURE_LIMIT
        )

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = parameter_views(self.vector, _PARAMETER_SHAPES)
        hidden = np.maximum(inputs @ weights.hidden + weights.hidden_bias, 0)
        return hidden, hidden @ weights.output + weights.output_bias

    def _descend(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ):
        self.vector[:] = rng.normal(0, 0.02, len(self.vector))
        optimiser = Adam(self.vector, _LEARNING_RATE)
        gradient = allocate_parameters(_PARAMETER_SHAPES)
        weights = parameter_views(self.vector, _PARAMETER_SHAPES)
        grads = parameter_views(gradient, _PARAMETER_SHAPES)
        standardised = self._standardised(features)
        for batch_indices in rng.integers(
            len(labels), size=(_TRAINING_STEPS, _BATCH_SIZE)
        ):
            hidden, logits = self._forward(standardised[batch_indices])
            errors = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
            hidden_errors = np.outer(errors, weights.output) * (hidden > 0)
            grads.output[:], grads.output_bias[:] = errors @ hidden, errors.sum()
            grads.hidden[:] = standardised[batch_indices].T @ hidden_errors
            grads.hidden_bias[:] = hidden_errors.sum(axis=0)
            optimiser.step(gradient + _WEIGHT_DECAY * self.vector)


@dataclass(frozen=True)
class QualityClassifier:
    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "QualityClassifier":
        """Fit word vectors on all of `docs`, then train the network on `labels.quality`.

        Training uses at most `max_examples` labelled documents, sampled by the hash of `doc_id`.
        Labels other than 0 and 1 are ignored, and multiple labels for a document are averaged.
        Examples are deduplicated by `doc_id`. With no training examples, every score is 0.5.
        """
        vectors = WordVectors.fit(docs)
        valid_labels = labels.where(F.col("quality").isin(0, 1))
        targets = valid_labels.groupBy("doc_id").agg(
            F.avg("quality").cast("float").alias("label")
        )
        matched_targets = targets.join(
            docs.select("doc_id").distinct(), "doc_id", "semi"
        )
        sample = F.broadcast(bounded_sample(matched_targets, "doc_id", max_examples))

        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.array([row.tobytes() for row in vectors.pool(texts)], pa.binary())

        examples = docs.select("doc_id", "text").join(sample, "doc_id")
        examples = examples.withColumn(
            "features", apply_batch_udf(extract_features, sanitize_text(), "binary")
        )
        table = examples.groupBy("doc_id", "label").agg(
            F.min("features").alias("features")
        )
        table = table.toArrow().sort_by("doc_id")
        features = np.frombuffer(b"".join(table["features"].to_pylist()), np.float32)
        network = Network.fit(
            features.reshape(-1, POOLED_DIM), table["label"].to_numpy()
        )
        return cls(vectors, network)

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add `column` with the probability that each text is high quality.

        The score depends only on the full text. Null texts and texts with no words are scored
        using an all-zero feature vector.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.network.probabilities(self.vectors.pool(texts)))

        return docs.withColumn(
            column, apply_batch_udf(score_batch, sanitize_text(), "double")
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the scaling temperature that minimises log loss (Guo et al., ICML 2017).

    Applies Platt's label smoothing so that a perfectly classified calibration set does not push
    the probabilities to 0 and 1.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
