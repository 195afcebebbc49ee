"""Quality classifier: a two-layer network over pooled word vectors, with temperature scaling.

The word vectors are learned from the whole corpus. The network is trained on a bounded sample of
labelled documents, part of which is held out for probability calibration. Text is the only input.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.arrays import matrix_to_lists
from fieldbook.llm.documents import labelled_sample
from fieldbook.llm.learning import Adam, prior_log_odds, sigmoid
from fieldbook.llm.random_indexing import (
    POOLED_SIZE,
    learn_word_vectors,
    pool_word_vectors,
)
from fieldbook.llm.texts import split_batches, iter_text_slices

HIDDEN_UNITS = 32
STEPS = 2000
BATCH_ROWS = 256
LEARNING_RATE = 0.005
WEIGHT_DECAY = 0.002
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.1, 10, 93)


class Network(NamedTuple):
    """An MLP with standardized inputs, one ReLU hidden layer and one temperature-scaled output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardized inputs, hidden activations and uncalibrated logits."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return sigmoid(self.forward(features)[2] / self.temperature)


class QualityClassifier(NamedTuple):
    """A fitted quality model that can score a text column of any DataFrame."""

    vectors: Broadcast
    network: Network

    def score(self, text: Column | str) -> Column:
        """Return P(high quality) for each full text. Null, empty and blank texts score the same."""

        @F.arrow_udf("double")
        def quality(column: pa.Array) -> pa.Array:
            pooled = (
                pool_word_vectors(column[chunk], self.vectors.value)
                for chunk in iter_text_slices(column)
            )
            return pa.array(
                np.concatenate([[], *map(self.network.probabilities, pooled)])
            )

        return quality(text)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_labelled: int = 20_000,
) -> QualityClassifier:
    """Learn word vectors from all `docs` and train the network on at most `max_labelled` of them.

    Rows with a null id or label are excluded from training, duplicate ids count once, and other
    columns are ignored. Unless both classes are present, every text gets the smoothed prior
    probability of label 1.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(learn_word_vectors(docs))

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = matrix_to_lists(pool_word_vectors(batch["text"], vectors.value))
            yield batch.select(["doc_id", "label"]).append_column("features", features)

    sample = (
        labelled_sample(docs, labels, label, max_labelled)
        .withColumn("doc_id", F.col("doc_id").cast("long"))
        .mapInArrow(extract_features, "doc_id long, label int, features array<double>")
        .toArrow()
        .sort_by([("label", "ascending"), ("doc_id", "ascending")])
    )
    features = np.asarray(sample["features"].combine_chunks().flatten()).reshape(
        -1, POOLED_SIZE
    )
    return QualityClassifier(vectors, fit_network(features, sample["label"].to_numpy()))


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train the network on minibatches, then fit its temperature on a held-out calibration set."""
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    network = Network(
        np.zeros(n_features),
        np.ones(n_features),
        rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.array([prior_log_odds(labels)]),
    )
    if len(np.unique(labels)) < 2:
        return network
    network = network._replace(
        centre=features.mean(axis=0), scale=features.std(axis=0) + 1e-3
    )
    calibration_mask = np.arange(1, len(labels) + 1) % CALIBRATION_STRIDE == 0
    hidden_params = [network.hidden_weights, network.hidden_bias]
    optimizer = Adam(
        [*hidden_params, network.output_weights, network.output_bias], LEARNING_RATE
    )
    for batch_indices in rng.choice(
        np.flatnonzero(~calibration_mask), (STEPS, BATCH_ROWS)
    ):
        optimizer.step(
            _gradients(network, features[batch_indices], labels[batch_indices])
        )
    logits = network.forward(features[calibration_mask])[2]
    return network._replace(
        temperature=fit_temperature(logits, labels[calibration_mask])
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes the cross-entropy of the scaled logits.

    The targets are smoothed as in Platt scaling, so that a small, perfectly classified sample does
    not drive every probability to 0 or 1.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _gradients(
    network: Network, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    inputs, hidden, logits = network.forward(features)
    logit_grads = (sigmoid(logits) - labels) / len(labels)
    hidden_grads = np.outer(logit_grads, network.output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_grads + WEIGHT_DECAY * network.hidden_weights,
        hidden_grads.sum(axis=0),
        hidden.T @ logit_grads + WEIGHT_DECAY * network.output_weights,
        logit_grads.sum(keepdims=True),
    ]
