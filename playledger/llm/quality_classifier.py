"""Score document quality with a small neural network over pooled random-indexing word vectors.

The word vectors are learned unsupervised from all texts. The network is trained on a bounded
sample of labelled documents, part of which is held out to calibrate its probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct

from playledger.llm.batches import annotate
from playledger.llm.training import minimize_adam, sample_ids
from playledger.llm.word_vectors import (
    POOLED_SIZE,
    pool_word_vectors,
    train_word_vectors,
)
from playledger.operators.skew import materialize_compact

MAX_EXAMPLES = 20_000
MIN_SCORE = 0.3

_HIDDEN_UNITS = 48
_STEPS = 3000
_BATCH = 128
_RATE = 0.01
_WEIGHT_DECAY = 3e-4
_CALIBRATION_FOLDS = 5
_TEMPERATURES = np.geomspace(0.5, 8, 81)
_MAX_DEVIATIONS = 8


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardized inputs, one ReLU hidden layer and a sigmoid output."""

    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardized inputs, hidden activations and logits."""
        inputs = np.clip(
            (features - self.center) / self.scale, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        hidden = np.maximum(
            0, np.einsum("ni,ih->nh", inputs, self.hidden_weights) + self.hidden_bias
        )
        return (
            inputs,
            hidden,
            np.einsum("nh,h->n", hidden, self.output_weights) + self.output_bias,
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.layers(features)[-1] / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier of about 4 MB, whose only input is the text."""

    vectors: np.ndarray
    network: Network

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        return self.network.probabilities(pool_word_vectors(self.vectors, texts)) * [
            bool(text.strip()) for text in texts
        ]


def train_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train word vectors on all ``documents``, and the network on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``. Rows whose quality is not 0 or 1, or that have no matching document,
    are ignored; multiple labels for a document are averaged. Without examples of both classes, the network
    always predicts the smoothed positive rate, which is 0.5 if there are no examples.
    """
    vectors = train_word_vectors(documents)
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(vectors)
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    matched_labels = materialize_compact(
        mean_labels.join(documents.select("doc_id").distinct(), "doc_id")
    )
    targets = matched_labels.join(
        broadcast(sample_ids(matched_labels, max_examples)), "doc_id"
    )
    texts = documents.select("doc_id", "text").join(broadcast(targets), "doc_id")
    pooled = annotate(
        texts,
        lambda batch: {
            "features": list(pool_word_vectors(broadcast_vectors.value, batch))
        },
        "features array<double>",
    )
    examples = (
        pooled.groupBy("doc_id", "target")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = pc.list_flatten(examples["features"]).to_numpy().reshape(-1, POOLED_SIZE)
    return QualityModel(vectors, fit_network(features, examples["target"].to_numpy()))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality. Null, empty and blank texts score 0.

    All rows are preserved, and identical texts get identical scores. An existing ``score`` column is replaced,
    and empty input produces no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return annotate(
        documents,
        lambda texts: {"score": broadcast_model.value.scores(texts)},
        "score double",
    )


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents that score at least ``min_score``, with their columns unchanged."""
    scored = score_quality(documents.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("score") >= min_score).select("row.*")


def fit_network(features: np.ndarray, targets: np.ndarray) -> Network:
    """Fit the weights on 80% of the examples and calibrate the temperature on the held-out 20%."""
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    positive_rate = (targets.sum() + 1) / (len(targets) + 2)
    network = Network(
        center=np.zeros(num_features),
        scale=np.ones(num_features),
        hidden_weights=rng.normal(0, num_features**-0.5, (num_features, _HIDDEN_UNITS)),
        hidden_bias=np.zeros(_HIDDEN_UNITS),
        output_weights=np.zeros(_HIDDEN_UNITS),
        output_bias=np.log([positive_rate / (1 - positive_rate)]),
    )
    if len(np.unique(targets)) < 2:
        return network
    holdout_indices, train_indices = np.split(
        rng.permutation(len(targets)), [len(targets) // _CALIBRATION_FOLDS]
    )
    network = replace(
        network,
        center=features[train_indices].mean(axis=0),
        scale=features[train_indices].std(axis=0) + 1e-6,
    )

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.choice(train_indices, _BATCH)
        inputs, hidden, logits = network.layers(features[batch_indices])
        logit_grads = (_sigmoid(logits) - targets[batch_indices]) / _BATCH
        hidden_grads = np.outer(logit_grads, network.output_weights) * (hidden > 0)
        return [
            np.einsum("ni,nh->ih", inputs, hidden_grads)
            + _WEIGHT_DECAY * network.hidden_weights,
            hidden_grads.sum(axis=0),
            np.einsum("nh,n->h", hidden, logit_grads)
            + _WEIGHT_DECAY * network.output_weights,
            logit_grads.sum(keepdims=True),
        ]

    weights = [
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    ]
    minimize_adam(weights, compute_gradients, _STEPS, _RATE)
    return replace(
        network,
        temperature=fit_temperature(
            network.layers(features[holdout_indices])[-1], targets[holdout_indices]
        ),
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes log loss (Guo et al., 2017), regularized towards 1 by a weak prior."""
    scaled_logits = logits / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled_logits) - targets * scaled_logits).sum(
        axis=1
    ) + np.log(_TEMPERATURES) ** 2
    return float(_TEMPERATURES[losses.argmin()])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
