"""A skip-chain conditional random field (Sutton and McCallum, 2004), with loopy belief propagation.

Chain edges connect adjacent tokens, and skip edges connect distant, similar tokens. Each edge rewards
matching endpoint labels, with one learned strength per edge type shared across all labels. A cue at one
mention therefore propagates to all the others, but repetition alone never produces an entity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from playledger.llm.hash_index import NOT_FOUND, HashIndex
from playledger.llm.training import minimize_adam

OUTSIDE, UNOBSERVED = 0, -1
SWEEPS = 16

_OBSERVED_LABEL_WEIGHT = 50.0
_INITIAL_STRENGTHS = (4.0, 4.0, 4.0)
_MIN_OCCURRENCES = 5
_MIN_CUE_PRECISION = 0.7
_STEPS = 80
_RATE = 0.6
_PENALTY = 0.003
_TRAINING_SWEEPS = 6


@dataclass(frozen=True)
class Graph:
    """Nodes with hashed features, one row per feature template, and two edge types as ``(2, n)`` arrays.

    ``shared_features`` describe the token itself, and their potential is split evenly across its ``repeats``
    linked nodes. ``cues`` describe the context and have full weight at every node.
    """

    shared_features: np.ndarray
    repeats: np.ndarray
    cues: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


@dataclass(frozen=True)
class SkipChainModel:
    """CRF parameters. ``weights`` is a label-by-feature matrix with a final zero column for unknown features."""

    features: HashIndex
    weights: np.ndarray
    strengths: np.ndarray

    @classmethod
    def fit(
        cls, graph: Graph, labels: np.ndarray, observed: np.ndarray, num_labels: int
    ) -> "SkipChainModel":
        """Maximize the L2-regularized likelihood of ``labels``, using belief propagation for expectations.

        Token features can lower an entity label's score but never raise it, so every entity must be
        connected to a cue or an observed node.
        """
        token_keys = _select_frequent_features(graph.shared_features)
        keys = np.concatenate(
            [token_keys, _select_predictive_cues(graph.cues, labels, observed)]
        )
        model = cls(
            HashIndex.of(keys),
            np.zeros((num_labels, len(keys) + 1)),
            np.array(_INITIAL_STRENGTHS),
        )
        one_hot_labels = np.arange(num_labels)[:, None] == labels
        edges = model._edges(graph)
        agreement_counts = np.array(
            [(labels[src] == labels[dst]).sum() for src, dst in edges]
        )
        active_features = list(model._active_features(graph))

        def constrain_weights() -> None:
            token_weights = model.weights[:, : len(token_keys)]
            token_weights[:] = np.minimum(token_weights - token_weights[OUTSIDE], 0)

        def compute_gradients() -> list[np.ndarray]:
            constrain_weights()
            beliefs = _Beliefs(
                model._scores(active_features, observed),
                edges,
                model.strengths,
                _TRAINING_SWEEPS,
            )
            errors = beliefs.marginals() - one_hot_labels
            weight_gradients = _PENALTY * model.weights
            for columns, values in active_features:
                for label, label_errors in enumerate(errors):
                    np.add.at(weight_gradients[label], columns, label_errors * values)
            weight_gradients[:, -1] = 0
            return [
                weight_gradients,
                beliefs.expected_equal_ends()
                - agreement_counts
                + _PENALTY * model.strengths,
            ]

        minimize_adam(
            [model.weights, model.strengths], compute_gradients, _STEPS, _RATE
        )
        constrain_weights()
        return model

    def marginals(
        self, graph: Graph, observed: np.ndarray, sweeps: int = SWEEPS
    ) -> np.ndarray:
        """Return the probability of each label (rows) at each node, conditioned on the ``observed`` labels."""
        scores = self._scores(list(self._active_features(graph)), observed)
        return _Beliefs(scores, self._edges(graph), self.strengths, sweeps).marginals()

    def _edges(self, graph: Graph) -> tuple[np.ndarray, ...]:
        """Group edges by type: chain edges from a node with a cue, other chain edges, and skip edges.

        A cue is not part of the entity it precedes, so chain edges into a node with a cue are dropped.
        """
        has_cue = np.logical_or.reduce(
            [self.features.find(keys) != NOT_FOUND for keys in graph.cues]
        )
        chain = graph.chain[:, ~has_cue[graph.chain[1]]]
        return chain[:, has_cue[chain[0]]], chain[:, ~has_cue[chain[0]]], graph.skips

    def _active_features(self, graph: Graph) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield from (
            (self.features.find(keys), 1 / graph.repeats)
            for keys in graph.shared_features
        )
        yield from (
            (self.features.find(keys), np.ones(len(keys))) for keys in graph.cues
        )

    def _scores(
        self, active_features: list[tuple[np.ndarray, np.ndarray]], observed: np.ndarray
    ) -> np.ndarray:
        scores = sum(
            self.weights.take(columns, axis=1) * values
            for columns, values in active_features
        )
        observed_scores = _OBSERVED_LABEL_WEIGHT * (
            np.arange(len(scores))[:, None] == observed
        )
        return np.where(observed == UNOBSERVED, scores, observed_scores).astype(
            np.float32
        )


class _Beliefs:
    """Sum-product messages after a fixed number of parallel sweeps, which keeps results independent of batching."""

    def __init__(
        self,
        scores: np.ndarray,
        edges: tuple[np.ndarray, ...],
        strengths: np.ndarray,
        sweeps: int,
    ):
        self._scores = scores
        self._ends = np.concatenate(edges, axis=1)
        self._kinds = np.repeat(
            np.arange(len(edges)), [edge_group.shape[1] for edge_group in edges]
        )
        self._kind_count = len(edges)
        self._bonus = np.expm1(strengths).astype(np.float32)[self._kinds]
        # Log-space messages from each edge to its two endpoints, per label.
        self._messages = np.zeros((len(scores), *self._ends.shape), np.float32)
        for _ in range(sweeps):
            self._messages = np.log(1 + self._bonus * self._cavities()[:, ::-1])

    def marginals(self) -> np.ndarray:
        return _softmax(self._totals())

    def expected_equal_ends(self) -> np.ndarray:
        """Return the expected number of edges with matching endpoint labels, per edge type."""
        p_match = self._cavities().prod(axis=1, dtype=float).sum(axis=0)
        return np.bincount(
            self._kinds,
            (self._bonus + 1) * p_match / (1 + self._bonus * p_match),
            self._kind_count,
        )

    def _totals(self) -> np.ndarray:
        totals = self._scores.copy()
        for label_totals, messages in zip(totals, self._messages):
            np.add.at(label_totals, self._ends.ravel(), messages.ravel())
        return totals

    def _cavities(self) -> np.ndarray:
        """Return the cavity distributions: the belief at each endpoint, excluding that edge's message."""
        return _softmax(self._totals().take(self._ends, axis=1) - self._messages)


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(scores - scores.max(axis=0), -_OBSERVED_LABEL_WEIGHT))
    return weights / weights.sum(axis=0)


def _select_frequent_features(features: np.ndarray) -> np.ndarray:
    keys, counts = np.unique(features, return_counts=True)
    return keys[counts >= _MIN_OCCURRENCES]


def _select_predictive_cues(
    cues: np.ndarray, labels: np.ndarray, observed: np.ndarray
) -> np.ndarray:
    """Select cues that usually precede an entity. Weaker cues would accumulate noise over many mentions."""
    is_unobserved = observed == UNOBSERVED
    keys, inverse, counts = np.unique(
        cues[:, is_unobserved].ravel(), return_inverse=True, return_counts=True
    )
    entity_counts = np.bincount(
        inverse, np.tile(labels[is_unobserved] != OUTSIDE, len(cues)), len(keys)
    )
    return keys[entity_counts >= _MIN_CUE_PRECISION * (counts + _MIN_OCCURRENCES)]
