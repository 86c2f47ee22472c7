"""Shared training utilities for the small models: bounded sampling and gradient descent."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

_MOMENTUM, _SMOOTHING = 0.9, 0.999


def sample_ids(labelled_df: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to ``limit`` distinct ``doc_id`` values by taking the lowest hashes."""
    ids_df = labelled_df.select("doc_id").distinct()
    normalized_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter so the final sort does not receive ``limit`` rows from every partition.
    candidates_df = ids_df.filter(
        normalized_hash <= (2 * limit + 100) / max(1, ids_df.count())
    )
    return candidates_df.orderBy(normalized_hash, "doc_id").limit(limit)


def minimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Optimize ``parameters`` in place with Adam (Kingma and Ba, 2015) and linear learning rate decay to zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - _SMOOTHING**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += (1 - _MOMENTUM) * (gradient - m)
            v += (1 - _SMOOTHING) * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
