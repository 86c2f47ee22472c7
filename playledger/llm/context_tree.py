"""Context-tree weighting over byte n-gram counts (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions, most significant bit first. Each decision, identified by its
bit prefix, has its own tree whose nodes are contexts of 0 to ``depth`` preceding bytes. A node predicts the
next bit with the Krichevsky-Trofimov (KT) estimator and mixes two hypotheses with equal priors: use its
own estimate, or split on a longer context. The prediction is the posterior mixture of the
estimates at all depths.

Each tree level is a DataFrame, so the model stays distributed.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    call_function,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    log10,
    log1p,
    sequence,
    shiftright,
    when,
)

from playledger.sources.scratch import materialize

_NODE_KEY = ["context", "decision"]
_STIRLING_SHIFT = 8


def log_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Return the ``log10`` probability of each ``gram``'s last byte given its preceding bytes.

    ``gram`` packs ``depth + 1`` bytes into a little-endian integer, and ``trained`` is its count in the
    training corpus. Unseen n-grams are also assigned a probability.
    """
    byte = shiftright("gram", 8 * depth) + 256
    position = col("position")
    decisions = ngrams.select(
        "*", explode(sequence(lit(1), lit(8))).alias("position")
    ).select(
        "gram",
        "trained",
        col("gram").bitwiseAND((1 << 8 * depth) - 1).alias("context"),
        call_function("shiftright", byte, position).cast("smallint").alias("decision"),
        (bit_get(byte, position - 1) == 1).alias("is_one"),
    )
    predictions = decisions.join(
        _compute_leaf_probabilities(_compute_node_weights(decisions, depth)), _NODE_KEY
    )
    probability = when(col("is_one"), col("p_ones")).otherwise(col("p_zeros"))
    return predictions.groupBy("gram").agg(F.sum(log10(probability)).alias("log10"))


def _compute_node_weights(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Return the tree levels from root to leaves. ``stop`` is the posterior weight of a node's own estimate."""
    ones = col("trained") * col("is_one").cast("bigint")
    leaves = decisions.groupBy(*_NODE_KEY).agg(
        F.sum(col("trained") - ones).alias("zeros"), F.sum(ones).alias("ones")
    )
    levels = [
        materialize(leaves).withColumns({"log_weighted": _log_kt(), "stop": lit(1.0)})
    ]
    for _ in range(depth):
        by_parent = levels[0].groupBy(_parent_context().alias("context"), "decision")
        child_totals = by_parent.agg(
            *(F.sum(name).alias(name) for name in ("zeros", "ones", "log_weighted"))
        )
        log_stop = col("log_own")
        log_split = col("log_weighted")
        log_mixture = (
            greatest(log_stop, log_split)
            + log1p(exp(-F.abs(log_stop - log_split)))
            - math.log(2)
        )
        level = materialize(child_totals).withColumn("log_own", _log_kt())
        levels.insert(
            0,
            level.withColumns(
                {
                    "log_weighted": log_mixture,
                    "stop": 1 / (1 + exp(log_split - log_stop)),
                }
            ),
        )
    return levels


def _compute_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute ``p_zeros`` and ``p_ones`` at each leaf.

    A node's mixture weight is ``stop`` times the weight remaining after its ancestors.
    """
    previous_level = None
    for level in levels:
        if previous_level is None:
            nodes = level.withColumns(
                {"p_zeros": lit(0.0), "p_ones": lit(0.0), "left": lit(1.0)}
            )
        else:
            parents = previous_level.withColumnRenamed("context", "parent")
            nodes = level.withColumn("parent", _parent_context()).join(
                parents, ["parent", "decision"]
            )
        weight, total_count = col("left") * col("stop"), col("zeros") + col("ones")
        estimates = {
            f"p_{count_col}": (col(count_col) + 0.5) / (total_count + 1)
            for count_col in ("zeros", "ones")
        }
        mixture_columns = [
            (col(name) + weight * estimate).alias(name)
            for name, estimate in estimates.items()
        ]
        previous_level = nodes.select(
            *_NODE_KEY, *mixture_columns, (col("left") - weight).alias("left")
        )
    return previous_level.drop("left")


def _parent_context() -> Column:
    """Return the parent context by dropping the oldest (least significant) byte."""
    return shiftright("context", 8)


def _log_kt() -> Column:
    """Return the log probability of a node's bit sequence under the KT estimator."""
    zeros, ones = col("zeros"), col("ones")
    log_probability = (
        log_gamma(zeros + 0.5)
        + log_gamma(ones + 0.5)
        - log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    return when(zeros + ones > 0, log_probability).otherwise(0.0)


def log_gamma(value: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument up to keep the error below 1e-11."""
    x = value + _STIRLING_SHIFT
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * x * x)) / (x * x)) / (x * x)
    ) / x
    rising_factorial = math.prod(
        (value + offset for offset in range(1, _STIRLING_SHIFT)), start=value
    )
    return (
        (x - 0.5) * log(x)
        - x
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
