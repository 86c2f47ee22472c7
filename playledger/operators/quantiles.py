"""Exact quantiles of integers for groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, when

from playledger.operators.timeline import Timeline, sum_before, sum_over_key


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Decimal],
) -> DataFrame:
    """Return one row per group with a linearly interpolated decimal quantile for each named probability.

    ``percentile`` holds every distinct value of a group in one task's memory. This instead computes
    cumulative value counts in chunks and selects the two values around each target rank.
    Keys and values must not be null.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("rows"))
    ranked = (
        Timeline.of(value_counts, keys, [value_col], hot=lit(True))
        .measure(below=sum_before("rows"), total=sum_over_key("rows"))
        .rows
    )
    quantiles = (
        _interpolate(value_col, probability).alias(name)
        for name, probability in probabilities.items()
    )
    return ranked.groupBy(*keys).agg(*quantiles)


def _interpolate(value_col: str, probability: Decimal) -> Column:
    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = (col("below") <= rank) & (rank < col("below") + col("rows"))
        return F.max(when(contains_rank, col(value_col))).cast("decimal(20,0)")

    rank = (col("total") - 1) * lit(probability)
    lower = get_value_at_rank(floor(rank))
    upper = get_value_at_rank(ceil(rank))
    return lower + (upper - lower) * F.max(rank % 1).cast("decimal(7,6)")
