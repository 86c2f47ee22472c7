"""A mergeable quantile sketch as a table of logarithmic buckets (Masson, Rim and Lee, "DDSketch", 2019).

A sketch consists of one group's ``(bucket, count)`` rows. Sketches merge by summing counts, so the result
is independent of partitioning, and a stored sketch can be merged with one from a later crawl.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, log, when

RELATIVE_ERROR = 0.005
# Smaller values are treated as zero. This caps a sketch of values below 2^31 at 3,600 buckets.
SMALLEST_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(SMALLEST_VALUE, _BUCKET_GROWTH_FACTOR)) - 1


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch of ``value`` per group. Values must be non-negative, and nulls are ignored."""
    bucket = when(value < SMALLEST_VALUE, _ZERO_BUCKET).otherwise(
        ceil(log(_BUCKET_GROWTH_FACTOR, value))
    )
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys``."""
    return sketch_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketch_df: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return one row per sketch with its ``count`` and the named quantiles, each within :data:`RELATIVE_ERROR`."""
    window = Window.partitionBy(*keys)
    midpoint = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    cdf_df = sketch_df.withColumns(
        {
            "_value": when(col("bucket") == _ZERO_BUCKET, 0.0).otherwise(midpoint),
            "_reached": F.sum("count").over(window.orderBy("bucket"))
            / F.sum("count").over(window),
        }
    )
    aggs = [
        F.min(when(col("_reached") >= p, col("_value"))).alias(name)
        for name, p in probabilities.items()
    ]
    return cdf_df.groupBy(*keys).agg(F.sum("count").alias("count"), *aggs)
