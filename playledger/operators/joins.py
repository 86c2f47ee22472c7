"""Equi-joins that broadcast one side if it is small enough, and otherwise salt the hot keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Most
right sides here end in an aggregate, so skew is handled explicitly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    equal_null,
    explode,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    when,
)

from playledger.operators.aggregates import alias_columns
from playledger.operators.skew import (
    fits_broadcast,
    detect_hot_keys,
    is_small_lookup,
    row_salt,
    shuffle_partitions,
)
from playledger.sources.scratch import materialize


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to one that has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. With ``null_safe``, null keys
    match each other. ``right`` must not have more rows than its inputs.
    """
    if fits_broadcast(right):
        return _join(left, broadcast(right), keys, how, null_safe)
    hot = detect_hot_keys(left, keys, right)
    if hot is None:
        return _join(left, right, keys, how, null_safe)
    left, right = _salt(left, right, hot, 2 * shuffle_partitions(left), "_salt")
    return _join(left, right, [*keys, "_salt"], how, null_safe).drop("_salt")


def join_many(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames where either may be small enough to broadcast and both may be skewed."""
    if fits_broadcast(right):
        return _join(left, broadcast(right), keys, "inner", null_safe=False)
    if fits_broadcast(left):
        return _join(broadcast(left), right, keys, "inner", null_safe=False)
    return _join_with_salt_grid(
        left, right, keys, detect_hot_keys(right, keys, left), null_safe=False
    )


def join_left_null_safe(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` using null-safe equality, producing one row per match.

    Unmatched left rows are kept, with nulls in the right columns. Either side may be skewed.
    """
    hot_right = detect_hot_keys(right, [key], left)
    if hot_right is None:
        return join_skewed(left, right, [key], "left", null_safe=True)
    # Salting the right side replicates left rows, so unmatched rows need a separate anti join.
    matched = _join_with_salt_grid(left, right, [key], hot_right, null_safe=True)
    return matched.unionByName(
        join_orphan_rows(left, right, key), allowMissingColumns=True
    )


def join_left_suffixed(
    left: DataFrame, right: DataFrame, key: str, suffixes: tuple[str, str]
) -> DataFrame:
    """Apply :func:`join_left_null_safe`, adding a per-side suffix to overlapping non-key columns."""
    shared_cols = (set(left.columns) & set(right.columns)) - {key}
    left = left.withColumnsRenamed({name: name + suffixes[0] for name in shared_cols})
    right = right.withColumnsRenamed({name: name + suffixes[1] for name in shared_cols})
    return join_left_null_safe(left, right, key)


def join_orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows with no matching parent key, using a null-safe anti join."""
    return join_skewed(
        child, parent.select(key).distinct(), [key], "left_anti", null_safe=True
    )


def join_lookup(
    fact: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast join a lookup that is expected to be small, to avoid shuffling the fact table.

    A lookup derived from large inputs is materialized first to determine its actual size.
    If it is still too large, the join falls back to :func:`join_skewed`.
    """
    if not is_small_lookup(lookup):
        lookup = materialize(lookup)
    if not is_small_lookup(lookup):
        return join_skewed(fact, lookup, keys, how)
    return _join(fact, broadcast(lookup), keys, how, null_safe=False)


def lookup_code(
    fact: DataFrame, codes: DataFrame, key: str, how: str = "left", **exprs: Column
) -> DataFrame:
    """Add ``exprs``, evaluated on the code table, to each fact row. Unknown codes yield nulls.

    The join never fans out: exact duplicates in the code table are removed, and conflicting rows for
    the same code fail the job.
    """
    codes = unique_by_key(codes, key).select(key, *alias_columns(exprs))
    return join_lookup(fact, codes, [key], how)


def unique_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate to one row per non-null key. Raises on evaluation if a key has conflicting rows."""
    if is_small_lookup(df):
        df = df.coalesce(1)  # Avoid a shuffle for small tables.
    row = struct(*df.columns)
    min_max = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(row).alias("low"), F.max(row).alias("high"))
    )
    conflict_error = raise_error(
        concat(lit(f"Differing rows for {key} "), col(key).cast("string"))
    )
    return min_max.filter(
        when(col("low") == col("high"), True).otherwise(conflict_error)
    ).select("low.*")


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join on ``keys``, returning the ``left`` columns in order, then the non-key ``right`` columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        equal_null(key, alias) if null_safe else col(key) == col(alias)
        for key, alias in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _salt(
    skewed: DataFrame, replicated: DataFrame, hot: Column, num_salts: int, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt one side's hot-key rows into ``num_salts`` buckets and replicate the other side's to each bucket."""
    return (
        skewed.withColumn(
            salt_col, when(hot, pmod(row_salt(skewed), num_salts)).otherwise(0)
        ),
        replicated.withColumn(
            salt_col, explode(sequence(lit(0), when(hot, num_salts - 1).otherwise(0)))
        ),
    )


def _join_with_salt_grid(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_right: Column | None,
    null_safe: bool,
) -> DataFrame:
    """Inner join with salting, distributing keys that are hot on both sides over a square grid of salts."""
    if hot_right is None:
        return join_skewed(left, right, keys, null_safe=null_safe)
    hot_left = detect_hot_keys(left, keys, right)
    num_salts = 2 * shuffle_partitions(left)
    salt_cols = ["_column"]
    if hot_left is not None:
        num_salts = math.ceil(math.sqrt(num_salts))
        salt_cols = ["_row", "_column"]
        left, right = _salt(left, right, hot_left, num_salts, "_row")
    right, left = _salt(right, left, hot_right, num_salts, "_column")
    return _join(left, right, [*keys, *salt_cols], "inner", null_safe).drop(*salt_cols)
