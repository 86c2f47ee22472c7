"""Set operations on keys.

These union the key columns and aggregate once instead of joining, which requires a single shuffle of
pre-aggregated keys regardless of skew on either side.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, isnotnull, lit

from playledger.operators.aggregates import union_all


def stack_keys(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Union the non-null keys of all DataFrames that have the column, keeping duplicates."""
    key_dfs = [df.select(key) for df in dfs if key in df.columns]
    if not key_dfs:
        raise ValueError(f"None of the tables has the column {key}")
    return union_all(key_dfs).filter(col(key).isNotNull())


def union_keys(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Return the distinct non-null keys of all DataFrames that have the column."""
    return stack_keys(dfs, key).distinct()


def except_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys of ``child`` that are missing from ``parent``."""
    return _filter_orphan_keys(
        _union_child_and_parent(stack_keys([child], key), parent, [key])
    ).select(key)


def missing_keys(
    foreign_keys: Mapping[str | int, tuple[DataFrame, DataFrame, str]],
) -> DataFrame:
    """Compute :func:`except_keys` for multiple ``(child, parent, key)`` relationships in one shuffle.

    Returns ``link`` (the relationship name), ``key_value`` (as a string) and ``child_rows``.
    """
    tagged_dfs = []
    for name, (child, parent, key) in foreign_keys.items():
        combined = _union_child_and_parent(child, parent, [key]).filter(isnotnull(key))
        # Keys of the same type share a column, so ids are only cast to strings for the final output.
        typed_key_col = f"key_{combined.schema[key].dataType.typeName()}"
        tagged_dfs.append(
            combined.withColumnRenamed(key, typed_key_col).withColumn("link", lit(name))
        )
    orphans = _filter_orphan_keys(union_all(tagged_dfs))
    key_value = coalesce(
        *(
            col(name).cast("string")
            for name in orphans.columns
            if name.startswith("key_")
        )
    )
    return orphans.select("link", key_value.alias("key_value"), "child_rows")


def append_stub_members(
    dimension: DataFrame, facts: Sequence[DataFrame], key: str
) -> DataFrame:
    """Add an inferred member with null attributes for each fact key missing from the dimension.

    The new ``is_stub`` column flags these rows.
    """
    members = dimension.withColumn("is_stub", lit(False))
    if not any(key in fact.columns for fact in facts):
        return members
    stubs = except_keys(stack_keys(facts, key), dimension, key).withColumn(
        "is_stub", lit(True)
    )
    return union_all([members, stubs])


def _union_child_and_parent(
    child: DataFrame, parent: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return child.select(*columns, lit(False).alias("is_parent")).union(
        parent.select(*columns, lit(True))
    )


def _filter_orphan_keys(combined: DataFrame) -> DataFrame:
    key_stats = combined.groupBy(
        *(name for name in combined.columns if name != "is_parent")
    ).agg(bool_or("is_parent").alias("has_parent"), count("*").alias("child_rows"))
    return key_stats.filter(~col("has_parent"))
