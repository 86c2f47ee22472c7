"""Aggregations by key. Each uses map-side partial aggregation, so hot keys do not skew the shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    count,
    count_distinct,
    desc,
    explode,
    isnull,
    lit,
    min_by,
    spark_partition_id,
    struct,
)

from playledger.operators.skew import row_salt


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`union_all`, prepending a column that identifies each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def build_cartesian_grid(
    spark: SparkSession, dimensions: Mapping[str, Iterable]
) -> DataFrame:
    """Return the Cartesian product of small lists of constants.

    Union it with the input of an aggregation to include empty groups in the result.
    """
    grid = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        grid = grid.withColumn(name, explode(lit(list(values))))
    return grid.drop("id")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 when it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def count_by_group(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Count the non-null values of each group. The null group is kept."""
    return df.groupBy(group_col).agg(count(value_col).alias(output_col))


def count_distinct_by_group(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Count the distinct non-null values of each group exactly. The null group is dropped."""
    return (
        df.filter(F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(count_distinct(value_col).alias(output_col))
    )


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by`` (ascending, nulls last)."""
    sort_key = struct(*(field for col in order_by for field in (isnull(col), col)))
    payload = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(min_by(payload, sort_key).alias("first"))
        .select(*keys, "first.*")
    )


def greatest_by_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of ``columns`` for each key. Nulls sort lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("greatest"))
        .select(*keys, "greatest.*")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1 in ``place``. ``order_by`` must be a total order."""

    def rank_and_limit(input_df: DataFrame, *extra_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *extra_keys).orderBy(*order_by)
        )
        return input_df.withColumn("place", row_number).filter(F.col("place") <= limit)

    # Up to this threshold, Spark already applies the group limit within each task before the shuffle.
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(df.withColumn("_task", spark_partition_id()), "_task").drop(
            "_task"
        )
    return rank_and_limit(df)


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort by a key, nulls last. A salt breaks ties so that a hot key can span partitions."""
    return (
        df.withColumn("_tie", row_salt(df))
        .orderBy(asc_nulls_last(key), "_tie")
        .drop("_tie")
    )


def sort_by_measure_desc(df: DataFrame, measure: str) -> DataFrame:
    """Sort by a measure in descending order, breaking ties on the remaining columns."""
    return df.orderBy(desc(measure), *(name for name in df.columns if name != measure))
