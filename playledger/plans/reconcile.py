"""Row-level reconciliation of a published warehouse against its sources.

The data quality checks see only one version of the data, so they miss dropped, stale or duplicate rows.
This module rebuilds each table and compares its rows with the CSV and Parquet copies in a single shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    create_map,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from playledger.concurrency import run_concurrently
from playledger.operators.aggregates import sum_or_zero, union_labelled
from playledger.operators.columns import pad_missing_columns
from playledger.plans import star
from playledger.sources.catalog import Sources
from playledger.sources.scratch import save
from playledger.sources.warehouse import FORMATS, PARQUET, Warehouse

_EXPECTED = "expected"


def reconcile(sources: Sources, warehouse: Warehouse, out_dir: str) -> DataFrame:
    """Summarize differences per ``table_name`` and ``format``. Raises if a source or published copy is missing.

    Missing and surplus rows are written to ``<out_dir>/differences/<table>``.
    """
    expected_tables = star.build_star_schema(sources.open_all())

    def read_all_formats(name: str) -> dict[str, DataFrame]:
        return {fmt: warehouse.read(name, fmt) for fmt in FORMATS}

    def reconcile_table(name: str) -> DataFrame:
        differences = save(
            diff_rows(expected_tables[name], published_tables[name]),
            f"{out_dir}/differences/{name}",
        )
        return _totals(
            differences, parquet_rows=published_tables[name][PARQUET].count()
        )

    published_tables = run_concurrently(
        warehouse.spark, read_all_formats, expected_tables
    )
    return union_labelled(
        "table_name",
        run_concurrently(warehouse.spark, reconcile_table, expected_tables),
    )


def diff_rows(expected_df: DataFrame, actual_dfs: dict[str, DataFrame]) -> DataFrame:
    """Return each distinct row with a count mismatch, with its ``missing`` and ``surplus`` counts per ``format``."""
    columns = expected_df.columns

    def align_schema(df: DataFrame) -> DataFrame:
        padded_df = pad_missing_columns(df, columns)
        return padded_df.select(
            *(col(name).try_cast(data_type) for name, data_type in expected_df.dtypes)
        )

    sides = {_EXPECTED: expected_df} | {
        fmt: align_schema(df) for fmt, df in actual_dfs.items()
    }
    counts = (count_if(col("_side") == side).alias(side) for side in sides)
    deltas = create_map(
        *(expr for fmt in actual_dfs for expr in (lit(fmt), col(fmt) - col(_EXPECTED)))
    )
    delta, zero = col("excess"), lit(0)
    return (
        union_labelled("_side", sides)
        .groupBy(*columns)
        .agg(*counts)
        .select(*columns, explode(deltas).alias("format", "excess"))
        .filter(delta != 0)
        .select(
            *columns,
            "format",
            greatest(-delta, zero).alias("missing"),
            greatest(delta, zero).alias("surplus"),
        )
    )


def _totals(differences: DataFrame, parquet_rows: int) -> DataFrame:
    """Derive per-format totals from the differences and the Parquet row count, which is cheap to read from footers."""
    key = differences[0]
    delta = col("surplus") - col("missing")
    expected_rows = parquet_rows - sum_or_zero(when(col("format") == PARQUET, delta))
    format_totals = []
    for fmt in FORMATS:
        matches_format = col("format") == fmt
        format_totals.append(
            struct(
                lit(fmt).alias("format"),
                expected_rows.alias("expected_rows"),
                (expected_rows + sum_or_zero(when(matches_format, delta))).alias(
                    "published_rows"
                ),
                sum_or_zero(when(matches_format, col("missing"))).alias("missing_rows"),
                sum_or_zero(when(matches_format, col("surplus"))).alias("surplus_rows"),
                count_distinct(when(matches_format, key)).alias("differing_keys"),
            )
        )
    return differences.agg(array(*format_totals).alias("totals")).select(
        inline("totals")
    )
