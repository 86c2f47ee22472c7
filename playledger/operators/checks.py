"""Declarative data-quality rules, evaluated together in one query plan."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    element_at,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from playledger.functions.periods import is_reversed
from playledger.operators.aggregates import build_cartesian_grid, sum_or_zero, union_all

PASS, FAIL = "PASS", "FAIL"
REPORT_SCHEMA = "position int, check string, status string, detail string"


@dataclass(frozen=True)
class NotNull:
    """Check that a column has no nulls. Counts violating rows."""

    table: str
    column: str
    measure: ClassVar[str] = "null_count"

    @property
    def label(self) -> str:
        return f"{self.table}: {self.column} not null"

    @property
    def inputs(self) -> list[tuple[str, str]]:
        return [(self.table, self.column)]

    def violated(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class DateOrder:
    """Check that ``start <= end``; open-ended intervals pass. Counts violating rows."""

    table: str
    start: str
    end: str
    measure: ClassVar[str] = "violations"

    @property
    def label(self) -> str:
        return f"{self.table}: {self.start} <= {self.end}"

    @property
    def inputs(self) -> list[tuple[str, str]]:
        return [(self.table, self.start), (self.table, self.end)]

    def violated(self) -> Column:
        return is_reversed(col(self.start), col(self.end))


@dataclass(frozen=True)
class ForeignKey:
    """Check that every non-null child key exists in the parent. Counts distinct missing keys, not rows."""

    child: str
    parent: str
    column: str
    measure: ClassVar[str] = "missing_keys_count"

    @property
    def label(self) -> str:
        return f"FK {self.child} -> {self.parent}: {self.column} in child exists in parent {self.column}"

    @property
    def inputs(self) -> list[tuple[str, str]]:
        return [(self.child, self.column), (self.parent, self.column)]


RowRule = NotNull | DateOrder
Rule = RowRule | ForeignKey


def check_status(violations: Column) -> Column:
    """Return PASS if there are no violations, otherwise FAIL."""
    return when(violations == 0, PASS).otherwise(FAIL)


def failed_checks(report: DataFrame) -> DataFrame:
    """Return the report rows that did not pass, including those with a null status."""
    return report.filter(~col("status").eqNullSafe(PASS))


def run_checks(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Return one row of ``position, check, status, detail`` per rule, numbered in input order.

    Rules that reference a missing column are skipped. Each table is scanned once, and all rules
    share two shuffles: one to deduplicate keys for the foreign key checks, and one to count violations.
    """
    spark = next(iter(tables.values())).sparkSession
    rules = [
        rule
        for rule in rules
        if all(name in tables[table].columns for table, name in rule.inputs)
    ]
    if not rules:
        return spark.createDataFrame([], REPORT_SCHEMA)
    rules_by_position = dict(enumerate(rules, start=1))
    findings = (
        union_all(_scan_findings(tables, rules_by_position))
        .groupBy("position", "number", "text")
        .agg(F.min("weight").alias("lightest"), F.sum("weight").alias("rows"))
    )
    is_key = isnotnull("number") | isnotnull("text")
    violation_counts = (
        union_all(
            [build_cartesian_grid(spark, {"position": rules_by_position}), findings]
        )
        .groupBy("position")
        .agg(
            sum_or_zero(when(is_key, col("lightest")).otherwise(col("rows"))).alias(
                "violations"
            )
        )
    )
    position = col("position")
    measure = element_at(lit([rule.measure for rule in rules]), position)
    return violation_counts.select(
        position,
        element_at(lit([rule.label for rule in rules]), position).alias("check"),
        check_status(col("violations")).alias("status"),
        concat_ws("=", measure, "violations").alias("detail"),
    )


def _scan_findings(
    tables: Mapping[str, DataFrame], rules: Mapping[int, Rule]
) -> Iterator[DataFrame]:
    """Scan each table once, emitting a finding with the rule's ``position`` for each violating row and each key.

    Keys are stored in ``number`` or ``text``, with ``weight`` 1 in the child and 0 in the parent, so a minimum
    weight of 1 means the key is missing from the parent. Row-level violations have no key and a weight of 1.
    """
    for table_name, df in tables.items():
        findings = []
        for position, rule in rules.items():
            if isinstance(rule, ForeignKey):
                weights = [
                    weight
                    for weight, side in enumerate((rule.parent, rule.child))
                    if side == table_name
                ]
                findings += [
                    _key_finding(tables, position, rule, weight) for weight in weights
                ]
            elif rule.table == table_name:
                findings.append(_finding(rule.violated(), position, 1))
        if findings:
            yield df.select(inline(array(*findings))).filter(isnotnull("position"))


def _key_finding(
    tables: Mapping[str, DataFrame], position: int, rule: ForeignKey, weight: int
) -> Column:
    key = col(rule.column)
    is_bigint = all(
        (rule.column, "bigint") in tables[side].dtypes
        for side in (rule.child, rule.parent)
    )
    return _finding(
        key.isNotNull(), position, weight, **{"number" if is_bigint else "text": key}
    )


def _finding(
    condition: Column,
    position: int,
    weight: int,
    number: Column | None = None,
    text: Column | None = None,
) -> Column:
    return struct(
        when(condition, position).alias("position"),
        lit(number).cast("bigint").alias("number"),
        lit(text).cast("string").alias("text"),
        lit(weight).alias("weight"),
    )
