"""Operators on the columns of a table. They look only at names and types, so they run no job."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from playledger.functions.kinds import Kind
from playledger.functions.text import column, normalize_name, quoted

# The description columns of a code table, in order of preference.
DESCRIPTION_COLUMNS = ("english_description", "french_description")


def normalize_headers(table: DataFrame) -> DataFrame:
    """Give every column its normalized name. Two headers that come out equal are an error."""
    names = [normalize_name(header) for header in table.columns]
    clashes = [name for name, uses in Counter(names).items() if uses > 1]
    if clashes:
        raise ValueError(
            f"Several of the headers {table.columns} normalize to {clashes}"
        )
    return table if names == table.columns else table.toDF(*names)


def resolve_column_aliases(
    table: DataFrame, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Where a proper name is absent, give it to the first of its aliases that is present."""
    for proper, others in aliases.items():
        found = pick_column(table, (proper, *others))
        if found not in (None, proper):
            table = table.withColumnRenamed(found, proper)
    return table


def pick_column(table: DataFrame, candidates: Iterable[str]) -> str | None:
    """The first of the candidates that the table has."""
    return next((name for name in candidates if name in table.columns), None)


def pick_description_column(table: DataFrame) -> str | None:
    """The English description if the table has that column, even an empty one; else the French."""
    return pick_column(table, DESCRIPTION_COLUMNS)


def project_available(table: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Keep those of the wanted columns that exist, in the wanted order."""
    present = table.columns
    return table.select(*(quoted(name) for name in wanted if name in present))


def pad_missing_columns(table: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Add each absent column as nulls of the type that its name calls for."""
    present = table.columns
    padding = {
        name: lit(None).cast(Kind.of(name).data_type)
        for name in wanted
        if name not in present
    }
    return table.withColumns(padding) if padding else table


def add_pushdown_barrier(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep later filters from evaluating the expressions behind these columns again.

    Catalyst pushes a filter through a projection by pasting in the projected expression, once for
    every mention. For parsed times that makes a scan five times slower. An unpivot with a single
    alternative changes no row but gives the columns a new identity that filters cannot pass.
    Filters on other columns still reach the scan, and unused columns are still pruned.

    If the result occurs twice in one plan, no filter passes the second occurrence and the two share
    no shuffle. Store an expensive intermediate instead of using it twice.
    """
    if not names:
        return table
    everything, pinned = (
        ", ".join(map(quoted, group)) for group in (table.columns, names)
    )
    query = f"SELECT {everything} FROM <rows> UNPIVOT INCLUDE NULLS (({pinned}) FOR _only IN (({pinned})))"
    template = (
        query.replace("{", "{{")
        .replace("}", "}}")
        .replace(" FROM <rows> ", " FROM {rows} ")
    )
    return table.sparkSession.sql(template, rows=table)


def cast_columns(
    table: DataFrame, declared: Mapping[str, Kind] | None = None
) -> DataFrame:
    """Parse every text column as the kind that its name implies, unless one is declared for it.

    Columns that are not text are taken to be typed already, but narrow integers are widened.
    """
    declared, types = declared or {}, dict(table.dtypes)
    kinds = {
        name: declared.get(name) or Kind.of(name)
        for name in types
        if types[name] == "string"
    }
    widened = {
        name: column(name).cast("bigint")
        for name in types
        if types[name] in ("tinyint", "smallint", "int")
    }
    typed = table.withColumns(
        {
            name: _cached_parse_expr(table.sparkSession, name, kind)
            for name, kind in kinds.items()
        }
        | widened
    )
    return add_pushdown_barrier(
        typed, [name for name, kind in kinds.items() if kind is not Kind.TEXT]
    )


@lru_cache(maxsize=512)
def _cached_parse_expr(_session: SparkSession, name: str, kind: Kind) -> Column:
    """Building a parser takes hundreds of calls into the JVM, so each session builds it once."""
    return kind.parse(column(name))
