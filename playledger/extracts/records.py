"""Parse extract records, whose headers differ from file to file.

Each distinct header is parsed once and joined back to its records, so any number of schemas is
handled in a single scan.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from playledger.functions.csv_lines import split_line, unescape
from playledger.functions.text import normalize_name_value, null_if_missing
from playledger.operators.joins import join_lookup
from playledger.sources.catalog import SOURCE_SPECS, SourceSpec

RECORD_COLUMNS = ("record_id", "file_name", "source_name", "header_line", "record_line")

_HEADER_KEY = ("source_name", "header_line")


def filter_by_sources(records: DataFrame, specs: Iterable[SourceSpec]) -> DataFrame:
    """Return the records whose ``source_name`` matches one of the given sources."""
    return records.filter(col("source_name").isin([spec.name for spec in specs]))


def parse_records(records: DataFrame) -> DataFrame:
    """Add the header's ``names``, the record's ``fields`` and, for an invalid record, the rejection ``reason``.

    ``positions`` holds the header index of each column in the record's source schema.
    """
    names, fields = col("names"), col("fields")
    header_error = when(names.isNull(), "broken quoting in header").when(
        size(array_distinct(names)) < size(names), "two columns with one name"
    )
    positions = _lookup_by_source(
        lambda spec: array(
            *(_find_column_position(spec.names_of(name)) for name in spec.columns)
        )
    )
    headers = _with_column_names(records.select(*_HEADER_KEY).distinct())
    header_lookup = headers.withColumns(
        {"reason": header_error, "positions": positions}
    )
    parsed = join_lookup(records, header_lookup, _HEADER_KEY).withColumn(
        "fields", _split_once("record_line")
    )
    record_error = when(fields.isNull(), "broken quoting in record").when(
        size(fields) > size(names), "more fields than header"
    )
    return parsed.withColumn("reason", coalesce("reason", record_error))


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed records that have no rejection reason."""
    return parsed.filter(isnull("reason"))


def filter_invalid_records(parsed: DataFrame) -> DataFrame:
    """Return the invalid records in their raw form, with the rejection reason."""
    return parsed.filter(isnotnull("reason")).select(*RECORD_COLUMNS, "reason")


def file_report(parsed: DataFrame) -> DataFrame:
    """Count each file's records by ``outcome``, which is either ``good`` or the rejection reason."""
    counts = parsed.groupBy(
        "file_name", coalesce("reason", lit("good")).alias("outcome")
    ).agg(count("*").alias("records"), F.min("record_id").alias("first_record_id"))
    return counts.withColumn(
        "share", col("records") / F.sum("records").over(Window.partitionBy("file_name"))
    )


def has_column(spec: SourceSpec, name: str) -> Column:
    """Check whether a parsed record's header contains the source column, by name or alias."""
    return get("positions", spec.columns.index(name)).isNotNull()


def to_source_table(valid_records: DataFrame, spec: SourceSpec) -> DataFrame:
    """Convert one source's valid records to its typed schema; columns missing from a header are null."""
    values = (
        unescape(get("fields", get("positions", i))).alias(name)
        for i, name in enumerate(spec.columns)
    )
    # Wrap the metadata in a struct so the file name is not parsed along with the source's columns.
    metadata = struct("record_id", "file_name", "positions").alias("origin")
    return spec.parse(
        filter_by_sources(valid_records, [spec]).select(metadata, *values)
    ).select("origin.*", *spec.columns)


def explode_fields(valid_records: DataFrame) -> DataFrame:
    """Explode to one row per record and header column, with the value as a nullable string."""
    exploded = valid_records.select(
        "record_id",
        "source_name",
        "fields",
        posexplode("names").alias("index", "column_name"),
    )
    return exploded.select(
        "record_id",
        "source_name",
        (col("index") + 1).alias("position"),
        "column_name",
        null_if_missing(unescape(get("fields", "index"))).alias("value"),
    )


def resolve_headers(records: DataFrame) -> DataFrame:
    """Return one row per field of each distinct header, with its target column and whether it is kept."""
    headers = _with_column_names(
        records.groupBy(*_HEADER_KEY).agg(count("*").alias("records"))
    )
    source, name = col("source_name"), col("name")
    renames = (
        when(
            (source == spec.name)
            & (
                name
                == get("names", _find_column_position(spec.names_of(canonical_name)))
            ),
            canonical_name,
        )
        for spec in SOURCE_SPECS
        for canonical_name in spec.aliases
    )
    expected_columns = _lookup_by_source(lambda spec: lit(list(spec.columns)))
    return (
        headers.select("*", posexplode("names").alias("index", "name"))
        .withColumn("column_name", coalesce(*renames, name))
        .select(
            "source_name",
            "header_line",
            (col("index") + 1).alias("position"),
            "column_name",
            (col("column_name") != name).alias("aliased"),
            array_contains(expected_columns, col("column_name"))
            .eqNullSafe(True)
            .alias("kept"),
            (size("names") - size(array_remove("names", name)) > 1).alias("clash"),
            "records",
        )
    )


def _with_column_names(headers: DataFrame) -> DataFrame:
    names = transform("names", lambda field: normalize_name_value(unescape(field)))
    return headers.withColumn("names", _split_once("header_line")).withColumn(
        "names", names
    )


def _split_once(line_col: str) -> Column:
    """Split a CSV line. Exploding a one-element array stops filters on the fields from re-evaluating the split."""
    return explode(array(split_line(col(line_col))))


def _lookup_by_source(build_expr: Callable[[SourceSpec], Column]) -> Column:
    """Select the ``build_expr`` result that matches each row's ``source_name``; null for an unknown source."""
    return coalesce(
        *(
            when(col("source_name") == spec.name, build_expr(spec))
            for spec in SOURCE_SPECS
        )
    )


def _find_column_position(candidates: Iterable[str]) -> Column:
    """Return the zero-based header position of the first matching candidate, or null if none match."""
    positions_sql = ", ".join(
        f"nullif(array_position(names, '{name}'), 0)" for name in candidates
    )
    return expr(f"int(coalesce({positions_sql})) - 1")
