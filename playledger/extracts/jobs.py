"""Jobs for CSV files with arbitrary schemas. Most read records from the ``extract_record`` table.

Each ingestion job quarantines invalid records in its own subdirectory of ``<out_dir>/rejected_records``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from playledger.extracts import records, tables
from playledger.sources.catalog import (
    FREQUENCIES,
    PLANS,
    SESSIONS,
    Sources,
    SourceSpec,
    read_table,
)
from playledger.sources.csv import load_csv
from playledger.sources.scratch import output_dir, save


def load_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a CSV file or directory with a header row, normalizing column names and parsing timestamps."""
    return load_csv(spark, path)


def scan_csv_extracts(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read extracts of any schema as strings, one row per record and column."""
    valid_records = _quarantine_invalid_records(
        _read_parsed_records(spark, source_dir), out_dir, "all"
    )
    return records.explode_fields(valid_records).drop("source_name")


def resolve_extract_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map every extract header to the warehouse's columns, reporting aliases, dropped columns and name collisions."""
    return records.resolve_headers(_read_records(spark, source_dir))


def extract_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each file's valid and invalid records by reason, to identify files that need to be resent."""
    return records.file_report(_read_parsed_records(spark, source_dir))


def detect_temporal_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the columns inferred as timestamps from their names, and count the values that fail to parse."""
    return tables.profile_temporal_columns(
        records.filter_valid_records(_read_parsed_records(spark, source_dir))
    )


def ingest_session_extracts(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load session files with differing headers into one typed table."""
    out_dir = output_dir(spark, out_dir)
    valid_records = _quarantine_invalid_records(
        _read_parsed_records(spark, source_dir, [SESSIONS]), out_dir, "sessions"
    )
    return save(tables.sessions(valid_records), f"{out_dir}/extract_sessions")


def dim_user_from_extracts(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the user dimension from extracts that may lack the id or some profile columns."""
    return tables.users(
        _quarantine_invalid_records(
            _read_parsed_records(spark, source_dir, tables.USER_SOURCES),
            out_dir,
            "users",
        )
    )


def ingest_price_extracts(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load price lists with aliased headers and free-form currency strings."""
    valid_records = _quarantine_invalid_records(
        _read_parsed_records(spark, source_dir, [PLANS]), out_dir, "prices"
    )
    return tables.prices(valid_records, Sources.at(spark, source_dir)[FREQUENCIES])


def classify_code_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify channels and frequencies from code files whose descriptions may be French-only or missing."""
    return tables.classify_codes(
        records.filter_valid_records(
            _read_parsed_records(spark, source_dir, tables.CODE_SOURCES)
        )
    )


def dq_extract_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the null and date-order checks on each fact extract file."""
    return tables.run_file_checks(
        records.filter_valid_records(
            _read_parsed_records(spark, source_dir, tables.FACT_SOURCES)
        )
    )


def _read_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "extract_record")


def _read_parsed_records(
    spark: SparkSession, source_dir: str, specs: Iterable[SourceSpec] | None = None
) -> DataFrame:
    raw_records = _read_records(spark, source_dir)
    return records.parse_records(
        records.filter_by_sources(raw_records, specs) if specs else raw_records
    )


def _quarantine_invalid_records(
    parsed: DataFrame, out_dir: str | None, subdir: str
) -> DataFrame:
    save(
        records.filter_invalid_records(parsed),
        f"{output_dir(parsed.sparkSession, out_dir)}/rejected_records/{subdir}",
    )
    return records.filter_valid_records(parsed)
