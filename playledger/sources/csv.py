"""Read and write UTF-8 CSV with headers. Values may contain commas, line breaks and quotes (escaped by doubling)."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    length,
    lit,
    nullif,
    raise_error,
    rpad,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from playledger.functions.kinds import Kind
from playledger.functions.text import column
from playledger.operators.columns import normalize_headers, cast_columns
from playledger.operators.skew import shuffle_partitions, estimate_source_bytes
from playledger.session import copy_session
from playledger.sources.files import Location

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}
# With enforceSchema disabled, a file with a mismatched header fails instead of being misread.
_STRICT_READ_OPTIONS = {**_DIALECT, "enforceSchema": False}
# Limit file size because readers use one task per file.
WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
}

_CORRUPT_RECORD_COLUMN = "_misshapen_record"

# Timestamp string lengths at day, second, millisecond and microsecond precision.
_DAY = 10
_SECOND = 19
_MILLISECOND = 23
_MICROSECOND = 26

# Bit flags for the inferable types, narrowest first.
_INTEGER, _REAL, _TIME = 1, 2, 4
_TYPES = {"bigint": _INTEGER, "double": _REAL, "timestamp_ntz": _TIME}


def read_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a source file, or a directory of files with identical headers, as string columns.

    Records may end in LF or CRLF, even within one file. A trailing carriage return in a record is
    therefore never part of a value, even inside quotes.

    Files are splittable only with ``multi_line`` disabled, which requires that there are no embedded
    line breaks or whitespace-only lines. Otherwise large files are repartitioned before casting, so
    that casting and downstream processing still run in parallel.
    """
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"There is no CSV file or folder at {path}")
    if not multi_line:
        return spark.read.csv(path, **_STRICT_READ_OPTIONS)
    raw_df = spark.read.csv(path, multiLine=True, lineSep="\n", **_DIALECT)
    columns = [name.removesuffix("\r") for name in raw_df.columns]
    if any("\r" in name.replace("\r\n", "") for name in columns):
        raise ValueError(f"The lines of {path} end in a bare carriage return")
    if len(raw_df.inputFiles()) > 1:
        _check_headers(spark, path, columns)
    return (
        _strip_carriage_returns(_repartition_large_files(raw_df.toDF(*columns), path))
        if columns
        else raw_df
    )


def read_csv_stream(
    reader: DataStreamReader, path: str, columns: Sequence[str], multi_line: bool = True
) -> DataFrame:
    """Streaming version of :func:`read_csv`. File headers must match ``columns``.

    If a file has a CRLF header and an LF-terminated record, the stream fails and reports the file path.
    """
    if not multi_line:
        return reader.csv(path, _string_schema(columns), **_STRICT_READ_OPTIONS)
    schema = _string_schema([*columns, _CORRUPT_RECORD_COLUMN])
    raw_df = reader.csv(
        path,
        schema,
        multiLine=True,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        **_STRICT_READ_OPTIONS,
    )
    # The parser detects the line separator from the header and merges records that use a different one.
    has_mixed_endings = isnotnull(_CORRUPT_RECORD_COLUMN) & concat_ws(
        "", *columns
    ).contains("\n") | column(columns[-1]).endswith("\n")
    error = raise_error(concat(lit("Mixed line ends in "), col("_metadata.file_path")))
    valid_df = raw_df.filter(when(has_mixed_endings, error).otherwise(True)).select(
        *columns
    )
    return _strip_carriage_returns(valid_df.repartition(shuffle_partitions(valid_df)))


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of :func:`write_csv` losslessly. Without a schema, all columns are strings."""
    return spark.read.csv(path, schema, multiLine=True, **_STRICT_READ_OPTIONS)


def load_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV and normalize its headers. Timestamp columns, detected by name, are parsed; the rest stay strings."""
    raw_df = normalize_headers(read_csv(spark, path))
    return cast_columns(
        raw_df,
        {name: Kind.TEXT for name in raw_df.columns if Kind.of(name) is not Kind.TIME},
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a directory with CSV files, including headers. Nulls are written as empty fields."""
    df.write.options(timestampNTZFormat=TIME_FORMAT, **WRITE_OPTIONS).csv(
        path, mode="overwrite"
    )


def time_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == Kind.TIME.data_type]


def format_compact_timestamps(df: DataFrame) -> DataFrame:
    """Format each timestamp column as strings at the lowest precision that preserves all its values.

    The precision is day, second, millisecond or microsecond. Requires one scan.
    """
    string_cols = {name: column(name).cast("string") for name in time_columns(df)}
    if not string_cols:
        return df

    def get_required_width(text: Column) -> Column:
        candidates = (
            when(length(text) <= width, width)
            for width in (_SECOND, _MILLISECOND, _MICROSECOND)
        )
        return coalesce(when(text.endswith(" 00:00:00"), _DAY), *candidates)

    def pad_or_truncate(text: Column, width: int) -> Column:
        return rpad(
            when(length(text) == _SECOND, concat(text, lit("."))).otherwise(text),
            width,
            "0",
        )

    widths = df.agg(
        *(F.max(get_required_width(text)) for text in string_cols.values())
    ).first()
    return df.withColumns(
        {
            name: pad_or_truncate(string_cols[name], width or _DAY)
            for name, width in zip(string_cols, widths)
        }
    )


def _string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def _check_headers(spark: SparkSession, path: str, columns: Sequence[str]) -> None:
    """Validate headers by reading each file's first record in its own task. A mismatch raises with the file path."""
    file_per_task_session = copy_session(
        spark, {"spark.sql.files.openCostInBytes": str(1 << 40)}
    )
    read_written_csv(file_per_task_session, path, _string_schema(columns)).limit(
        1
    ).count()


def _strip_carriage_returns(df: DataFrame) -> DataFrame:
    """Strip the CR left in the last field by splitting CRLF records on LF, and drop blank (CR-only) lines."""
    columns = df.columns
    non_null_indexes = [
        when(column(name).isNotNull(), index) for index, name in enumerate(columns)
    ]
    indexed_df = df.withColumn("_last_field", coalesce(*reversed(non_null_indexes)))

    def strip_cr(index: int, text: Column) -> Column:
        trimmed = nullif(text.substr(lit(1), length(text) - 1), lit(""))
        return when(
            (col("_last_field") == index) & text.endswith("\r"), trimmed
        ).otherwise(text)

    is_blank = col("_last_field").eqNullSafe(0) & column(columns[0]).eqNullSafe("\r")
    return indexed_df.filter(~is_blank).select(
        *(strip_cr(i, column(name)).alias(name) for i, name in enumerate(columns))
    )


def _repartition_large_files(df: DataFrame, path: str) -> DataFrame:
    """Repartition if any input file exceeds ``spark.sql.files.maxPartitionBytes``."""
    spark = df.sparkSession
    total_bytes = estimate_source_bytes(df)
    max_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if (
        total_bytes <= max_bytes
        or spark.read.load(path, "binaryFile")
        .filter(col("length") > max_bytes)
        .isEmpty()
    ):
        return df
    return df.repartition(math.ceil(total_bytes / max_bytes))


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values. Requires one scan.

    Spark's ``inferSchema`` would parse timestamps in the session time zone and drop leading zeros from
    card numbers. All-null columns remain strings.
    """
    type_masks = df.agg(
        *(bit_and(_candidate_types(column(name))) for name in df.columns)
    ).first()
    inferred_types = (
        next((name for name, bit in _TYPES.items() if (mask or 0) & bit), "string")
        for mask in type_masks
    )
    return df.withColumns(
        {
            name: column(name).cast(data_type)
            for name, data_type in zip(df.columns, inferred_types)
        }
    )


def _candidate_types(value: Column) -> Column:
    def flag_if_castable(data_type: str) -> Column:
        return when(value.try_cast(data_type).isNotNull(), _TYPES[data_type]).otherwise(
            0
        )

    return (
        when(
            value >= ":", 0
        )  # Starts with a character that sorts after the digits, such as a letter.
        .when(
            (value.substr(5, 1) == "-") & (value.substr(8, 1) == "-"),
            flag_if_castable("timestamp_ntz"),
        )
        .when(value.rlike(r"^-?(?:0|[1-9]\d{0,14})\z"), _INTEGER | _REAL)
        .when(value.rlike(r"^-?(?:0|[1-9]\d{0,14})\.\d+(?:E-?\d+)?\z"), _REAL)
        .when(value.rlike(r"^-?[1-9]\d*\z"), flag_if_castable("bigint"))
        .when(value.isNotNull(), 0)
    )
