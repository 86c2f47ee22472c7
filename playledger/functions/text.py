"""Helpers for missing-value markers and column names in raw source data."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, regexp_replace, trim, when

# Strings that spreadsheets and DataFrame libraries write for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace, as the body of a regex character class that behaves the same in Java and Python.
WHITE_SPACE = r"\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_OUTER_WHITE_SPACE = rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"
_NAME_SEPARATORS = rf"[{WHITE_SPACE}/_-]+"


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats dots and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return col(quoted(name))


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return when(~text.isin(*MISSING_MARKERS), text)


def normalize_identifier(text: Column) -> Column:
    """Trim and lowercase an email address or card number for comparison."""
    return lower(trim(text))


def normalize_name(header: str) -> str:
    """Normalize a header such as ``Start - Date`` to ``start_date``. camelCase is not split."""
    return re.sub(_NAME_SEPARATORS, "_", re.sub(_OUTER_WHITE_SPACE, "", header)).lower()


def normalize_name_value(header: Column) -> Column:
    """Apply the :func:`normalize_name` rules to headers stored as column values."""
    trimmed = regexp_replace(header, _OUTER_WHITE_SPACE, "")
    return lower(regexp_replace(trimmed, _NAME_SEPARATORS, "_"))
