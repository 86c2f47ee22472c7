"""Split CSV lines stored in a string column.

``from_csv`` needs one schema for all rows and silently repairs malformed quoting. These lines each
have their own header, and malformed lines must be detected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, split, when

# Possessive quantifiers keep matching linear in time and avoid stack overflows on very long fields.
QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{QUOTED_CONTENT}"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_CONTENT_BEFORE_COMMA = rf'"?+((?<="){QUOTED_CONTENT}|[^,]*+)"?,'


def split_line(line: Column) -> Column:
    """Split an RFC 4180 record into fields, or return null if its quoting is malformed.

    Enclosing quotes are removed. Escaped quotes stay doubled until :func:`unescape` is applied,
    which avoids the cost of unescaping unused fields.
    """
    is_plain = ~(line.contains('"') | line.contains("\n") | line.contains("\r"))
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CONTENT_BEFORE_COMMA), 1
    )
    return when(is_plain, split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def unescape(field: Column) -> Column:
    """Unescape the doubled quotes in a field from :func:`split_line`."""
    return replace(field, lit('""'), lit('"'))
