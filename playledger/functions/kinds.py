"""The four logical types of source columns, inferred from a column's name and never from its values."""

from enum import StrEnum

from pyspark.sql import Column

from playledger.functions.numbers import MONEY, coerce_int, parse_currency
from playledger.functions.text import null_if_missing
from playledger.functions.timestamps import parse_timestamp

# A column whose name contains one of these substrings, even "updated_by", is parsed as a timestamp.
TEMPORAL_KEYWORDS = ("date", "time", "expiry")


class Kind(StrEnum):
    TEXT = "text"
    INTEGER = "integer"
    MONEY = "money"
    TIME = "time"

    @classmethod
    def of(cls, column_name: str) -> "Kind":
        """Infer a column's logical type from its normalized name."""
        if any(keyword in column_name for keyword in TEMPORAL_KEYWORDS):
            return cls.TIME
        if column_name.endswith("_id") or column_name == "total_score":
            return cls.INTEGER
        return cls.MONEY if column_name == "cost_amount" else cls.TEXT

    @property
    def data_type(self) -> str:
        return {
            "text": "string",
            "integer": "bigint",
            "money": MONEY,
            "time": "timestamp_ntz",
        }[self]

    def parse(self, text: Column) -> Column:
        """Parse a raw string as this type, returning null if it is missing or unparseable."""
        match self:
            case Kind.INTEGER:
                return coerce_int(text)
            case Kind.TIME:
                return parse_timestamp(text)
            case Kind.MONEY:
                return parse_currency(null_if_missing(text))
            case _:
                return null_if_missing(text)
