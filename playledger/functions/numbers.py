"""Parse integers and currency amounts from dirty text. Unparseable values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, regexp_replace, trim, when

MONEY = "decimal(18,4)"
MONEY_TOTAL = "decimal(38,4)"

_DECIMAL_NUMBER = r"(?:\d++\.?+\d*+|\.\d++)"
_PLAIN_INTEGER = r"^-?\d{1,18}\z"
_ZERO = r"^ *[+-]?(?:0++\.?+0*+|\.0++)(?:[eE][+-]?\d+)? *\z"
# A 64-bit integer has at most 19 significant digits, which DECIMAL(38,19) represents exactly.
_SHORT_NUMBER = (
    rf"^ *[+-]?(?={_DECIMAL_NUMBER}(?:[eE][+-]?0*\d{{1,4}})? *\z)"
    r"[0.]*+(?:\d\.?+){1,19}+[0.]*+(?!\d)"
)


def coerce_int(text: Column) -> Column:
    """Parse text whose exact value is a 64-bit integer: ``007``, ``3.0``, ``1e3``, but not ``1.5``.

    No floating-point conversion is involved, so ids above 2^53 lose no precision.
    """
    decimal_value = trim(text).try_cast("decimal(38,19)")
    is_integer = decimal_value.cast("string").rlike(r"^-?[1-9]\d*\.0+\z")
    return (
        when(text.rlike(_PLAIN_INTEGER), text.cast("bigint"))
        .when(text.rlike(_ZERO), 0)
        .when(
            text.rlike(_SHORT_NUMBER),
            when(is_integer, decimal_value.try_cast("bigint")),
        )
    )


def parse_currency(text: Column) -> Column:
    """Parse a price using only its digits, decimal points and minus signs, regardless of locale.

    ``$1,234.50`` is 1234.5 and ``(5.00)`` is 5; non-numeric text and ``1.2.3`` are null.
    """
    numeric_text = regexp_replace(text, r"[^\d.-]", "")
    return when(
        numeric_text.rlike(rf"^-?{_DECIMAL_NUMBER}\z"), numeric_text.try_cast(MONEY)
    )


def clip(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to a range; null becomes the lower bound."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))
