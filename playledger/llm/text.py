"""Text normalization as a column expression."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so that results do not depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
