"""Lenient parsing of measure text, kept inside Spark's native expressions.

The customer file holds every measure as the text its export wrote. A text parses when,
after trimming leading and trailing white space, it is a plain decimal number: an optional
sign, digits with an optional fraction (or a fraction alone) and an optional exponent.
Empty text, NULL, NaN, Infinity, thousands separators and any other text give NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, as Java's \s (space, tab, line breaks, form feed).
_TRIM_PATTERN = r"^\s+|\s+$"
# Optional white space and sign, digits with optional fraction or a bare fraction, optional
# exponent, optional white space.
_NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_INT_MIN = -2147483648
_INT_MAX = 2147483647


def trimmed(text: Column) -> Column:
    """The text without leading or trailing white space."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def parse_double(text: Column) -> Column:
    """The number written in ``text`` as a DOUBLE, or NULL when it does not parse.

    One pattern test and one cast (Spark's cast itself ignores surrounding white space);
    a number too large for a DOUBLE (such as ``1e400``) does not parse either. The
    expression stays small because the optimizer may inline it wherever it is used.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_int(text: Column) -> Column:
    """The number written in ``text`` truncated toward zero, as an INT.

    NULL when the text does not parse or the truncated value lies outside the INT range.
    """
    value = parse_double(text)
    in_range = (value > F.lit(_INT_MIN - 1.0)) & (value < F.lit(_INT_MAX + 1.0))
    return F.when(in_range, value.cast("int"))
