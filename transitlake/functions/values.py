"""Parsing of feed text into typed values.

Feed files hold every field as text. These expressions decide, inside the
JVM and without Python, whether a field is a whole number, a finite decimal
number or a calendar date, and return the typed value or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed from both ends of a field before it is read.
WHITE_SPACE = " \t\n\r\f\v"

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
EIGHT_DIGITS = r"^[0-9]{8}$"
MAX_DOUBLE = 1.7976931348623157e308


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_values(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add columns that are worked out once for each row.

    Spark would put an ordinary column's formula into every condition and formula that
    uses it, and read a number again and again. It leaves the output of a generator alone.
    """
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in values.items()]))))


def stripped(c: Column | str) -> Column:
    """The field with white space removed at both ends.

    All white space sorts before "!", so two comparisons spare most fields the slow search for it.
    """
    text = _col(c)
    return F.when((text >= "!") & (F.substring(text, -1, 1) >= "!"), text).otherwise(F.trim(text, F.lit(WHITE_SPACE)))


def as_long(c: Column | str) -> Column:
    """Whole number within 64 bits, else NULL (no fractions, no exponent)."""
    s = stripped(c)
    return F.when(s.rlike(WHOLE_NUMBER), s.try_cast("bigint"))


def as_int(c: Column | str) -> Column:
    """Whole number within 32 bits, else NULL."""
    s = stripped(c)
    return F.when(s.rlike(WHOLE_NUMBER), s.try_cast("int"))


def as_double(c: Column | str) -> Column:
    """Finite decimal number (exponent allowed), else NULL.

    ``NaN``, ``inf``, ``n/a`` and empty text are not numbers here, and a
    value that overflows to infinity is rejected too.
    """
    s = stripped(c)
    d = s.try_cast("double")
    # One comparison rejects NaN and both infinities.
    return F.when(s.rlike(DECIMAL_NUMBER) & (F.abs(d) <= F.lit(MAX_DOUBLE)), d)


def as_date(c: Column | str) -> Column:
    """Eight digits forming a real ``yyyyMMdd`` date, else NULL."""
    s = stripped(c)
    return F.when(s.rlike(EIGHT_DIGITS), F.try_to_date(s, "yyyyMMdd"))


def is_missing(c: Column | str) -> Column:
    """NULL, or empty once white space is removed."""
    return _col(c).isNull() | (stripped(c) == "")


def valid_lon(c: Column) -> Column:
    """Longitude within -180..180 (false or NULL otherwise)."""
    return F.abs(c) <= 180.0


def valid_lat(c: Column) -> Column:
    """Latitude within -90..90 (false or NULL otherwise)."""
    return F.abs(c) <= 90.0


def is_blank_id(c: Column | str) -> Column:
    """An id that names nothing: NULL or the empty string."""
    col = _col(c)
    return col.isNull() | (col == "")
