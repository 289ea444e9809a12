"""Parsing text into typed values without raising on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java's \s class defines it: space, tab, newline, carriage return, form feed, vertical tab.
WHITE_SPACE = "[ \\t\\n\\r\\f\\x0B]"

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def strip_white_space(col: Column) -> Column:
    """Removes leading and trailing white space (not only spaces, as ``trim`` would)."""
    return F.regexp_replace(col, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def rstrip_white_space(col: Column) -> Column:
    return F.regexp_replace(col, f"{WHITE_SPACE}+$", "")


def finite_float(text: Column) -> Column:
    """``text`` as a 32-bit float when, stripped, it is a decimal number that is finite as a float; else null."""
    stripped = strip_white_space(text)
    value = F.when(stripped.rlike(DECIMAL_NUMBER), stripped.try_cast("float"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf")).cast("float")), value)


def number_problem(text: Column) -> Column:
    """Why ``text`` does not read as a finite float: 'missing', 'not a number' or 'not finite'; null if it does."""
    stripped = strip_white_space(text)
    value = stripped.try_cast("float")
    return (F.when(text.isNull(), F.lit("missing"))
            .when(~stripped.rlike(DECIMAL_NUMBER), F.lit("not a number"))
            .when(value.isNull() | F.isnan(value) | (F.abs(value) == F.lit(float("inf")).cast("float")),
                  F.lit("not finite")))


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; other values pass."""
    return F.when(~F.isnan(col), col)


def nan_text_to_null(col: Column) -> Column:
    """The exact text ``NaN`` becomes null; other text is unchanged."""
    return F.when(col != F.lit("NaN"), col)


# A local date-time ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of 1 to 9 digits.
LOCAL_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?\z"


def strict_timestamp_ntz(text: Column) -> Column:
    """Parses ``yyyy-MM-dd HH:mm:ss[.f]`` naming a real date and time; any other text gives null.

    The shape is checked first because the plain cast also accepts bare dates, a ``T`` separator and padding.
    Fractions beyond the microsecond are cut.
    """
    return F.when(text.rlike(LOCAL_DATE_TIME), F.substring(text, 1, 26).try_cast("timestamp_ntz"))
