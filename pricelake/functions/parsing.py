"""Parsing of the survey's delivered text into typed values.

Every function returns a Column built from Spark's built-in expressions, so
parsing stays inside whole-stage code generation and never leaves the JVM.
Bad text becomes NULL instead of failing the job, whatever the session's
ANSI setting is, because only ``try_*`` conversions are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measure is a number when it is an optional minus, digits, and an optional
# point followed by digits.  Decimal commas, '-', exponents, signs and spaces
# are not numbers.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

# Dates are read from their leading 'year-month-day' part; month and day may
# lack zero padding and anything after the match is ignored.
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(text: Column | str) -> Column:
    """True when the text is a plain decimal number (see ``NUMBER_PATTERN``)."""
    return _col(text).rlike(NUMBER_PATTERN)


def parse_decimal(text: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Text to ``decimal(precision, scale)``, rounding halves away from zero.

    The cast goes straight from the text, so no binary floating point ever
    touches the value (4.015 becomes 4.02, -1.005 becomes -1.01).  Text that is
    not a number, and numbers too large for the type, become NULL.
    """
    c = _col(text)
    return F.when(is_number(c), c.try_cast(f"decimal({precision},{scale})"))


def parse_integer_part(text: Column | str) -> Column:
    """Integer part of a numeric text as ``int`` (12.7 becomes 12); else NULL."""
    c = _col(text)
    return F.when(is_number(c), F.regexp_extract(c, r"^-?[0-9]+", 0).try_cast("int"))


def parse_date(text: Column | str) -> Column:
    """Leading ``yyyy-M-d`` part of a text as a date.

    Missing zero padding is accepted and trailing text (such as a time of day)
    is ignored.  Text without that prefix, and impossible calendar dates such
    as 2019-02-30, become NULL.  Dates carry no time zone.
    """
    prefix = F.regexp_extract(_col(text), DATE_PREFIX_PATTERN, 0)
    return F.try_to_date(F.nullif(prefix, F.lit("")), "yyyy-M-d")
