"""Lenient parsing of feed text into numbers, days and jurisdiction codes.

Feeds send every value as text.  These expressions turn it into typed
columns without ever raising under ANSI mode: anything that is not a clean
value becomes SQL NULL.  All of them are built-in Spark expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space (U+2000-U+200A), line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number with optional sign, fraction and exponent.  No NaN,
# infinity, hexadecimal or type suffix (such as 1d) is accepted.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# A calendar date YYYY-MM-DD, optionally followed by T or one space and a
# time HH:MM:SS with an optional fraction.
DATE_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?$"
)

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def parse_number(c: Column | str) -> Column:
    """Text -> DOUBLE; junk, blanks, NaN, infinities and overflow give null."""
    t = strip_ws(c)
    v = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(v) <= F.lit(sys.float_info.max)), v)


def round_half_even(v: Column, places: int) -> Column:
    """Scale by 10**places, round to the nearest integer with ties to even, scale back."""
    scale = float(10**places)
    return F.rint(v * F.lit(scale)) / F.lit(scale)


def to_int_rounded(v: Column) -> Column:
    """DOUBLE -> INT rounded half to even; out of INT range gives null."""
    r = F.rint(v)
    return F.when(r.between(INT_MIN, INT_MAX), r.cast("int"))


def to_int_exact(v: Column) -> Column:
    """DOUBLE -> INT when the value is integral and fits INT, else null."""
    return F.when((v == F.floor(v)) & v.between(INT_MIN, INT_MAX), v.cast("int"))


def parse_day(c: Column | str) -> Column:
    """Text -> DATE, the calendar day of an ISO date or date-time.

    Impossible dates (2024-02-30, month 13, year 0000), other layouts,
    blanks and nulls give null.
    """
    t = strip_ws(c)
    day = F.substring(t, 1, 10)
    ok = t.rlike(DATE_PATTERN) & (F.substring(t, 1, 4) != F.lit("0000"))
    return F.when(ok, F.try_to_date(day, "yyyy-MM-dd"))


def normalize_code(c: Column | str) -> Column:
    """Jurisdiction code: strip Unicode white space, upper-case; blank gives null."""
    t = F.upper(strip_ws(c))
    return F.when(F.length(t) > 0, t)


def is_valid_iso_day(c: Column | str) -> Column:
    """True when text is a strict yyyy-MM-dd calendar date."""
    t = _col(c)
    return t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(t, "yyyy-MM-dd").isNotNull() & (
        F.substring(t, 1, 4) != F.lit("0000")
    )
