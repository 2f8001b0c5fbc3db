"""Lenient conversion of epoch-millisecond text to bigint.

The extract tool writes epochs as text, sometimes with a fraction, stray
white space or junk.  The conversion trims white space, accepts an optional
sign, digits and an optional fraction, and keeps the integer part truncated
toward zero.  Anything else (empty text, a bare sign, exponents, dates,
letters, values beyond bigint) becomes NULL.  It is built from ``try_cast``
and regular expressions only, so it never raises and never depends on the
session's ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text: white space, optional sign, integer digits, optional fraction, white space.
_NUMBER = r"^\s*([+-]?)([0-9]*)(\.[0-9]*)?\s*$"
# At least one digit or a decimal point, so that "", "+" and "-" are rejected.
_HAS_BODY = r"[0-9.]"


def lenient_long(text: Column) -> Column:
    """Bigint value of ``text`` by the lenient rule, NULL when unreadable."""
    sign = F.regexp_extract(text, _NUMBER, 1)
    digits = F.regexp_extract(text, _NUMBER, 2)
    readable = text.rlike(_NUMBER) & text.rlike(_HAS_BODY)
    # A leading zero keeps ".5" and "-." readable as 0 without changing other values.
    value = F.concat(sign, F.lit("0"), digits).try_cast("bigint")
    return F.when(readable, value)


def has_fraction(text: Column) -> Column:
    """True when ``text`` contains a decimal point."""
    return F.instr(text, ".") > 0
