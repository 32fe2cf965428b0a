"""Text expressions: white-space trimming, integer and decimal tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of text values: Unicode white space
# (tab, newline, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space, en quad .. hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space) and the information separators U+001C..U+001F.
BLANK_CHARACTERS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space; '' stays '', NULL stays NULL."""
    return F.trim(c, F.lit(BLANK_CHARACTERS))


def parse_int(c: Column) -> Column:
    """Integer value of text with an optional sign, else NULL."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_decimal(c: Column) -> Column:
    """Double value of a plain decimal number (sign, fraction, exponent), else NULL.

    Text such as 'n/a', '1d', '12,5', 'nan' or 'inf' gives NULL, never NaN."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def as_measure(c: Column, data_type) -> Column:
    """A measure as a double: text is parsed by ``parse_decimal``, numbers are kept
    and NaN becomes NULL."""
    from pyspark.sql.types import StringType
    if isinstance(data_type, StringType):
        return parse_decimal(c)
    d = c.cast("double")
    return F.when(~F.isnan(d), d)
