"""Clock-time text: service-day minutes and normalised HH:MM:00."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railyard.functions.text import parse_int

PLAIN_TIME = r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"


def _field(c: Column, i: int) -> Column:
    return F.get(F.split(c, ":"), i)


def service_minutes(c: Column) -> Column:
    """60*h + m from the first two ':' fields; hours may pass 23.  NULL if either
    field is not an integer, the text has no ':' or the number is out of range."""
    h = parse_int(_field(c, 0))
    m = parse_int(_field(c, 1))
    return F.when(c.contains(":"), F.try_add(F.try_multiply(h, F.lit(60)), m))


def leading_hour(c: Column) -> Column:
    """The integer before the first ':', or NULL."""
    return parse_int(F.split(c, ":", 2).getItem(0))


def normalize_clock(c: Column) -> Column:
    """'HH:MM:00' with the hour taken modulo 24, or NULL when the text has no ':',
    a field is not an integer or the minute is outside 0..59."""
    h = parse_int(_field(c, 0))
    m = parse_int(_field(c, 1))
    ok = c.contains(":") & h.isNotNull() & m.between(0, 59)
    # Most texts are plain times already, which need no parsing.
    return F.when(c.rlike(PLAIN_TIME), F.concat(c, F.lit(":00"))).when(ok, F.format_string("%02d:%02d:00", F.pmod(h, F.lit(24)), m))
