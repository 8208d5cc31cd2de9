"""Strict and permissive conversion of feed text into typed values.

Feed attributes arrive as text.  A value converts only when it is a plain
number (optional sign, digits, optional dot and decimals, optional exponent)
or an ISO local time ``YYYY-MM-DD`` + ``T`` or space + ``HH:MM:SS``; decimal
commas and surrounding spaces do not convert.  In strict mode a bad value
fails the job through ``raise_error``; in permissive mode it becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
ISO_LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_update_time(c) -> Column:
    """The update time as timestamp_ntz, or null when it is not an ISO local time."""
    c = _col(c)
    parsed = F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz")
    return F.when(c.rlike(ISO_LOCAL_TIME), parsed)


def try_double(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def try_long(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("bigint"))


def bad_value(c, parsed: Column) -> Column:
    """True when a non-null text did not convert."""
    return _col(c).isNotNull() & parsed.isNull()


def convert(c, parsed: Column, strict: bool, what: str) -> Column:
    """``parsed``, failing the job on a bad non-null value when ``strict``."""
    if not strict:
        return parsed
    message = F.concat(F.lit(f"malformed {what}: '"), _col(c), F.lit("'"))
    return F.when(bad_value(c, parsed), F.raise_error(message)).otherwise(parsed)


def scale_coordinate(c, strict: bool = True) -> Column:
    """Feed coordinates are degrees times 100000."""
    return convert(c, try_double(c), strict, "coordinate") / F.lit(100000.0)
