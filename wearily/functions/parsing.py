"""Strict parsers for the timestamps and numbers that devices send as strings.

Spark's own casts also accept partial dates, time zones, ``1d`` and ``Infinity``, so every cast is
guarded by a regex. Unparseable input becomes null, with ANSI mode on or off.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
CLOCK_PATTERN = rf"^{_CLOCK}\z"
TIME_PATTERN = rf"^(?:19|20|21)\d\d-\d\d-\d\d(?:[ T]{_CLOCK}(?:\.\d\d\d)?)?\z"
# Possessive quantifiers keep the match linear on long runs of digits.
NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def read_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[( |T)HH:mm:ss[.SSS]]`` as a timestamp_ntz, for years 1900 to 2199."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def read_day(text: Column) -> Column:
    """Parse the date part of a valid timestamp string, without time zone conversion."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("date"))


def read_clock(text: Column) -> Column:
    """Parse a strict ``HH:mm:ss`` time of day into seconds since midnight."""
    hours, minutes, seconds = (
        text.substr(start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return F.when(text.rlike(CLOCK_PATTERN), hours * 3600 + minutes * 60 + seconds)


def read_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, ignoring surrounding spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def is_missing(text: Column) -> Column:
    """Check whether ``text`` is a missing value: null or NaN (case-insensitive)."""
    return text.isNull() | (F.lower(text) == "nan")


def is_bad_number(text: Column, number: Column) -> Column:
    """Check whether non-missing ``text`` failed to parse, given the parse result ``number``."""
    return number.isNull() & ~is_missing(text)


def is_invalid_time(text: Column, parsed_time: Column) -> Column:
    """Check whether non-null ``text`` failed to parse, given the parse result ``parsed_time``."""
    return parsed_time.isNull() & text.isNotNull()
