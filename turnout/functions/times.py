"""Strict parsing of the export's timestamps, independent of the session time zone.

A timestamp is valid if it exactly matches ``yyyy-MM-dd'T'HH:mm:ss'Z'`` and is a real date and time. The regex
validates the format, which Spark's casts are lenient about, and the cast validates the calendar date.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    isnotnull,
    lit,
    replace,
    rlike,
    timestamp_add,
    when,
)

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d\d\d\d-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
)


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp string, or null if it is invalid."""
    return when(
        _matches_timestamp_pattern(column), expr(f"try_cast(`{column}` AS date)")
    )


def is_valid_timestamp(column: str) -> Column:
    """Return whether the string is a valid timestamp; never null. Valid strings sort chronologically."""
    return isnotnull(utc_date(column))


def epoch_seconds(column: str) -> Column:
    """Convert a timestamp string to Unix epoch seconds, or null if it is invalid."""
    return when(
        _matches_timestamp_pattern(column),
        expr(f"unix_seconds(try_cast(`{column}` AS timestamp_ltz))"),
    )


def format_timestamp(seconds: Column) -> Column:
    """Format Unix epoch seconds as a UTC timestamp string. Inverse of ``epoch_seconds``."""
    timestamp = timestamp_add(
        "SECOND", seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(replace(timestamp.cast("string"), lit(" "), lit("T")), lit("Z"))


def _matches_timestamp_pattern(column: str) -> Column:
    return rlike(column, lit(_TIMESTAMP_PATTERN))
