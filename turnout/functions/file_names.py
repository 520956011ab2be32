"""Expressions that sanitize and decode file names from input data for use in paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    md5,
    regexp_extract,
    replace,
    url_decode,
    when,
)


def sanitize_file_name(name: Column) -> Column:
    """Return the name if it is portable across file systems, otherwise its MD5 hash with the same extension."""
    hashed_name = concat(md5(name), regexp_extract(name, r"\.\w{1,10}\z", 0))
    return when(name.rlike(r"\A[\w.-]{1,200}\z"), name).otherwise(hashed_name)


def decode_file_name(name: Column) -> Column:
    """Decode a percent-encoded input file name reported by Spark."""
    return url_decode(replace(name, lit("+"), lit("%2B")))
