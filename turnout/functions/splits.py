"""Deterministic train/test splits.

A row's split depends only on its id, so the assignment is stable when the table grows or is
repartitioned, and all rows with the same id land in the same split.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, conv, md5, when

TRAIN, TEST = "train", "test"
MIN_TEST_BUCKET = 80


def split_bucket(key: str = "appointment_id") -> Column:
    """Return a bucket from 0 to 99 using the first 8 hex digits of the decimal id's MD5; null for a null id."""
    hash_prefix = md5(col(key).cast("string")).substr(1, 8)
    return (conv(hash_prefix, 16, 10).cast("bigint") % 100).cast("int")


def split_name(key: str = "appointment_id") -> Column:
    """Return 'test' for about 20% of ids and 'train' for the rest, including null ids."""
    return when(split_bucket(key) >= MIN_TEST_BUCKET, TEST).otherwise(TRAIN)
