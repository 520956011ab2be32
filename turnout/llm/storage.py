"""Materialize intermediate tables in the cluster's shared directory and delete them when no longer needed.

A materialized table truncates the lineage and survives executor loss. Once it is written, its upstream shuffle
files are obsolete. They are about as large as the corpus, so they are removed immediately rather than at Spark's
next garbage collection.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from turnout.sources.tables import Materializer, materialize, staging_area

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WRITER_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}


def keep(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for the lifetime of the application and return the materialized DataFrame."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, **_WRITER_OPTIONS)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``keep`` whose tables are deleted when the context exits."""
    with staging_area(spark, **_WRITER_OPTIONS) as store, _shuffle_cleanup_enabled(
        spark
    ):
        yield store


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for queries that finish within the context."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
