"""Local Spark session for tests and context managers for temporary configuration overrides."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from turnout.operators import lookups, running


def create_local_session() -> SparkSession:
    return (
        # Retry failed tasks, as a cluster would.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # The test tables are too small to benefit from the JVM's optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A large UTC offset and daylight saving time expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def paths_for_large_tables(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths: disable auto-broadcast joins, salt repeated keys and slice small groups."""
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        patch.multiple(lookups, SAMPLE_FRACTION=1.0, HOT_KEY_ROWS=5),
        patch.multiple(running, MIN_SLICE_ROWS=3),
    ):
        yield
