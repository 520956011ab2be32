"""Table size estimates and cluster parallelism, used to choose an operator's execution strategy."""

from pyspark.sql import DataFrame, SparkSession

from turnout.sources.tables import materialize


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the query planner's size estimate, based on input file sizes. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize a small result that Spark would otherwise estimate to be as large as its input."""
    return df if fits_broadcast(df) else materialize(df)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the cluster's default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
