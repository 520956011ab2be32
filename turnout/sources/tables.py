"""Helpers for reading input tables, materializing intermediate tables and creating small local DataFrames."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout.sources.folders import (
    Location,
    create_temp_folder,
    get_shared_folder,
    staging_folder,
)

# A function that writes a DataFrame to an intermediate table and reads it back.
Materializer = Callable[[DataFrame], DataFrame]

# Spark can split a Parquet file only at row group boundaries, so intermediate tables use small row groups.
_SPLITTABLE_WRITE_OPTIONS = {"parquet.block.row.count.limit": 100_000}


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the location of an input table: the Parquet file or folder ``<data_dir>/<name>.parquet``."""
    return Location(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(spark, data_dir, name).path)


def materialize(rows: DataFrame, **writer_options) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, holds no memory after the job, and gives the
    planner accurate size statistics. It is deleted when the application ends.
    """
    return _write_and_read(
        rows, create_temp_folder(rows.sparkSession) / "rows", **writer_options
    )


@contextmanager
def staging_area(spark: SparkSession, **writer_options) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with staging_folder(get_shared_folder(spark)) as staging:
        table_ids = count()
        yield lambda rows: _write_and_read(
            rows, staging / f"rows-{next(table_ids)}", **writer_options
        )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of the context."""
    with staging_area(rows.sparkSession) as materializer:
        yield materializer(rows)


@contextmanager
def staged_by(rows: DataFrame, column: str) -> Iterator[dict[int, Location]]:
    """Stage rows in one pass, partitioned by an integer column. Yield partition folders by ascending value."""
    with staging_folder(get_shared_folder(rows.sparkSession)) as staging:
        folder, prefix = staging / "rows", f"{column}="
        rows.write.options(**_SPLITTABLE_WRITE_OPTIONS).partitionBy(column).parquet(
            folder.path
        )
        partition_values = sorted(
            int(name.removeprefix(prefix))
            for name in folder.names()
            if name.startswith(prefix)
        )
        yield {value: folder / f"{prefix}{value}" for value in partition_values}


def write_bucketed(
    rows: DataFrame, folder: Location, key: str, num_buckets: int
) -> DataFrame:
    """Write rows bucketed by ``key`` and read them back, so joins and aggregations on it avoid a shuffle.

    Bucketing metadata requires a catalog table. The returned plan retains that metadata, so the table is
    dropped from the catalog immediately, leaving its files in place.
    """
    spark = rows.sparkSession
    name = f"turnout_{uuid.uuid4().hex}"
    rows.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
        name, "parquet", path=folder.uri, compression="zstd"
    )
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small local relation, which has a size known to the planner and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _write_and_read(rows: DataFrame, folder: Location, **writer_options) -> DataFrame:
    rows.write.options(**_SPLITTABLE_WRITE_OPTIONS, **writer_options).parquet(
        folder.path
    )
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
