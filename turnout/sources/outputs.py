"""Atomic, idempotent outputs: readers never see partial writes, and retries never duplicate data.

An output is a folder of numbered subfolders. Each is written to a hidden staging path and renamed on
completion, so its existence marks it as committed. Nothing is overwritten or deleted; retention of
superseded versions is left to the owner of the folder.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from turnout.sources.folders import Location, staging_folder
from turnout.sources.tables import create_local_dataframe


class NumberedFolders:
    """Base class for outputs stored as subfolders named ``<key>=<number>``."""

    key: str

    def __init__(self, folder: Location):
        self.folder = folder
        self.spark = folder.spark

    def numbers(self) -> list[int]:
        prefix = f"{self.key}="
        return sorted(
            int(name[len(prefix) :])
            for name in self.folder.names()
            if name.startswith(prefix)
        )

    def last(self) -> int | None:
        return max(self.numbers(), default=None)

    def next(self) -> int:
        return (self.last() or 0) + 1

    def part(self, number: int) -> Location:
        return self.folder / f"{self.key}={number}"

    def has(self, number: int) -> bool:
        return self.part(number).exists()

    def publish(
        self, write_fn: Callable[[str], None], number: int | None = None
    ) -> Location:
        """Write and commit subfolder ``number`` (default: the next) using ``write_fn(path)``, unless it exists."""
        target = self.part(self.next() if number is None else number)
        if not target.exists():
            with staging_folder(self.folder) as staging:
                write_fn((staging / "new").path)
                (staging / "new").move_to(target)
        return target


class VersionedOutput(NumberedFolders):
    """A table or model stored as versioned full snapshots. The highest version is the current one."""

    key = "version"

    def current(self) -> Location:
        latest_version = self.last()
        if latest_version is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return self.part(latest_version)

    def read(
        self, version: int | None = None, schema: StructType | None = None
    ) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(
            (self.current() if version is None else self.part(version)).path
        )

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write a new version and read it back. ``df`` may safely be derived from the current version."""
        target = self.publish(df.write.parquet, version)
        return self.spark.read.schema(df.schema).parquet(target.path)


class BatchTable(NumberedFolders):
    """An append-only table partitioned by ``batch_no``, compatible with any Parquet reader."""

    key = "batch_no"

    def append(self, batch_no: int, df: DataFrame) -> None:
        """Append the batch, unless it already exists or is empty."""
        if self.has(batch_no):
            return
        with staging_folder(self.folder) as staging:
            staged_output = staging / "new"
            df.write.parquet(staged_output.path)
            if (
                not self.spark.read.schema(df.schema)
                .parquet(staged_output.path)
                .isEmpty()
            ):
                staged_output.move_to(self.part(batch_no))

    def read(
        self,
        schema: StructType | None = None,
        batch_numbers: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read the given batches (default: all), including ``batch_no``. ``schema`` is required if there are none."""
        paths = [
            self.part(number).path
            for number in (self.numbers() if batch_numbers is None else batch_numbers)
        ]
        reader = self.spark.read.option("basePath", self.folder.path)
        if schema is None:
            if not paths:
                raise FileNotFoundError(
                    f"nothing has been written to {self.folder.path}"
                )
            return reader.parquet(*paths)
        schema = StructType(list(schema.fields)).add(self.key, "integer")
        return (
            reader.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )


def publish_by_destination(
    df: DataFrame,
    destination: Column,
    outputs: Mapping[str, NumberedFolders],
    number: int | None = None,
) -> dict[str, DataFrame]:
    """Route each row to the output named by ``destination`` in a single pass; return the stored rows per output.

    All outputs must be on the same file system. Each is written to subfolder ``number`` (default: its next).
    """
    published = {}
    with staging_folder(next(iter(outputs.values())).folder) as staging:
        df.withColumn("destination", destination).write.partitionBy(
            "destination"
        ).parquet((staging / "new").path)
        for name, output in outputs.items():
            staged_output = staging / "new" / f"destination={name}"
            target = output.part(output.next() if number is None else number)
            if not staged_output.exists():
                df.limit(0).write.parquet(staged_output.path)
            if not target.exists():
                output.folder.make()
                staged_output.move_to(target)
            published[name] = output.spark.read.schema(df.schema).parquet(target.path)
    return published
