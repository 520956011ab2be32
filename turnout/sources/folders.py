"""Paths on any Spark-accessible file system, and scratch space in the cluster's shared folder.

The library only deletes the temporary and staging folders that it creates here with unique, random names.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names. A missing folder is treated as empty; other errors propagate."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._hadoop_path)
        )
        # Join the paths in the JVM so a listing of any length is fetched in a single Py4J call.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def make(self) -> Location:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``. The target must not exist, but its parent folder must."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def get_shared_folder(spark: SparkSession) -> Location:
    """The library's corner of the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may do without the setting, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="turnout-"))
        path = sc.getCheckpointDir()
    return Location(spark, path) / "turnout"


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, prefix: str
) -> Location:
    """Return a job's output folder: ``out_dir`` if given, otherwise a unique path under the shared folder."""
    folder = (
        Location(spark, str(out_dir))
        if out_dir
        else get_shared_folder(spark) / _generate_unique_name(prefix)
    )
    log.info("writing to %s", folder.path)
    return folder


def create_temp_folder(spark: SparkSession) -> Location:
    """Create a temporary folder under the shared folder. It is deleted when the application exits."""
    folder = (get_shared_folder(spark) / _generate_unique_name("scratch")).make()
    folder._file_system.deleteOnExit(folder._hadoop_path)
    return folder


@contextmanager
def staging_folder(parent: Location) -> Iterator[Location]:
    """Yield a new staging folder that Spark readers ignore, and delete it recursively when the block exits."""
    folder = (parent / _generate_unique_name("_staging")).make()
    try:
        yield folder
    finally:
        folder._file_system.delete(folder._hadoop_path, True)


def _generate_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"
