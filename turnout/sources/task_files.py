"""Direct file I/O from tasks, for file names and formats that Spark's readers and writers do not support.

Paths must be full URIs, as returned by ``Location.uri``, on a file system that Arrow supports.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame

from turnout.operators.sizes import get_parallelism
from turnout.sources.folders import Location
from turnout.sources.tables import materialize


@contextmanager
def create(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so retries and speculative tasks are safe."""
    fs, folder = _resolve_uri(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.partial"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access to its raw bytes."""
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


def for_each_partition(
    df: DataFrame, action: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Call ``action`` on each partition's record batches. Like any Spark task, it may run more than once."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(batches)
        return iter(())

    df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def move_files(source: Location, suffixes: tuple[str, ...], target: Location) -> None:
    """Move files with the given suffixes from ``source`` to ``target``, running on the executors."""
    source_uri, target_uri = source.uri, target.uri

    def list_file_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, source_path = _resolve_uri(source_uri)
        names = (
            file_info.base_name
            for file_info in fs.get_file_info(FileSelector(source_path))
        )
        yield pa.record_batch(
            {
                "name": pa.array(
                    [name for name in names if name.endswith(suffixes)], pa.string()
                )
            }
        )

    def move_partition_files(batches: Iterator[pa.RecordBatch]) -> None:
        (fs, source_path), (_, target_path) = _resolve_uri(source_uri), _resolve_uri(
            target_uri
        )
        for batch in batches:
            for file_info in fs.get_file_info(
                [f"{source_path}/{name}" for name in batch["name"].to_pylist()]
            ):
                if file_info.is_file:
                    fs.move(file_info.path, f"{target_path}/{file_info.base_name}")

    file_names_df = source.spark.range(1, numPartitions=1).mapInArrow(
        list_file_names, "name string"
    )
    for_each_partition(
        materialize(file_names_df).repartition(get_parallelism(source.spark), "name"),
        move_partition_files,
    )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Return a URI's file system and path. Java leaves non-ASCII characters unescaped, but Arrow needs them encoded."""
    return FileSystem.from_uri(quote(uri, safe=punctuation))
