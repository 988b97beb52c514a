"""Direct file I/O from Spark tasks, on any file system that Arrow supports.

Spark may run several attempts of a task but keeps the output of only one. Each attempt therefore writes to a hidden
temporary file and returns the final name, and only the files named in the successful attempt's output are committed
by renaming. Readers of the folder's visible files see each document exactly once.
"""

import contextlib
import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from transitloom import storage
from transitloom.workspace import stage


def next_run_folder(spark: SparkSession, parent: str) -> str:
    """Return the next unused ``<parent>/run-<number>`` path, leaving earlier runs untouched."""
    matches = (
        re.fullmatch("run-([0-9]+)", name)
        for name in storage.list_child_names(spark, parent)
    )
    return f"{parent}/run-{1 + max((int(match[1]) for match in matches if match), default=0):05d}"


def validate_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the output folder's URI. Raise if it has visible files, which would be mistaken for export output."""
    if any(
        not name.startswith(".") for name in storage.list_child_names(spark, folder)
    ):
        raise FileExistsError(f"{folder} already holds files; export to a new folder")
    return storage.qualified_uri(spark, folder)


@contextlib.contextmanager
def new_file(folder_uri: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Open a hidden file unique to this attempt. Yield its final URI (see `publish_files`) and an output stream."""
    uri = f"{folder_uri}/{uuid.uuid4().hex}{suffix}"
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(posixpath.dirname(path))
    with fs.open_output_stream(
        _temp_path(path), compression=None, buffer_size=2**20
    ) as stream:
        yield uri, stream


def publish_files(manifest: DataFrame, uri_column: str) -> DataFrame:
    """Run the write tasks, commit the files that successful attempts list in ``uri_column``, and return their rows."""
    staged = stage(manifest)
    committed = (
        staged.select(uri_column)
        .distinct()
        .mapInArrow(_commit_files, f"{uri_column} STRING")
    )
    committed.write.format("noop").mode("append").save()
    return staged


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def _temp_path(path: str) -> str:
    folder, name = posixpath.split(path)
    return f"{folder}/.{name}.open"


def _commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fs, path in map(FileSystem.from_uri, batch[0].to_pylist()):
            if not fs.get_file_info(path).is_file:
                fs.move(_temp_path(path), path)
        yield batch
