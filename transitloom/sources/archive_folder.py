"""List, stream and write schedule archives stored as individual files at ``<root>/<agency>/<name>.zip``.

Spark has no writer for raw binary files, so tasks write them through Arrow's file systems.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom import storage
from transitloom.partitioning import get_parallelism, repartition_for_parsing
from transitloom.sources.archive_source import register_archive_source
from transitloom.sources.ranged_file import open_ranged
from transitloom.workspace import stage


def list_archive_folder(
    spark: SparkSession, root: str, agencies: Collection[str] = ()
) -> DataFrame:
    """Return a snapshot listing of the zip files for ``agencies`` (all by default), without opening them."""
    listing = _load_archive_source(spark, spark.read.option("pushdown", True), root)
    return stage(
        listing.filter(F.col("agency").isin(*agencies)) if agencies else listing
    )


def watch_archive_folder(spark: SparkSession, root: str) -> DataFrame:
    """Return a stream of new or modified zip files, with the same schema as `list_archive_folder`."""
    return _load_archive_source(spark, spark.readStream, root)


def file_checksum(uri: Column | str) -> Column:
    """Compute the SHA-256 checksum of the file at ``uri``, reading it in chunks."""

    @F.arrow_udf("STRING")
    def sha256(uris: pa.Array) -> pa.Array:
        digests = (
            hashlib.file_digest(open_ranged(file_uri), "sha256").hexdigest()
            for file_uri in uris.to_pylist()
        )
        return pa.array(digests, pa.string())

    return sha256(uri)


def write_archive_folder(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` to ``<root>/<path>``. Each file is written atomically.

    Existing files with identical content are skipped.
    """
    storage.make_folder(files.sparkSession, root)
    uri = storage.qualified_uri(files.sparkSession, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if _file_content_equals(
                    filesystem, f"{base_path}/{path}", content.as_buffer()
                ):
                    continue
                folder = posixpath.dirname(f"{base_path}/{path}")
                temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
                filesystem.create_dir(folder)
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{base_path}/{path}")
            yield batch.select(["path"])

    path = F.col("path")
    is_unsafe_path = path.rlike(r"(\A|/)\.{0,2}(/|\z)")
    path_check = F.when(
        is_unsafe_path,
        F.raise_error(F.concat(F.lit("not a plain relative path: "), path)),
    )
    output_df = repartition_for_parsing(
        files.select(path_check.otherwise(path).alias("path"), "content")
    )
    output_df.mapInArrow(write_files, "path STRING").write.format("noop").mode(
        "append"
    ).save()


def _file_content_equals(
    filesystem: fs.FileSystem, path: str, content: pa.Buffer
) -> bool:
    if filesystem.get_file_info(path).size != len(content):
        return False
    with filesystem.open_input_file(path) as stream:
        return stream.read_buffer() == content


def _load_archive_source(spark: SparkSession, reader, root: str) -> DataFrame:
    num_tasks = get_parallelism(spark.range(0))
    return reader.format(register_archive_source(spark)).load(
        storage.qualified_uri(spark, root), tasks=num_tasks
    )
