"""Table writers, directory listings and markers for any file system that Spark supports."""

import re
import secrets

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# On local and mounted file systems, Hadoop writes a checksum file per file by default, doubling the file count.
_NO_CHECKSUM_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# Readers load thousands of values from a row group at once, which uses too much memory for archives, pages and bodies.
_DOCUMENT_COLUMNS = frozenset({"content", "html", "body"})
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": 500,
    "parquet.page.size.row.check.min": 1,
}

# Standard CSV: a header row, quotes escaped by doubling, and surrounding whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer with the options used for all of the library's tables. The format defaults to Parquet."""
    row_group_options = (
        {} if _DOCUMENT_COLUMNS.isdisjoint(rows.columns) else _SMALL_ROW_GROUP_OPTIONS
    )
    return rows.write.format("parquet").options(
        **get_write_options(), **row_group_options
    )


def get_write_options() -> dict[str, object]:
    """Return the file system and output committer options for a single write."""
    return {**_NO_CHECKSUM_FILE_OPTIONS, **_unique_attempt_options()}


def _unique_attempt_options() -> dict[str, int]:
    """Return output committer options with a random attempt ID.

    Task output is staged in ``_temporary/<attempt>`` until the job commits, and every job defaults to attempt 0.
    With a shared ID, a write would also commit files that a killed job left in the same directory.
    """
    return {
        "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1),
        "mapreduce.fileoutputcommitter.algorithm.version": 1,
    }


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute URI that Arrow resolves to the same location as Spark."""
    fs, hadoop_path = locate(spark, path)
    return re.sub("^s3a:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, folder)
    fs.mkdirs(hadoop_path)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created during this run."""
    fs, hadoop_path = locate(spark, folder)
    fs.delete(hadoop_path, True)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a completed file or directory to its final path, which must not already exist."""
    fs, target = locate(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    if not fs.rename(locate(spark, draft)[1], target):
        raise OSError(f"could not publish {draft} as {path}")
