"""The ``archive_folder`` Spark data source, which returns one row per ``<root>/<agency>/<name>.zip`` file.

Spark's ``binaryFile`` source skips empty files (which failed downloads leave behind) and names that start with an
underscore, and it loads each file as a single value. This source returns each file's ``uri`` instead, so tasks can
fetch only the byte ranges they need. It supports any Arrow file system: local or mounted folders, HDFS, S3, GCS and
Azure.

Batch reads list the agency folders in tasks, and a pushed-down ``agency`` filter can prune the folders to list.
Streaming reads emit every new or modified file at least once.
"""

import functools
import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
)

_LISTING_THREADS = 16


@functools.cache
def register_archive_source(spark: SparkSession) -> str:
    """Register the data source, enable the Python filter pushdown it requires, and return its format name."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveFolderSource)
    return ArchiveFolderSource.name()


class ArchiveFolderSource(DataSource):
    """Lists archives under an absolute root path or URI. The ``tasks`` option caps the number of listing tasks.

    Filter pushdown is opt-in via the ``pushdown`` option and is meant for DataFrames that are scanned once. Spark 4.1
    reuses a Python source's pushed filters for all later scans of the same ``load``, which would then lose rows.
    """

    @classmethod
    def name(cls) -> str:
        return "archive_folder"

    def schema(self) -> str:
        return "path STRING, agency STRING, uri STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ"

    def reader(self, schema) -> "FolderListing":
        return FolderListing(self.options)

    def streamReader(self, schema) -> "FolderArrivals":
        return FolderArrivals(self.options)


class _RootFolder:
    """File system client for the archive root folder."""

    def __init__(self, uri: str):
        self._uri = (
            uri.rstrip("/")
            if ":" in uri.partition("/")[0]
            else f"file://{quote(uri.rstrip('/'))}"
        )
        self._system, self._base = fs.FileSystem.from_uri(self._uri)

    def agencies(self) -> list[str]:
        entries = self._system.get_file_info(fs.FileSelector(self._base))
        return sorted(
            entry.base_name for entry in entries if entry.type == fs.FileType.Directory
        )

    def files(self, agency: str) -> list[fs.FileInfo]:
        folder = f"{self._base}/{agency}"
        if self._system.get_file_info(folder).type != fs.FileType.Directory:
            return []
        entries = self._system.get_file_info(fs.FileSelector(folder))
        return [
            entry
            for entry in entries
            if entry.is_file and entry.base_name.endswith(".zip")
        ]

    def rows(
        self, agency: str, files: Sequence[fs.FileInfo]
    ) -> Iterator[pa.RecordBatch]:
        if files:
            yield pa.record_batch(
                {
                    "path": [f"{agency}/{file.base_name}" for file in files],
                    "agency": [agency] * len(files),
                    "uri": [
                        f"{self._uri}/{quote(agency)}/{quote(file.base_name)}"
                        for file in files
                    ],
                    "size_bytes": [file.size for file in files],
                    "modified_at": pa.array(
                        [file.mtime_ns // 1000 for file in files], pa.timestamp("us")
                    ),
                }
            )


class _ArchiveFolderReader:
    def __init__(self, options: Mapping[str, str]):
        self._uri = options["path"]
        self._tasks = int(options.get("tasks", 200))

    def _deal(self, items: Sequence) -> list[InputPartition]:
        num_tasks = max(1, min(self._tasks, len(items)))
        return [
            InputPartition(items[task_index::num_tasks])
            for task_index in range(num_tasks)
        ]


class FolderListing(_ArchiveFolderReader, DataSourceReader):
    """Batch reader that lists all agency folders, or only those matching the pushed-down filters."""

    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self._takes_filters = options.get("pushdown", "false").lower() == "true"
        self._agencies: set[str] | None = None

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            if (
                self._takes_filters
                and isinstance(condition, EqualTo | In)
                and condition.attribute == ("agency",)
            ):
                values = (
                    condition.value if isinstance(condition, In) else [condition.value]
                )
                agencies = {
                    value
                    for value in values
                    if value not in (None, "", ".", "..") and "/" not in value
                }
                self._agencies = (
                    agencies if self._agencies is None else agencies & self._agencies
                )
            else:
                yield condition

    def partitions(self) -> list[InputPartition]:
        return self._deal(
            _RootFolder(self._uri).agencies()
            if self._agencies is None
            else sorted(self._agencies)
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        root = _RootFolder(self._uri)
        for agency in partition.value:
            yield from root.rows(agency, root.files(agency))


class FolderArrivals(_ArchiveFolderReader, DataSourceStreamReader):
    """Stream reader whose offsets hold each agency's latest modification time and a digest of its file listing.

    Each micro-batch emits the files modified after that high-water mark. If a file is moved in with an older timestamp,
    the digest of the older files no longer matches, so all of the agency's files are re-emitted and none is missed.
    """

    def initialOffset(self) -> dict:
        return {"agencies": {}}

    def latestOffset(self) -> dict:
        root = _RootFolder(self._uri)
        agencies = root.agencies()
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            states = pool.map(
                lambda agency: _listing_state(root.files(agency)), agencies
            )
            return {
                "agencies": {
                    agency: state for agency, state in zip(agencies, states) if state
                }
            }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        offset_ranges = (
            (agency, start["agencies"].get(agency), state)
            for agency, state in end["agencies"].items()
        )
        return self._deal(
            [
                (agency, before, after)
                for agency, before, after in offset_ranges
                if before != after
            ]
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        root = _RootFolder(self._uri)
        for agency, before, after in partition.value:
            files = [
                file for file in root.files(agency) if file.mtime_ns <= after["newest"]
            ]
            if (
                before
                and _listing_state(
                    [file for file in files if file.mtime_ns <= before["newest"]]
                )
                == before
            ):
                files = [file for file in files if file.mtime_ns > before["newest"]]
            yield from root.rows(agency, files)


def _listing_state(files: Sequence[fs.FileInfo]) -> dict | None:
    listing = sorted((file.mtime_ns, file.base_name, file.size) for file in files)
    digest = hashlib.blake2b(ascii(listing).encode(), digest_size=8).hexdigest()
    return {"newest": listing[-1][0], "digest": digest} if files else None
