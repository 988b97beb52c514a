"""Storage for schedule archives, keyed by agency and file name and deduplicated by content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.operators.catalog import ARCHIVE_KEY, with_checksum
from transitloom.operators.ordering import first_per_key
from transitloom.sources.stored_tables import BatchTable

_NAMES_SCHEMA = """
    agency STRING, gtfs_file STRING, action STRING, link_date DATE, link_url STRING, fetch_id BIGINT,
    size_bytes BIGINT, sha256 STRING
"""


class ArchiveStore:
    """Content-addressed store that packs archives into Parquet to avoid millions of small files.

    Agencies republish the same bytes under new names, and failed downloads have identical content. ``bodies`` therefore
    stores each distinct content once, keyed by SHA-256, and ``names`` maps each file to its checksum. An update writes
    a full snapshot of ``names`` and then appends the new bodies, which commits it. Bodies are never rewritten.
    ``action`` records how a file was added to the store.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._names = BatchTable(spark, f"{root}/names", _NAMES_SCHEMA)
        self._bodies = BatchTable(
            spark, f"{root}/bodies", "sha256 STRING, content BINARY"
        )

    def adopt(self, archives: DataFrame) -> None:
        """Sync external archives into the store with action 'kept', skipping any whose key matches a download.

        Existing 'kept' entries are updated or removed to match ``archives``. Downloads are preserved.
        """
        downloads = self.index().filter(F.col("action") != "kept")
        null_columns = dict.fromkeys(("link_date", "link_url", "fetch_id"), F.lit(None))
        imported = archives.join(downloads, ARCHIVE_KEY, "anti").withColumns(
            {"action": F.lit("kept"), **null_columns}
        )
        self._change(imported, downloads)

    def save(self, files: DataFrame) -> None:
        """Upsert files by archive key. Keys must be unique within ``files``."""
        self._change(
            files, self.index().join(files.select(*ARCHIVE_KEY), ARCHIVE_KEY, "anti")
        )

    def index(self) -> DataFrame:
        """Return one metadata row per stored archive, without reading any content."""
        return self._names.read_batch(self._bodies.next_batch - 1)

    def archives(self) -> DataFrame:
        """Return one row per stored archive, including its content."""
        return self._bodies.read().drop("batch_id").join(self.index(), "sha256")

    def _change(self, files: DataFrame, retained: DataFrame) -> None:
        batch_id = self._names.next_batch
        index = self._names.append(
            with_checksum(files).select(*retained.columns).unionByName(retained),
            batch_id,
        )
        new_hashes = first_per_key(
            index.join(self._bodies.read().select("sha256"), "sha256", "anti"),
            ["sha256"],
            ARCHIVE_KEY,
        )
        bodies = files.select(*ARCHIVE_KEY, "content").join(
            new_hashes.select(*ARCHIVE_KEY, "sha256"), ARCHIVE_KEY
        )
        self._bodies.append(bodies.sortWithinPartitions("sha256"), batch_id)
