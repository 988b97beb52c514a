"""Incrementally updated storage for the archive catalog and the resolved forward timeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.dates import date_in_name
from transitloom.operators import catalog
from transitloom.operators.catalog import ARCHIVE_KEY
from transitloom.operators.ordering import first_per_key
from transitloom.operators.timeline import forward_timeline
from transitloom.operators.versions import diff_timelines, classify_timeline_changes
from transitloom.sources.stored_tables import BatchTable, PartitionedTable
from transitloom.sources.zip_members import get_body_column, summarise_archives
from transitloom.workspace import Output, stage, stage_with_metric

# An update rewrites the affected agencies' buckets, so aim for about one per agency. The count must never change.
DEFAULT_NUM_BUCKETS = 4096

_ARCHIVE_KEY_SCHEMA = "agency STRING, gtfs_file STRING"
_CATALOG_SCHEMA = f"{_ARCHIVE_KEY_SCHEMA}, gtfs_file_date DATE, begin_date DATE, end_date DATE, status STRING, origin STRING"
_TIMELINE_SCHEMA = f"{_ARCHIVE_KEY_SCHEMA}, position INT, begin_date DATE, end_date DATE, real_begin_date DATE, real_end_date DATE, gap INT"


class TimelineStore:
    """Stores the append-only ``catalog`` (one row each time an archive is ingested) and the resolved ``timeline``.

    The timeline is derived from the catalog and partitioned by a hash of the agency. An archive's ``origin`` is
    any string that changes with its content, such as a checksum or a fetch ID.
    """

    def __init__(self, output: Output, buckets: int = DEFAULT_NUM_BUCKETS):
        self._bucket = F.pmod(F.xxhash64("agency"), F.lit(buckets))
        self._catalog = BatchTable(
            output.spark, output.claim("catalog"), _CATALOG_SCHEMA
        )
        self._timeline = PartitionedTable(
            output.spark,
            output.claim("timeline"),
            f"{_TIMELINE_SCHEMA}, bucket INT",
            "bucket",
        )

    @property
    def is_built(self) -> bool:
        """Whether a timeline has been stored."""
        return self._timeline.is_written

    def timeline(self) -> DataFrame:
        """Return the resolved validity windows."""
        return self._timeline.read().drop("bucket")

    def catalog(self) -> DataFrame:
        """Return the latest catalog row for each ingested archive."""
        return first_per_key(
            self._catalog.read(), ARCHIVE_KEY, [F.desc("batch_id")]
        ).drop("batch_id")

    def rejected(self) -> DataFrame:
        """Return the catalog's unusable archives with their rejection reasons."""
        return catalog.rejected_archives(self.catalog())

    def add(self, archives: DataFrame, batch_id: int | None = None) -> None:
        """Ingest new or replaced archives. Only these are opened, and only their buckets are recomputed."""
        buckets = [
            bucket
            for (bucket,) in self._take_in(archives, batch_id)
            .select(self._bucket)
            .distinct()
            .collect()
        ]
        versions = catalog.usable_versions(
            self.catalog().filter(self._bucket.isin(buckets))
        )
        self._timeline.replace(
            forward_timeline(versions).resolved.withColumn("bucket", self._bucket),
            buckets,
        )

    def synchronise(self, changed: DataFrame, present: DataFrame) -> DataFrame:
        """Ingest the ``changed`` archives and rebuild the timeline from the archives listed in ``present``.

        Returns the timeline changes. Only buckets that differ are rewritten.
        """
        self._take_in(changed)
        versions = stage(
            catalog.usable_versions(self.catalog().join(present, ARCHIVE_KEY, "semi"))
        )
        rebuilt = forward_timeline(versions).resolved
        differences, buckets = stage_with_metric(
            diff_timelines(self.timeline(), rebuilt), F.collect_set(self._bucket)
        )
        self._timeline.replace(
            rebuilt.withColumn("bucket", self._bucket).filter(
                F.col("bucket").isin(buckets)
            ),
            buckets,
        )
        return classify_timeline_changes(differences)

    def _take_in(self, archives: DataFrame, batch_id: int | None = None) -> DataFrame:
        file_date = date_in_name(F.col("gtfs_file")).alias("gtfs_file_date")
        entries = summarise_archives(
            archives.select(
                *ARCHIVE_KEY, file_date, "origin", get_body_column(archives)
            )
        )
        return self._catalog.append(entries, batch_id)
