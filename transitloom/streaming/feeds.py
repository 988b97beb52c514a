"""Streaming jobs for incoming schedule archives and listing pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.operators.catalog import ARCHIVE_KEY, identify_archives
from transitloom.operators.downloads import DOWNLOAD_KEY
from transitloom.operators.listings import classify_links, download_links
from transitloom.sources.archive_folder import watch_archive_folder
from transitloom.sources.html_anchors import read_anchors
from transitloom.sources.timeline_store import DEFAULT_NUM_BUCKETS, TimelineStore
from transitloom.streaming.job import StreamJob
from transitloom.workspace import Output


class LiveTimeline(StreamJob):
    """Maintains ``catalog`` and the resolved forward ``timeline`` as archives arrive, including out of order."""

    inputs = {"feed_archives": ["*"]}

    def __init__(self, output: Output, buckets: int = DEFAULT_NUM_BUCKETS):
        super().__init__(output)
        self.store = TimelineStore(output, buckets)

    def source(self, landing_path: str) -> DataFrame:
        return identify_archives(super().source(landing_path))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.add(batch_df.withColumn("origin", F.sha2("content", 256)), batch_id)

    def result(self) -> DataFrame:
        return self.store.timeline().drop("position")


class FolderTimeline(LiveTimeline):
    """A `LiveTimeline` over a folder of zip files that may be overwritten. Deleted files remain on the timeline."""

    def source(self, landing_path: str) -> DataFrame:
        return identify_archives(watch_archive_folder(self.spark, landing_path))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        archives_df = batch_df.withColumn(
            "origin", F.concat_ws(" bytes at ", "size_bytes", "modified_at")
        )
        self.store.add(
            archives_df.join(self.store.catalog(), [*ARCHIVE_KEY, "origin"], "anti"),
            batch_id,
        )

    def catch_up(self, landing_path: str) -> None:
        """Process all available files and stop.

        Avoids ``availableNow``, which runs only one batch for a Python source, and that batch may be a replay.
        """
        query = self.start(landing_path, processingTime="0 seconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()


class NewLinks(StreamJob):
    """Appends each dated link to ``announcements`` once, and records when it was seen in ``sightings``."""

    inputs = {"listing_pages": ["*"]}

    def __init__(self, output: Output):
        super().__init__(output)
        link_schema = "agency STRING, link_date DATE, link_url STRING"
        stats_schema = (
            "first_seen_at TIMESTAMP_NTZ, last_seen_at TIMESTAMP_NTZ, fetches BIGINT"
        )
        self.announcements = self.batch_table("announcements", link_schema)
        self.sightings = self.batch_table("sightings", f"{link_schema}, {stats_schema}")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped_links = download_links(classify_links(read_anchors(batch_df))).groupBy(
            *DOWNLOAD_KEY
        )
        sightings_df = grouped_links.agg(
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
            F.count_distinct("fetch_id").alias("fetches"),
        )
        appended_df = self.sightings.append(sightings_df, batch_id)
        self.announcements.append(
            appended_df.join(self.announcements.read(), DOWNLOAD_KEY, "anti"), batch_id
        )

    def result(self) -> DataFrame:
        return _aggregate_sightings(self.sightings.read())


def _aggregate_sightings(sightings_df: DataFrame) -> DataFrame:
    return sightings_df.groupBy(*DOWNLOAD_KEY).agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("fetches").alias("fetches"),
    )
