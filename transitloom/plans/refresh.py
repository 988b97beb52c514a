"""End-to-end refresh of weather, downloads, the schedule timeline and passenger counts."""

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.operators import weather_requests
from transitloom.operators.timeline import TIMELINE_BUILDERS
from transitloom.plans.archives import load_archives
from transitloom.plans.count_datasets import (
    DEFAULT_SLICE_DAY,
    DEFAULT_SLICE_ROUTES,
    apc_slice_copy,
)
from transitloom.plans.downloads import download_into_store
from transitloom.plans.folders import download_into_folder
from transitloom.plans.timelines import write_timeline
from transitloom.plans.weather import weather_csv_export
from transitloom.sources.tables import read_table
from transitloom.workspace import Output, run_concurrently


def transit_refresh(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    published: str | None = None,
    overwrite: bool = True,
    policy: str = "forward",
    free_text_dates: bool = False,
    more_name_dates: bool = False,
    first: datetime.date = DEFAULT_SLICE_DAY,
    last: datetime.date = DEFAULT_SLICE_DAY,
    routes: Sequence[str] = DEFAULT_SLICE_ROUTES,
    folder: str | None = None,
    worded_links: bool = False,
    worded_names: bool = False,
) -> DataFrame:
    """Export weather, download archives, rebuild the timeline and load the passenger-count slice.

    Returns one row of output counts per stage. Only the timeline depends on another stage.
    Every stage is safe to rerun, so an interrupted run can be restarted with the same ``output``.

    If ``overwrite`` is false, a download whose name collides gets a unique name. The timeline's ``policy`` is
    'forward' or 'backward'. ``free_text_dates`` and ``more_name_dates`` accept additional date formats in link
    text and file names, respectively. ``first``, ``last`` and ``routes`` select the slice, and ``published``
    names an existing dataset to read it from.

    A ``folder`` of zip files replaces both the archive table and the archive store: downloads are saved to
    it, and the timeline is built from it. ``worded_links`` and ``worded_names`` accept dates such as 5-Oct-2023 at
    the end of links and as file names, respectively.
    """
    if policy not in TIMELINE_BUILDERS:
        raise ValueError(f"policy must be one of {', '.join(TIMELINE_BUILDERS)}")
    out = Output(spark, output)

    def refresh_weather() -> list[DataFrame]:
        requests = read_table(spark, tables, "weather_requests")
        out.write(
            "rejected_weather_requests",
            weather_requests.find_rejected_requests(requests),
        )
        return [
            _count_stage_rows(
                "weather", weather_csv_export(spark, tables, out.folder), "export_name"
            )
        ]

    def refresh_schedules() -> list[DataFrame]:
        if folder is None:
            archives = download_into_store(
                out, tables, overwrite, free_text_dates, worded_links
            ).archives()
        else:
            download_into_folder(
                out, tables, folder, overwrite, free_text_dates, worded_links
            )
            archives = load_archives(spark, tables, folder)
        timelines = write_timeline(archives, policy, out, more_name_dates, worded_names)
        raw, resolved = (
            timelines.filter(F.col("output") == name) for name in ("raw", "resolved")
        )
        # The timeline build already read every stored file, so each is in the raw timeline or the rejected archives.
        files = raw.select("agency").union(
            out.read("rejected_archives").select("agency")
        )
        return [
            _count_stage_rows("download", files, "agency"),
            _count_stage_rows("timeline", resolved, "agency"),
        ]

    def refresh_counts() -> list[DataFrame]:
        return [
            _count_stage_rows(
                "counts",
                apc_slice_copy(
                    spark, tables, out.folder, first, last, routes, published
                ),
                "agency",
            )
        ]

    stage_results = run_concurrently(
        spark, refresh_weather, refresh_schedules, refresh_counts
    )
    return reduce(
        lambda acc, df: acc.unionByName(df),
        (summary for summaries in stage_results for summary in summaries),
    )


def _count_stage_rows(stage: str, df: DataFrame, group: str) -> DataFrame:
    return df.agg(
        F.lit(stage).alias("stage"),
        F.count("*").alias("row_count"),
        F.count_distinct(group).alias("group_count"),
    )
