"""Jobs that resolve the validity window of each schedule version."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.functions.dates import publication_date
from transitloom.operators import catalog, versions
from transitloom.operators.catalog import ARCHIVE_KEY
from transitloom.operators.timeline import TIMELINE_BUILDERS
from transitloom.plans.archives import load_archives, stage_versions
from transitloom.workspace import Output, stage


def write_timeline(
    archives: DataFrame,
    policy: str,
    output: Output,
    more_name_dates: bool = False,
    worded_names: bool = False,
) -> DataFrame:
    """Write ``timeline_raw``, ``timeline_resolved`` and ``rejected_archives``.

    Returns the union of both timelines as read back, labelled by the ``output`` column. The resolved table is
    stored without the publication date, which is derived from the file name. ``more_name_dates`` also accepts
    file name dates separated by dashes, underscores or dots, and ``worded_names`` accepts dates such as 5-Oct-2023.
    """
    parse_file_date = partial(
        publication_date, separated=more_name_dates, worded=worded_names
    )
    summaries = stage(catalog.build_catalog(archives, parse_file_date))
    timeline = TIMELINE_BUILDERS[policy](catalog.usable_versions(summaries))
    written = output.write_all(
        timeline_raw=timeline.raw,
        timeline_resolved=timeline.resolved.drop("gtfs_file_date"),
        rejected_archives=catalog.rejected_archives(summaries),
    )
    resolved = written["timeline_resolved"].withColumns(
        {
            "output": F.lit("resolved"),
            "gtfs_file_date": parse_file_date(F.col("gtfs_file")),
        }
    )
    return (
        written["timeline_raw"]
        .select(F.lit("raw").alias("output"), "*")
        .unionByName(resolved)
    )


def join_file_placements(
    timelines: DataFrame, output: Output, *columns: str
) -> DataFrame:
    """Left join each file's date and status to ``columns`` of the resolved timeline. Call after `write_timeline`."""
    resolved = timelines.filter(F.col("output") == "resolved").select(
        *ARCHIVE_KEY, *columns
    )
    usable_files = timelines.filter(F.col("output") == "raw").select(
        *ARCHIVE_KEY, "gtfs_file_date", F.lit("ok").alias("status")
    )
    return usable_files.unionByName(output.read("rejected_archives")).join(
        resolved, ARCHIVE_KEY, "left"
    )


def feed_timeline_forward(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Build each agency's forward timeline, where a version takes effect only once it is published."""
    return write_timeline(
        load_archives(spark, tables, folder), "forward", Output(spark, output)
    )


def feed_timeline_backward(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Build each agency's backward timeline, where the latest version takes precedence, even for past dates."""
    return write_timeline(
        load_archives(spark, tables, folder), "backward", Output(spark, output)
    )


def feed_daily_version(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a daily lookup table of the version in effect, flagging whether the two policies agree."""
    daily_versions = versions.daily_versions(
        versions.build_policy_windows(stage_versions(load_archives(spark, tables)))
    )
    policies_agree = F.coalesce(
        F.col("forward_file") == F.col("backward_file"), F.lit(False)
    )
    return Output(spark, output).write(
        "daily_versions", daily_versions.withColumn("agree", policies_agree)
    )


def feed_coverage_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find the date ranges in which an agency has no schedule in effect, or only an expired one."""
    usable_versions = stage_versions(load_archives(spark, tables))
    return versions.find_coverage_gaps(
        usable_versions,
        stage(versions.build_policy_windows(usable_versions, ("forward",))),
    )


def feed_window_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """List the pairs of versions that still overlap after a timeline is resolved."""
    return versions.find_window_overlaps(
        stage(
            versions.build_policy_windows(stage_versions(load_archives(spark, tables)))
        )
    )
