"""Look up the schedule version in effect on each date, and detect timeline gaps and overlaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitloom.functions.dates import date_in_name
from transitloom.operators.catalog import ARCHIVE_KEY
from transitloom.operators.day_ranges import with_each_day
from transitloom.operators.timeline import TIMELINE_BUILDERS, split_by_agency_size
from transitloom.partitioning import repartition_for_explode, never_broadcast
from transitloom.workspace import stage, stage_lookup

POLICIES = tuple(TIMELINE_BUILDERS)
AGENCY_DAY_KEY = ["agency", "service_date"]

_OVERLAP_BUCKET_DAYS = 32
_WINDOWS_PER_LANE = 500


def to_validity_windows(resolved_timeline: DataFrame) -> DataFrame:
    """Convert a resolved timeline of either policy to inclusive windows, dropping inverted (empty) ones."""
    begin_column = (
        "real_begin_date"
        if "real_begin_date" in resolved_timeline.columns
        else "begin_date"
    )
    windows = resolved_timeline.select(
        *ARCHIVE_KEY,
        "position",
        date_in_name(F.col("gtfs_file")).alias("gtfs_file_date"),
        "end_date",
        F.col(begin_column).alias("first_date"),
        F.col("real_end_date").alias("last_date"),
    )
    return windows.filter(F.col("first_date") <= F.col("last_date"))


def build_policy_windows(
    versions: DataFrame, policies: tuple[str, ...] = POLICIES
) -> DataFrame:
    """Build validity windows for the usable versions under each given policy, tagged by ``policy``."""
    split_versions = split_by_agency_size(versions)
    first, *others = (
        to_validity_windows(
            TIMELINE_BUILDERS[policy](split_versions).resolved
        ).withColumn("policy", F.lit(policy))
        for policy in policies
    )
    return first.unionByName(*others) if others else first


def clip_windows(windows: DataFrame, first: Column, last: Column) -> DataFrame:
    """Clip windows to a date range so that only the requested days are expanded."""
    return windows.withColumns(
        {
            "first_date": F.greatest("first_date", first),
            "last_date": F.least("last_date", last),
        }
    )


def daily_versions(windows: DataFrame) -> DataFrame:
    """Return one row per agency and covered date with the ``forward_file`` and ``backward_file`` in effect.

    Overlapping windows resolve to the latest publication date, with ties broken by the greatest file name.
    """
    precedence = F.struct("gtfs_file_date", "gtfs_file")
    effective_files = (
        F.max(F.when(F.col("policy") == policy, precedence))["gtfs_file"].alias(
            f"{policy}_file"
        )
        for policy in POLICIES
    )
    return _explode_window_days(windows).groupBy(*AGENCY_DAY_KEY).agg(*effective_files)


def stage_date_ranges(days: DataFrame) -> DataFrame:
    """Stage a lookup table of each agency's first and last ``service_date``."""
    date = F.col("service_date")
    return stage_lookup(
        days.groupBy("agency").agg(
            F.min(date).alias("wanted_from"), F.max(date).alias("wanted_to")
        )
    )


def get_versions_for_days(
    days: DataFrame, date_ranges: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return `daily_versions` for the given ``agency`` and ``service_date`` pairs, using their `stage_date_ranges`."""
    clipped = clip_windows(
        windows.join(date_ranges, "agency"), F.col("wanted_from"), F.col("wanted_to")
    )
    return daily_versions(clipped).join(days, AGENCY_DAY_KEY, "semi")


def tag_with_version(
    facts: DataFrame, resolved_timeline: DataFrame, date_column: str
) -> DataFrame:
    """Add the ``gtfs_file`` in effect for each fact's agency and date, or null if there is none.

    Overlaps are resolved per agency and date first, so the join cannot duplicate fact rows.
    """
    days = stage(
        facts.select("agency", F.col(date_column).alias("service_date")).distinct()
    )
    windows = to_validity_windows(resolved_timeline).withColumn(
        "policy", F.lit("forward")
    )
    lookup = select_forward_versions(
        get_versions_for_days(days, stage_date_ranges(days), windows)
    )
    lookup = lookup.withColumnRenamed("service_date", date_column)
    return facts.join(stage_lookup(lookup), ["agency", date_column], "left").select(
        *facts.columns, "gtfs_file"
    )


def select_forward_versions(versions_by_day: DataFrame) -> DataFrame:
    """Select the days covered by the forward policy, with the effective version as ``gtfs_file``."""
    covered_days = versions_by_day.filter(F.col("forward_file").isNotNull())
    return covered_days.select(
        *AGENCY_DAY_KEY, F.col("forward_file").alias("gtfs_file")
    )


def find_coverage_gaps(versions: DataFrame, windows: DataFrame) -> DataFrame:
    """Find periods within each agency's overall date range that are 'uncovered' or have an 'expired' version.

    Coverage changes only when a window begins, ends or expires. The intervals between those boundaries are
    classified instead of individual days, so an open-ended version costs no more than any other.
    """
    agency_ranges = versions.groupBy("agency").agg(
        F.min("begin_date").alias("first_date"), F.max("end_date").alias("last_date")
    )
    ranges = windows.unionByName(agency_ranges, allowMissingColumns=True).withColumns(
        {"opens": F.unix_date("first_date"), "closes": F.unix_date("last_date") + 1}
    )
    boundary_days = F.array_compact(
        F.array("opens", "closes", F.unix_date("end_date") + 1)
    )
    # Each window partition below has at most one row per day, regardless of the agency's version count.
    agency_window = Window.partitionBy("agency").orderBy("day")
    intervals = ranges.select(
        "agency", F.explode(boundary_days).alias("day")
    ).distinct()
    interval_columns = {
        "stretch": F.row_number().over(agency_window),
        "next_day": F.lead("day").over(agency_window),
    }
    intervals = stage_lookup(intervals.withColumns(interval_columns))
    for bound in ("opens", "closes"):
        ranges = ranges.join(
            intervals.drop("next_day").toDF("agency", bound, f"{bound}_at"),
            ["agency", bound],
        )

    is_agency_range = F.col("gtfs_file").isNull()
    date = F.date_from_unix_date("day")
    candidate_version = F.when(
        ~is_agency_range, F.struct("gtfs_file_date", "gtfs_file", "end_date")
    )
    gap_kind = F.when(F.col("expiry").isNull(), "uncovered").when(
        date > F.col("expiry"), "expired"
    )
    island_id = F.col("stretch") - F.row_number().over(
        Window.partitionBy("agency", "kind").orderBy("stretch")
    )
    return (
        ranges.withColumn(
            "stretch", F.explode(F.sequence("opens_at", F.col("closes_at") - 1))
        )
        .groupBy("agency", "stretch")
        .agg(
            F.bool_or(is_agency_range).alias("in_span"),
            F.max(candidate_version)["end_date"].alias("expiry"),
        )
        .join(intervals, ["agency", "stretch"])
        .withColumn("kind", gap_kind)
        .filter(F.col("in_span") & F.col("kind").isNotNull())
        .withColumn("run", island_id)
        .groupBy("agency", "kind", "run")
        .agg(
            F.min(date).alias("first_date"),
            F.date_from_unix_date(F.max("next_day") - 1).alias("last_date"),
        )
        .select("agency", "first_date", "last_date", _window_length_days(), "kind")
    )


def find_window_overlaps(windows: DataFrame) -> DataFrame:
    """Find pairs of overlapping windows per policy and agency, with their shared date range.

    When two windows overlap, one starts inside the other, so each window is joined only to those that
    start in the date buckets it covers. Skewed buckets are salted to spread the join across several tasks.
    """

    def to_date_bucket(date_column: str) -> Column:
        return F.floor(F.unix_date(date_column) / _OVERLAP_BUCKET_DAYS)

    keys = ["policy", "agency"]
    window_struct = F.struct("first_date", "position", "last_date", "gtfs_file")
    covered_buckets = F.explode(
        F.sequence(to_date_bucket("first_date"), to_date_bucket("last_date"))
    )
    earlier = windows.select(
        *keys, covered_buckets.alias("bucket"), window_struct.alias("earlier")
    )
    later = windows.select(
        *keys,
        to_date_bucket("first_date").alias("bucket"),
        window_struct.alias("later"),
    )
    left, right = F.col("earlier"), F.col("later")
    bucket_key = [*keys, "bucket"]
    num_salts = F.col("lanes")
    salt_counts = stage_lookup(
        later.groupBy(*bucket_key).agg(
            F.ceil(F.count("*") / _WINDOWS_PER_LANE).alias("lanes")
        )
    )
    later = later.join(salt_counts, bucket_key).select(
        *bucket_key, F.pmod(F.xxhash64(right), num_salts).alias("lane"), right
    )
    earlier = earlier.join(salt_counts, bucket_key).withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    candidates = repartition_for_explode(earlier, *bucket_key, "lane").join(
        never_broadcast(later), [*bucket_key, "lane"]
    )
    overlaps = candidates.filter((left < right) & (right.first_date <= left.last_date))
    is_left_first = left.position < right.position
    return overlaps.select(
        *keys,
        F.when(is_left_first, left.gtfs_file)
        .otherwise(right.gtfs_file)
        .alias("file_a"),
        F.when(is_left_first, right.gtfs_file)
        .otherwise(left.gtfs_file)
        .alias("file_b"),
        right.first_date.alias("first_date"),
        F.least(left.last_date, right.last_date).alias("last_date"),
    ).select("*", _window_length_days())


def diff_timelines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the versions that differ between two timelines as ``old`` and ``new`` structs, null where absent."""
    row = F.struct(*old.drop(*ARCHIVE_KEY).columns)
    joined = old.select(*ARCHIVE_KEY, row.alias("old")).join(
        new.select(*ARCHIVE_KEY, row.alias("new")), ARCHIVE_KEY, "full"
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new")))


def classify_timeline_changes(timeline_diff: DataFrame) -> DataFrame:
    """Classify `diff_timelines` rows as 'inserted', 'deleted' or 'updated', ignoring position-only changes."""
    before, after = F.col("old"), F.col("new")
    change_type = (
        F.when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )
    return timeline_diff.filter(
        ~before.dropFields("position").eqNullSafe(after.dropFields("position"))
    ).select(
        *ARCHIVE_KEY,
        change_type.alias("change"),
        before.real_begin_date.alias("old_begin"),
        before.real_end_date.alias("old_end"),
        after.real_begin_date.alias("new_begin"),
        after.real_end_date.alias("new_end"),
    )


def _explode_window_days(windows: DataFrame) -> DataFrame:
    return with_each_day(
        windows, F.col("first_date"), F.col("last_date"), "service_date", *ARCHIVE_KEY
    )


def _window_length_days() -> Column:
    return (F.datediff("last_date", "first_date") + 1).alias("days")
