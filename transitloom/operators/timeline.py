"""Schedule timelines: resolve an agency's overlapping versions into validity windows.

Under the forward policy a version applies only once it has been published, which reflects the service
actually operated. Under the backward policy the newest version applies retroactively, which reflects the
agency's latest revision. Both produce a raw timeline of all versions and a resolved one without superseded versions.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.dates import date_literal
from transitloom.operators.catalog import ARCHIVE_KEY
from transitloom.operators.ordering import BySize, Ordering, Transform, first_per_key

# Day numbers from 0001-01-01 to 9999-12-31 fit into this many bits.
_DAY_BITS = 22


class Timeline:
    """Raw and resolved per-agency timelines, with each query plan built lazily on access."""

    def __init__(self, versions: BySize, resolved_versions: BySize, place: Transform):
        self._versions = versions
        self._survivors = resolved_versions
        self._place = place

    @property
    def raw(self) -> DataFrame:
        """All versions with their position, validity window and gap."""
        return self._placed(self._versions)

    @property
    def resolved(self) -> DataFrame:
        """The versions that remain in effect, with their position, validity window and gap."""
        return self._placed(self._survivors)

    def _placed(self, versions: BySize) -> DataFrame:
        timeline = versions.map(self._place).together()
        leading_columns = [*ARCHIVE_KEY, "position"]
        return timeline.select(
            *leading_columns,
            *(column for column in timeline.columns if column not in leading_columns)
        )


def oldest_first_ordering() -> Ordering:
    """Order each agency's versions by ascending publication date, nulls last."""
    return Ordering(
        ["agency"],
        [F.asc_nulls_last("gtfs_file_date"), "begin_date", "end_date", "gtfs_file"],
    )


def newest_first_ordering() -> Ordering:
    """Order each agency's versions by descending publication date, nulls last."""
    return Ordering(
        ["agency"], [F.desc_nulls_last("gtfs_file_date"), F.desc("gtfs_file")]
    )


def split_by_agency_size(versions: DataFrame | BySize) -> BySize:
    """Split out agencies with too many versions for one task, unless the input is already split."""
    return versions if isinstance(versions, BySize) else BySize.of(versions, ["agency"])


def with_position(versions: DataFrame, ordering: Ordering) -> DataFrame:
    """Add each version's zero-based ``position`` within its agency."""
    return ordering.number(versions, "position").withColumn(
        "position", F.col("position").cast("int")
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the key of each agency's most recently published archive."""
    return first_per_key(versions, ["agency"], newest_first_ordering().order).select(
        *ARCHIVE_KEY
    )


def forward_windows(versions: DataFrame) -> DataFrame:
    """Add windows from the later of the publication and begin dates to the day before the next window starts.

    The end is not capped at the declared end date, so an expired version is extended to fill a coverage gap.
    """
    with_begin = versions.withColumn(
        "real_begin_date", F.greatest("gtfs_file_date", "begin_date")
    )
    with_end = oldest_first_ordering().following(
        with_begin, real_end_date=F.date_sub("real_begin_date", 1)
    )
    return with_end.withColumn("real_end_date", F.coalesce("real_end_date", "end_date"))


def drop_preempted(windows: DataFrame) -> DataFrame:
    """Drop versions whose window ends on or before their declared begin date."""
    return windows.filter(F.col("begin_date") < F.col("real_end_date"))


def drop_repeated_windows(windows: DataFrame) -> DataFrame:
    """Deduplicate versions by agency, declared date range and effective end date, keeping the latest published."""
    dedup_key = ["agency", "begin_date", "end_date", "real_end_date"]
    return first_per_key(
        windows, dedup_key, [F.desc_nulls_first("gtfs_file_date"), F.desc("gtfs_file")]
    )


def forward_gaps(windows: DataFrame) -> DataFrame:
    """Add the days from each declared end date to the next declared begin date: 1 if contiguous, more for a gap."""
    with_next_begin = oldest_first_ordering().following(
        windows, gap=F.col("begin_date")
    )
    return with_next_begin.withColumn("gap", F.datediff("gap", "end_date"))


def forward_timeline(versions: DataFrame | BySize) -> Timeline:
    """Build a timeline in which each version applies only from its publication date onward.

    Windows are computed before versions are dropped, so resolved windows may overlap or leave gaps.
    """
    ordering = oldest_first_ordering()
    windows = ordering.split_long(split_by_agency_size(versions)).map(forward_windows)
    resolved_windows = windows.map(drop_preempted).map(drop_repeated_windows)
    return Timeline(
        windows, resolved_windows, lambda df: forward_gaps(with_position(df, ordering))
    )


def drop_repeated_spans(versions: DataFrame) -> DataFrame:
    """Deduplicate versions by agency and declared date range, keeping the newest."""
    return first_per_key(
        versions, ["agency", "begin_date", "end_date"], newest_first_ordering().order
    )


def drop_contained_versions(split_versions: BySize) -> BySize:
    """Drop each version whose date range is contained in that of a single version published strictly later.

    This avoids pairwise comparison. At the highest bit where two publication day numbers differ, the later
    one has a 1. So for each bit, versions that share all higher bits are scanned in begin date order,
    and a version with a 0 is contained if a preceding version with a 1 ends on or after its end date.
    """
    publication_day = F.datediff("gtfs_file_date", date_literal(datetime.date.min))
    prefix = F.call_function("shiftright", publication_day, F.col("_bit"))
    bit_index = F.explode(F.sequence(F.lit(0), F.lit(_DAY_BITS - 1)))
    bit_columns = {"_higher_bits": F.shiftright(prefix, 1), "_later": prefix % 2 == 1}
    scan_ordering = Ordering(
        ["_higher_bits", "_bit", "agency"],
        ["begin_date", F.desc("_later"), "gtfs_file"],
    )

    def drop_contained(df: DataFrame) -> DataFrame:
        with_max_end = scan_ordering.running_max(
            df, "_reach", F.when(F.col("_later"), F.col("end_date"))
        )
        containment_count = F.count_if(
            ~F.col("_later") & (F.col("_reach") >= F.col("end_date"))
        )
        counts = with_max_end.groupBy(*split_versions.short.columns).agg(
            containment_count.alias("_containers")
        )
        return counts.filter(F.col("_containers") == 0).drop("_containers")

    exploded = split_versions.map(
        lambda versions: versions.withColumn("_bit", bit_index).withColumns(bit_columns)
    )
    return scan_ordering.split_long(exploded).map(drop_contained)


def backward_windows(versions: DataFrame) -> DataFrame:
    """End each version's window the day before the declared begin date of the next newer version."""
    with_end = newest_first_ordering().previous(
        versions, real_end_date=F.date_sub("begin_date", 1)
    )
    return with_end.withColumn("real_end_date", F.coalesce("real_end_date", "end_date"))


def compute_backward_gaps(windows: DataFrame) -> DataFrame:
    """Add the number of days by which each version is extended (positive) or truncated (negative)."""
    return windows.withColumn("gap", F.datediff("real_end_date", "end_date"))


def backward_timeline(versions: DataFrame | BySize) -> Timeline:
    """Build a timeline that prefers the newest version. Windows are computed after superseded versions are dropped."""
    ordering = newest_first_ordering()
    split_versions = split_by_agency_size(versions).gather(ordering.keys)
    return Timeline(
        ordering.split_long(split_versions),
        ordering.split_long(
            drop_contained_versions(split_versions.map(drop_repeated_spans))
        ),
        lambda df: compute_backward_gaps(backward_windows(with_position(df, ordering))),
    )


TIMELINE_BUILDERS = {"forward": forward_timeline, "backward": backward_timeline}
