"""Map each deterministic job to a reference implementation that computes its expected output without Spark."""

from tests.brute_force import counts, feeds, listings, network, repairs, weather
from tests.brute_force.feeds import ARCHIVE_KEY, VERSION_COLUMNS
from tests.support import Record, day
from transitloom.plans import counts_sql, weather_sql

SQL_REFERENCES = {
    "apc_scan": counts_sql.DELIVERED_ROWS,
    "apc_partition_slice": counts_sql.DELIVERED_SLICE,
    "apc_partitioned_write": counts_sql.DISTINCT_RECORDS,
    "apc_drop_overloads": counts_sql.REGULAR_BUS_ROWS,
    "apc_complete_trips": counts_sql.UNDISRUPTED_TRIP_RECORDS,
    "apc_publish": counts_sql.PUBLISHED_PARTITIONS,
    "apc_late_reload": counts_sql.RELOADED_PARTITIONS,
    "apc_slice_copy": counts_sql.PUBLISHED_SLICE,
    "apc_recent_month": counts_sql.RECENT_MONTH,
    "apc_clean": counts_sql.CLEAN_RECORDS,
    "apc_bucketed_clean": counts_sql.CLEAN_RECORDS,
    "apc_bucketed_reload": counts_sql.RELOADED_TRIPS,
    "apc_trip_audit": counts_sql.TRIP_AUDIT,
    "apc_delivery_report": counts_sql.DELIVERY_REPORT,
    "apc_counter_health": counts_sql.COUNTER_HEALTH,
    "apc_ridership_rollup": counts_sql.RIDERSHIP_ROLLUP,
    "apc_ridership_trend": counts_sql.RIDERSHIP_TREND,
    "apc_top_stops": counts_sql.TOP_STOPS,
    "apc_overload_usage": counts_sql.OVERLOAD_USAGE,
    "apc_trip_loads": counts_sql.TRIP_LOADS,
    "apc_road_distance": counts_sql.ROAD_DISTANCE,
    "apc_on_time": counts_sql.ON_TIME_PERFORMANCE,
    "apc_dwell_times": counts_sql.DWELL_TIMES,
    "apc_headways": counts_sql.HEADWAYS,
    "apc_segment_times": counts_sql.SEGMENT_TIMES,
    "stream_apc_publish": counts_sql.DISTINCT_RECORDS,
    "stream_apc_hourly_boardings": counts_sql.HOURLY_BOARDINGS,
    "stream_apc_complete_trips": counts_sql.COMPLETE_TRIP_TOTALS,
    "stream_apc_missing_stops": counts_sql.MISSING_STOPS,
    "stream_vehicle_sessions": counts_sql.VEHICLE_SESSIONS,
    "weather_month_windows": weather_sql.MONTH_WINDOWS,
    "weather_request_manifest": weather_sql.REQUEST_MANIFEST,
    "weather_observations": weather_sql.OBSERVATIONS,
    "weather_extra_fields": weather_sql.OBSERVED_STATION_IDS,
    "weather_field_profile": weather_sql.FIELD_PROFILE,
    "weather_collect_months": weather_sql.REQUESTED_MONTH_SIZES,
    "weather_history": weather_sql.HISTORY,
    "weather_missing_months": weather_sql.MISSING_MONTHS,
    "weather_upsert": weather_sql.LAST_FETCHED_READINGS,
    "weather_upsert_overwrite": weather_sql.LAST_FETCHED_READINGS,
    "weather_upsert_skip": weather_sql.FIRST_FETCHED_READINGS,
    "weather_revisions": weather_sql.REVISIONS,
    "weather_daily": weather_sql.DAILY_WEATHER,
    "weather_hourly_grid": weather_sql.HOURLY_GRID,
    "weather_outages": weather_sql.OUTAGES,
    "weather_wet_spells": weather_sql.WET_SPELLS,
    "weather_temperature_outliers": weather_sql.TEMPERATURE_OUTLIERS,
    "stream_weather_upsert": weather_sql.READINGS_WITH_FETCH_COUNTS,
}


def _select_columns(rows, *columns):
    return [row.pick(*columns) for row in rows]


def _raw_timeline(tables, policy, *columns):
    return _select_columns(
        feeds.timeline(tables, policy, "raw"), *VERSION_COLUMNS, *columns
    )


def _forward_windows(tables):
    return _raw_timeline(tables, "forward", "real_begin_date", "real_end_date")


def _live_timeline(tables):
    resolved = feeds.timeline(tables, "forward", "resolved")
    return [row.without("output", "position", "gtfs_file_date") for row in resolved]


def _download_links(tables):
    return [link.without("kind") for link in listings.links(tables, "download")]


def _refresh_stages(tables):
    stages = {
        "weather": [row.export_name for row in weather.exports(tables)],
        "download": [
            row.agency for row in listings.store_after_downloads(tables, overwrite=True)
        ],
        "timeline": [row.agency for row in listings.refreshed_timeline(tables)],
        "counts": [row.agency for row in tables.sql(counts_sql.PUBLISHED_SLICE)],
    }
    return [
        Record(stage=name, row_count=len(rows), group_count=len(set(rows)))
        for name, rows in stages.items()
    ]


_STORED_COLUMNS = (*ARCHIVE_KEY, "link_url", "size_bytes", "sha256")
_ROUTE_COLUMNS = ("route_id", "route_short_name", "route_long_name", "route_type")

BRUTE_FORCE_REFERENCES = {
    "feed_file_identity": lambda t: _select_columns(
        feeds.archives(t), "path", *VERSION_COLUMNS[:3]
    ),
    "feed_archive_scan": lambda t: _select_columns(
        feeds.archives(t), *VERSION_COLUMNS[:3], "size_bytes", "sha256"
    ),
    "feed_table_read": lambda t: feeds.read_member_rows(
        t, "routes.txt", *_ROUTE_COLUMNS
    ),
    "feed_service_span": lambda t: _select_columns(
        feeds.get_valid_archives(t), *ARCHIVE_KEY, "begin_date", "end_date"
    ),
    "feed_catalog": lambda t: _select_columns(
        feeds.catalog(t), *VERSION_COLUMNS, "status"
    ),
    "feed_publication_report": feeds.publication_report,
    "feed_unchanged_versions": feeds.unchanged_versions,
    "feed_catalog_order": lambda t: _raw_timeline(t, "forward", "position"),
    "feed_forward_windows": _forward_windows,
    "feed_drop_preempted": lambda t: [
        row for row in _forward_windows(t) if row.begin_date < row.real_end_date
    ],
    "feed_dedup_windows": lambda t: feeds.deduplicate_windows(_forward_windows(t)),
    "feed_forward_gaps": lambda t: _raw_timeline(t, "forward", "gap"),
    "feed_timeline_forward": lambda t: feeds.forward_rows(feeds.catalog(t)),
    "feed_dedup_spans": lambda t: feeds.get_latest_per_date_range(
        _raw_timeline(t, "backward")
    ),
    "feed_drop_contained": lambda t: feeds.drop_contained_versions(
        _raw_timeline(t, "backward")
    ),
    "feed_backward_windows": lambda t: _raw_timeline(t, "backward", "real_end_date"),
    "feed_backward_gaps": lambda t: _raw_timeline(
        t, "backward", "real_end_date", "gap"
    ),
    "feed_timeline_backward": lambda t: feeds.backward_rows(feeds.catalog(t)),
    "feed_daily_version": feeds.daily_versions,
    "feed_coverage_gaps": feeds.coverage_gaps,
    "feed_window_overlaps": feeds.window_overlaps,
    "feed_folder_unpack": feeds.member_directories,
    "listing_anchors": listings.anchors,
    "listing_block_anchors": listings.anchors,
    "listing_links": listings.links,
    "listing_page_links": lambda t: [
        link.without("kind", "link_date") for link in listings.links(t, "page")
    ],
    "listing_dated_links": _download_links,
    "listing_date_filter": lambda t: [
        link for link in _download_links(t) if link.link_date >= day("10-01")
    ],
    "listing_seed_lookup": lambda t: [
        row.without("start_date", "end_date") for row in listings.resolved_requests(t)
    ],
    "listing_expand": listings.registered_offers,
    "listing_distinct_links": lambda t: listings.get_requested_downloads(
        t, listings.resolved_requests(t)
    ),
    "listing_crawl_depth": listings.crawl,
    "feed_archive_names": lambda t: listings.assign_file_names(_download_links(t)),
    "feed_download_plan": listings.plan,
    "download_request_report": listings.request_report,
    "feed_download_failures": listings.failures,
    "feed_name_collisions": lambda t: listings.resolve_name_collisions(
        listings.plan(t), feeds.archives(t)
    ),
    "feed_archive_store": lambda t: _select_columns(
        listings.store_after_downloads(t, True, start_empty=True), *_STORED_COLUMNS
    ),
    "feed_download_overwrite": lambda t: _select_columns(
        listings.store_after_downloads(t, True), *_STORED_COLUMNS, "action"
    ),
    "feed_download_keep_existing": lambda t: _select_columns(
        listings.store_after_downloads(t, False), *_STORED_COLUMNS, "action"
    ),
    "feed_archive_export": lambda t: _select_columns(
        map(feeds.summarise, listings.store_after_downloads(t, True)),
        *VERSION_COLUMNS,
        "size_bytes",
        "sha256",
        "status"
    ),
    "feed_folder_refresh": listings.refreshed_folder,
    "feed_catch_up": listings.caught_up_store,
    "feed_timeline_refresh": listings.timeline_changes,
    "weather_order": lambda t: _select_columns(
        t.sql(weather_sql.HISTORY), "request_id", "position", "valid_time_gmt"
    ),
    "weather_local_time": lambda t: _select_columns(
        t.sql(weather_sql.HISTORY),
        "request_id",
        "position",
        "Time",
        "utc_offset_minutes",
    ),
    "weather_normalize": weather.spelled_histories,
    "weather_location_label": lambda t: _select_columns(
        weather.answers(t), "request_id", "location"
    ),
    "weather_csv_export": weather.exports,
    "feed_version_join": counts.delivered_versions,
    "apc_feed_version": counts.feed_versions,
    "apc_schedule_merge": counts.schedule_merge,
    "apc_schedule_backfill": repairs.backfilled_merge,
    "apc_disruption_log": repairs.disruption_log,
    "apc_timetable_agreement": counts.timetable_agreement,
    "apc_service_delivered": counts.service_delivered,
    "apc_ridership_expansion": counts.ridership_expansion,
    "apc_version_ridership": counts.version_ridership,
    "apc_weather_merge": counts.weather_merge,
    "apc_ridership_by_weather": counts.ridership_by_weather,
    "apc_trip_facts": counts.trip_facts,
    "apc_delay_by_weather": counts.delay_by_weather,
    "apc_peak_load_points": counts.peak_load_points,
    "apc_passenger_distance": counts.passenger_distance,
    "apc_origin_destination": counts.origin_destination,
    "learn_weather_effect": counts.weather_effects,
    "stop_transfer_pairs": network.transfer_pairs,
    "stop_nearest_station": network.nearest_stations,
    "stop_network_components": network.components,
    "stop_fewest_rides": network.fewest_rides,
    "journey_earliest_arrival": network.earliest_arrivals,
    "stop_flow_rank": network.flow_rank,
    "stream_feed_timeline": _live_timeline,
    "stream_folder_timeline": _live_timeline,
    "stream_listing_new_links": listings.sightings,
    "stream_apc_daily_weather": counts.daily_counts_with_weather,
    "transit_refresh": _refresh_stages,
}


def expected_rows(job, tables):
    return (
        tables.sql(SQL_REFERENCES[job])
        if job in SQL_REFERENCES
        else list(BRUTE_FORCE_REFERENCES[job](tables))
    )
