"""DuckDB reference queries over the input tables, used to test the passenger-count jobs."""

_TRIP_KEY = "agency, transit_date, route_id, trip_id"

_COUNTS_CTES = f"""
WITH RECURSIVE once AS (SELECT DISTINCT * FROM apc_records),
tallied AS (
    SELECT {_TRIP_KEY}, count(*) AS records, count(*) FILTER (overload_id = 0) AS regular_records,
           bool_or(disrupted) FILTER (overload_id = 0) AS spoilt,
           max(stop_sequence::BIGINT) FILTER (overload_id = 0) - min(stop_sequence) FILTER (overload_id = 0)
               + 1 - count(DISTINCT stop_sequence) FILTER (overload_id = 0) AS missing_stops
    FROM once WHERE route_id IS NOT NULL AND trip_id IS NOT NULL GROUP BY ALL
),
audit AS (
    SELECT {_TRIP_KEY}, records, regular_records, missing_stops,
           CASE WHEN regular_records = 0 THEN 'no_regular' WHEN spoilt THEN 'disrupted'
                WHEN missing_stops IS NULL THEN 'no_sequence' WHEN missing_stops > 0 THEN 'hole'
                ELSE 'complete' END AS status
    FROM tallied
),
clean AS (
    SELECT once.* FROM once JOIN audit USING ({_TRIP_KEY}) WHERE overload_id = 0 AND status = 'complete'
)"""

CLEAN_RECORDS = f"{_COUNTS_CTES} SELECT * FROM clean"

TRIP_AUDIT = f"{_COUNTS_CTES} SELECT * FROM audit"

_FIRST_LOAD_AUDIT = TRIP_AUDIT.replace(
    "apc_records", "apc_records WHERE received_at < TIMESTAMP '2023-10-15'"
)

RELOADED_TRIPS = f"""
SELECT {_TRIP_KEY}, merged.records, merged.status,
       coalesce(loaded.records, 0) AS stored_records, loaded.status AS stored_status
FROM ({TRIP_AUDIT}) merged LEFT JOIN ({_FIRST_LOAD_AUDIT}) loaded USING ({_TRIP_KEY})"""

DELIVERED_ROWS = "SELECT * FROM apc_records"

DISTINCT_RECORDS = "SELECT DISTINCT * FROM apc_records"

REGULAR_BUS_ROWS = "SELECT * FROM apc_records WHERE overload_id = 0"

DELIVERED_SLICE = "SELECT * FROM apc_records WHERE (year, month, day) = (2023, 9, 12) AND route_id = '18'"

PUBLISHED_SLICE = f"SELECT DISTINCT * FROM ({DELIVERED_SLICE})"

UNDISRUPTED_TRIP_RECORDS = f"""
SELECT DISTINCT * FROM apc_records SEMI JOIN (
    SELECT {_TRIP_KEY} FROM apc_records GROUP BY ALL
    HAVING bool_or(disrupted) IS NOT TRUE
       AND count(DISTINCT stop_sequence) = max(stop_sequence::BIGINT) - min(stop_sequence) + 1
) USING ({_TRIP_KEY})"""

PUBLISHED_PARTITIONS = f"""
SELECT year, month, day, route_id, count(*) AS records, count(DISTINCT agency) AS agencies,
       sum(coalesce(boardings, 0))::BIGINT AS boardings, sum(coalesce(alightings, 0))::BIGINT AS alightings
FROM ({DISTINCT_RECORDS}) GROUP BY ALL"""

RELOADED_PARTITIONS = f"""
SELECT *, CASE WHEN stored_records = 0 THEN 'created' WHEN records > stored_records THEN 'extended'
               ELSE 'unchanged' END AS action
FROM (
    SELECT year, month, day, route_id,
           count(*) FILTER (received_at < TIMESTAMP '2023-10-15') AS stored_records, count(*) AS records
    FROM ({DISTINCT_RECORDS}) GROUP BY ALL
)"""

RECENT_MONTH = f"""
SELECT agency, transit_date, count(*) AS records, count(DISTINCT route_id) AS routes,
       sum(coalesce(boardings, 0))::BIGINT AS boardings
FROM ({DISTINCT_RECORDS})
WHERE transit_date > (SELECT max(transit_date) - INTERVAL 1 MONTH FROM apc_records) GROUP BY ALL"""

DELIVERY_REPORT = """
SELECT agency, transit_date, count(*) AS delivered, count(DISTINCT record_id) AS records,
       count(DISTINCT record_id) FILTER (received_at::DATE - transit_date > 2) AS late,
       count(DISTINCT record_id) FILTER (route_id IS NULL OR trip_id IS NULL OR stop_sequence IS NULL)
           AS no_trip_key,
       count(DISTINCT record_id) FILTER (overload_id IS NULL) AS no_overload,
       count(DISTINCT record_id) FILTER (boardings IS NULL OR alightings IS NULL) AS no_counts,
       count(DISTINCT record_id) FILTER (boardings < 0 OR alightings < 0) AS negative_counts,
       count(DISTINCT record_id) FILTER ((departure_time >= arrival_time) IS NOT TRUE) AS bad_times
FROM apc_records GROUP BY ALL"""

COUNTER_HEALTH = f"""{_COUNTS_CTES},
runs AS (
    SELECT {_TRIP_KEY}, vehicle_id, count(boardings) + count(alightings) AS given, 2 * count(*) AS asked,
           sum(boardings) AS ons, sum(alightings) AS offs
    FROM clean WHERE vehicle_id IS NOT NULL GROUP BY ALL
),
vehicles AS (
    SELECT agency, vehicle_id, count(*) AS runs, count(*) FILTER (given = 0) AS silent_runs,
           count(*) FILTER (given = asked) AS counted_runs,
           coalesce(sum(ons) FILTER (given = asked), 0)::BIGINT AS boardings,
           coalesce(sum(offs) FILTER (given = asked), 0)::BIGINT AS alightings
    FROM runs GROUP BY ALL
)
SELECT *, counted_runs >= 10 AND 10 * abs(boardings - alightings) > boardings AS suspect FROM vehicles"""

RIDERSHIP_ROLLUP = f"""{_COUNTS_CTES}
SELECT CASE grouping(agency, route_id, transit_date)
           WHEN 0 THEN 'day' WHEN 1 THEN 'route' WHEN 3 THEN 'agency' ELSE 'all' END AS level,
       agency, route_id, transit_date, count(DISTINCT ({_TRIP_KEY})) AS trips,
       sum(coalesce(boardings, 0))::BIGINT AS boardings, sum(coalesce(alightings, 0))::BIGINT AS alightings,
       count(DISTINCT transit_date) AS service_days
FROM clean GROUP BY ROLLUP (agency, route_id, transit_date) HAVING count(*) > 0"""

RIDERSHIP_TREND = f"""{_COUNTS_CTES},
days AS (
    SELECT agency, route_id, transit_date, sum(coalesce(boardings, 0))::BIGINT AS boardings
    FROM clean GROUP BY ALL
)
SELECT agency, route_id, d.transit_date, d.boardings,
       count(*) FILTER (e.transit_date > d.transit_date - 7) AS counted_days,
       avg(e.boardings) FILTER (e.transit_date > d.transit_date - 7) AS trailing_mean,
       max(e.boardings) FILTER (e.transit_date = d.transit_date - 7) AS week_before
FROM days d JOIN days e USING (agency, route_id) WHERE e.transit_date <= d.transit_date GROUP BY ALL"""

TOP_STOPS = f"""{_COUNTS_CTES},
stops AS (
    SELECT agency, stop_id, sum(coalesce(boardings, 0))::BIGINT AS boardings,
           count(DISTINCT route_id) AS routes
    FROM clean WHERE stop_id IS NOT NULL GROUP BY ALL
)
SELECT agency, row_number() OVER (PARTITION BY agency ORDER BY boardings DESC, stop_id)::INT AS rank,
       stop_id, boardings, routes, boardings / nullif(sum(boardings) OVER (PARTITION BY agency), 0) AS share
FROM stops QUALIFY rank <= 10"""

OVERLOAD_USAGE = f"""
SELECT agency, route_id, count(*) AS trips, count(*) FILTER (extras > 0) AS extra_trips,
       count(*) FILTER (extras > 0 AND troubles > 0) AS relief_trips,
       coalesce(sum(ons), 0)::BIGINT AS boardings, coalesce(sum(extra_ons), 0)::BIGINT AS extra_boardings
FROM (
    SELECT {_TRIP_KEY}, count(*) FILTER (overload_id > 0) AS extras,
           count(*) FILTER (overload_id = 0 AND disrupted) AS troubles,
           sum(boardings) AS ons, sum(boardings) FILTER (overload_id > 0) AS extra_ons
    FROM ({DISTINCT_RECORDS}) WHERE route_id IS NOT NULL AND trip_id IS NOT NULL GROUP BY ALL
) GROUP BY ALL"""

TRIP_LOADS = f"""{_COUNTS_CTES},
calls AS MATERIALIZED (
    SELECT *, coalesce(boardings::BIGINT, 0) - coalesce(alightings, 0) AS net,
           dense_rank() OVER (ORDER BY {_TRIP_KEY}) AS trip,
           row_number() OVER (PARTITION BY {_TRIP_KEY} ORDER BY stop_sequence, record_id) AS place
    FROM clean WHERE stop_sequence IS NOT NULL
),
ride AS (
    SELECT trip, place, net AS unraised FROM calls WHERE place = 1
    UNION ALL
    SELECT calls.trip, calls.place, greatest(unraised, 0) + net
    FROM ride JOIN calls ON calls.trip = ride.trip AND calls.place = ride.place + 1
)
SELECT record_id, {_TRIP_KEY}, stop_sequence, greatest(unraised, 0) AS on_board, unraised < 0 AS corrected,
       greatest(unraised, 0) > vehicle_capacity AS over_capacity
FROM calls JOIN ride USING (trip, place)"""

ON_TIME_PERFORMANCE = f"""{_COUNTS_CTES},
arrivals AS (
    SELECT agency, route_id, hour(scheduled_time)::INT AS hour,
           date_diff('second', scheduled_time, arrival_time) AS delay
    FROM clean WHERE stop_sequence IS NOT NULL AND scheduled_time IS NOT NULL AND arrival_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_TRIP_KEY}, stop_sequence ORDER BY arrival_time, record_id) = 1
)
SELECT agency, route_id, hour, count(*) AS arrivals, count(*) FILTER (delay < -60) AS early,
       count(*) FILTER (delay BETWEEN -60 AND 300) AS on_time, count(*) FILTER (delay > 300) AS late,
       avg(delay) AS mean_delay_seconds
FROM arrivals GROUP BY ALL"""

HEADWAYS = f"""
WITH calls AS (
    SELECT * FROM ({DISTINCT_RECORDS})
    WHERE overload_id = 0 AND route_id IS NOT NULL AND trip_id IS NOT NULL AND direction_id IS NOT NULL
      AND stop_id IS NOT NULL AND scheduled_time IS NOT NULL AND arrival_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {_TRIP_KEY}, direction_id, stop_id ORDER BY arrival_time, record_id
    ) = 1
),
pairs AS (
    SELECT *, date_diff('second', lag(arrival_time) OVER turn, arrival_time) AS headway,
           abs(date_diff('second', lag(scheduled_time) OVER turn, scheduled_time)) AS planned
    FROM calls WINDOW turn AS (
        PARTITION BY agency, transit_date, route_id, direction_id, stop_id ORDER BY arrival_time, record_id
    )
)
SELECT agency, route_id, direction_id, stop_id, count(*) AS headways, avg(headway) AS mean_seconds,
       max(headway) AS max_seconds, count(*) FILTER (headway < planned / 4) AS bunched
FROM pairs WHERE headway IS NOT NULL GROUP BY ALL"""

SEGMENT_TIMES = f"""{_COUNTS_CTES},
pairs AS (
    SELECT agency, route_id, stop_id AS from_stop, lead(stop_id) OVER along AS to_stop,
           lead(stop_sequence) OVER along - stop_sequence AS step,
           date_diff('second', departure_time, lead(arrival_time) OVER along) AS taken
    FROM clean WHERE stop_sequence IS NOT NULL
    WINDOW along AS (PARTITION BY {_TRIP_KEY} ORDER BY stop_sequence, record_id)
)
SELECT agency, route_id, from_stop, to_stop, count(*) AS runs,
       quantile_cont(taken, 0.5) AS median_seconds, quantile_cont(taken, 0.9) AS p90_seconds
FROM pairs WHERE step = 1 AND from_stop IS NOT NULL AND to_stop IS NOT NULL AND taken >= 0 GROUP BY ALL"""

DWELL_TIMES = f"""{_COUNTS_CTES}
SELECT agency, stop_id, count(*) AS calls, quantile_cont(dwell, 0.5) AS median_seconds,
       quantile_cont(dwell, 0.9) AS p90_seconds,
       covar_pop(dwell, riders) / nullif(var_pop(riders), 0) AS seconds_per_boarding
FROM (
    SELECT *, date_diff('second', arrival_time, departure_time) AS dwell,
           if(boardings BETWEEN 0 AND 254, boardings, NULL) AS riders
    FROM clean
) WHERE stop_id IS NOT NULL AND dwell >= 0 GROUP BY ALL"""

ROAD_DISTANCE = f"""{_COUNTS_CTES},
drawn AS (
    SELECT *, list_filter(points, lambda one: one.lat BETWEEN -90 AND 90 AND one.lon BETWEEN -180 AND 180) AS p
    FROM route_shapes
),
roads AS (
    SELECT agency, route_id, direction_id, valid_from, max(list_sum(list_transform(range(1, len(p)), lambda n:
               2 * 6371 * asin(sqrt(sin(radians(p[n + 1].lat - p[n].lat) / 2) ** 2 + cos(radians(p[n].lat))
                   * cos(radians(p[n + 1].lat)) * sin(radians(p[n + 1].lon - p[n].lon) / 2) ** 2))))) AS km
    FROM drawn GROUP BY ALL HAVING km > 0
)
SELECT agency, transit_date, route_id, count(*) AS trips, count(*) - count(km) AS unmeasured_trips,
       coalesce(sum(km), 0) AS vehicle_km
FROM (
    SELECT {_TRIP_KEY}, arg_max(km, valid_from) FILTER (valid_from <= transit_date) AS km
    FROM (SELECT {_TRIP_KEY}, min(direction_id) AS direction_id FROM clean GROUP BY ALL)
    LEFT JOIN roads USING (agency, route_id, direction_id) GROUP BY ALL
) GROUP BY ALL"""

HOURLY_BOARDINGS = f"""
SELECT agency, route_id, date_trunc('hour', arrival_time) AS hour_start, count(*) AS records,
       sum(coalesce(boardings, 0))::BIGINT AS boardings, sum(coalesce(alightings, 0))::BIGINT AS alightings
FROM ({DISTINCT_RECORDS})
WHERE overload_id = 0 AND route_id IS NOT NULL AND arrival_time IS NOT NULL GROUP BY ALL"""

COMPLETE_TRIP_TOTALS = f"""{_COUNTS_CTES}
SELECT {_TRIP_KEY}, count(*) AS records, min(stop_sequence) AS first_sequence,
       max(stop_sequence) AS last_sequence, sum(coalesce(boardings, 0))::BIGINT AS boardings,
       max(received_at) AS last_received_at
FROM clean GROUP BY ALL"""

MISSING_STOPS = f"""{_COUNTS_CTES},
waiting AS (SELECT once.* FROM once JOIN audit USING ({_TRIP_KEY}) WHERE overload_id = 0 AND status = 'hole'),
held AS (
    SELECT {_TRIP_KEY}, count(*) AS records, sum(coalesce(boardings, 0))::BIGINT AS boardings,
           max(received_at) AS last_received_at
    FROM waiting GROUP BY ALL
),
steps AS (
    SELECT {_TRIP_KEY}, stop_sequence::BIGINT + 1 AS first_missing,
           lead(stop_sequence::BIGINT) OVER (PARTITION BY {_TRIP_KEY} ORDER BY stop_sequence) - 1 AS last_missing
    FROM waiting
)
SELECT * FROM steps JOIN held USING ({_TRIP_KEY}) WHERE first_missing <= last_missing"""

VEHICLE_SESSIONS = f"""
WITH marked AS (
    SELECT *, (arrival_time <= lag(arrival_time) OVER turn + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM ({DISTINCT_RECORDS}) WHERE vehicle_id IS NOT NULL AND arrival_time IS NOT NULL
    WINDOW turn AS (PARTITION BY agency, vehicle_id ORDER BY arrival_time, record_id)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY agency, vehicle_id ORDER BY arrival_time) AS spell
    FROM marked
)
SELECT agency, vehicle_id, min(arrival_time) AS session_start, max(arrival_time) AS session_end,
       count(*) AS records, sum(coalesce(boardings, 0))::BIGINT AS boardings
FROM numbered GROUP BY agency, vehicle_id, spell"""
