"""DuckDB SQL reference implementations of the weather jobs, run on the input tables to verify job output."""

_FIELDS = "tempf, dewPt, rh, wdir_cardinal, wspd, gust, pressure, precip, wx_phrase"

REQUEST_MANIFEST = """
SELECT request_id, month::DATE AS month_start,
       station || ':' || coalesce(number, 2) || ':' || country_code AS location_key,
       strftime(month, '%Y%m%d') AS start_text, strftime(last_day(month), '%Y%m%d') AS end_text,
       'e' AS units, coalesce(timezone, 'US/Central') AS timezone
FROM weather_requests,
     unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH)) AS months(month)
WHERE last_day(month) BETWEEN start_date AND end_date
  AND coalesce(timezone, 'US/Central') IN (SELECT name FROM pg_timezone_names())"""

MONTH_WINDOWS = f"""
SELECT request_id, month_start, last_day(month_start) AS month_end FROM ({REQUEST_MANIFEST})"""

_WEATHER_CTES = f"""
WITH arrays AS MATERIALIZED (
    SELECT * EXCLUDE (body), coalesce(json_valid(body), false) AS readable,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.observations[*]') END AS items
    FROM weather_payloads
),
elements AS (
    SELECT * EXCLUDE (items), unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS pos
    FROM arrays
),
observations AS MATERIALIZED (
    SELECT fetch_id, pos, location_key, month_start, fetched_at,
           try_cast(item ->> 'valid_time_gmt' AS BIGINT) AS valid_time_gmt, item ->> 'obs_name' AS obs_name,
           try_cast(item ->> 'temp' AS DOUBLE) AS tempf, try_cast(item ->> 'dewPt' AS DOUBLE) AS dewPt,
           try_cast(item ->> 'rh' AS DOUBLE) AS rh, item ->> 'wdir_cardinal' AS wdir_cardinal,
           try_cast(item ->> 'wspd' AS DOUBLE) AS wspd,
           coalesce(try_cast(item ->> 'gust' AS DOUBLE), 0) AS gust,
           try_cast(item ->> 'pressure' AS DOUBLE) AS pressure,
           coalesce(try_cast(item ->> 'precip_total' AS DOUBLE), 0) AS precip,
           item ->> 'wx_phrase' AS wx_phrase
    FROM elements WHERE json_type(item, '$.valid_time_gmt') IN ('BIGINT', 'UBIGINT')
),
first_fetched AS (
    SELECT DISTINCT ON (location_key, valid_time_gmt) * FROM observations ORDER BY fetched_at, fetch_id, pos
),
readings AS (
    SELECT DISTINCT ON (location_key, valid_time_gmt) * FROM observations
    ORDER BY fetched_at DESC, fetch_id DESC, pos
),
temperatures AS (SELECT location_key, valid_time_gmt, tempf FROM readings WHERE tempf IS NOT NULL),
months AS (
    SELECT manifest.*, fetch_id, readable FROM ({REQUEST_MANIFEST}) manifest LEFT JOIN (
        SELECT DISTINCT ON (location_key, month_start) * EXCLUDE (items) FROM arrays
        ORDER BY fetched_at DESC, fetch_id DESC
    ) USING (location_key, month_start)
)"""

OBSERVATIONS = f"{_WEATHER_CTES} SELECT * EXCLUDE (fetched_at) FROM observations"

OBSERVED_STATION_IDS = f"""{_WEATHER_CTES}
SELECT fetch_id, pos, observations.location_key, observations.month_start, valid_time_gmt, item ->> 'obs_id' AS obs_id
FROM observations JOIN elements USING (fetch_id, pos)"""

FIELD_PROFILE = f"""{_WEATHER_CTES},
fields AS (
    SELECT location_key, month_start, unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS kind
    FROM elements SEMI JOIN observations USING (fetch_id, pos)
),
profile AS (
    SELECT location_key, field,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
           count(*) AS occurrences, min(month_start) AS first_month, max(month_start) AS last_month
    FROM fields GROUP BY ALL
)
SELECT *, CASE WHEN field IN ('valid_time_gmt', 'obs_name', 'wdir_cardinal', 'wx_phrase') THEN 'read'
               WHEN field NOT IN ('temp', 'dewPt', 'rh', 'wspd', 'gust', 'pressure', 'precip_total') THEN 'ignored'
               WHEN json_type IN ('number', 'null') THEN 'read' ELSE 'lost' END AS status
FROM profile"""

LAST_FETCHED_READINGS = f"{_WEATHER_CTES} SELECT location_key, valid_time_gmt, fetch_id, {_FIELDS} FROM readings"

FIRST_FETCHED_READINGS = f"""{_WEATHER_CTES}
SELECT location_key, valid_time_gmt, fetch_id,
       if(fetched_at < TIMESTAMP '2023-11-01', 'initial', 'reload') AS loaded_by, {_FIELDS}
FROM first_fetched"""

READINGS_WITH_FETCH_COUNTS = f"""{_WEATHER_CTES}
SELECT location_key, valid_time_gmt, fetch_id, fetches, {_FIELDS}
FROM readings JOIN (
    SELECT location_key, valid_time_gmt, count(DISTINCT fetch_id) AS fetches FROM observations GROUP BY ALL
) USING (location_key, valid_time_gmt)"""

HISTORY = f"""{_WEATHER_CTES}
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY month_start, valid_time_gmt, pos)::INT AS position,
       location_key, valid_time_gmt, timezone(timezone, to_timestamp(valid_time_gmt)) AS "Time",
       ((epoch("Time") - valid_time_gmt) / 60)::INT AS utc_offset_minutes, {_FIELDS}
FROM months JOIN observations USING (fetch_id, location_key, month_start)"""

REQUESTED_MONTH_SIZES = f"""{_WEATHER_CTES}
SELECT request_id, months.month_start, fetch_id, count(pos) AS observations
FROM months LEFT JOIN observations USING (fetch_id) GROUP BY ALL"""

MISSING_MONTHS = f"""{_WEATHER_CTES},
empty AS (
    SELECT location_key, month_start,
           CASE WHEN fetch_id IS NULL THEN 'not_fetched' WHEN readable THEN 'no_observations'
                ELSE 'unreadable' END AS reason,
           count(*) AS requests
    FROM months ANTI JOIN observations USING (fetch_id) GROUP BY ALL
)
SELECT empty.*, count(fetch_id) AS fetches,
       coalesce(bool_or(fetch_id IN (SELECT fetch_id FROM observations)), false) AS earlier_usable
FROM empty LEFT JOIN weather_payloads USING (location_key, month_start) GROUP BY ALL"""

REVISIONS = f"""{_WEATHER_CTES}
SELECT * FROM (
    SELECT location_key, valid_time_gmt,
           unnest(['tempf', 'dewPt', 'rh', 'wspd', 'gust', 'pressure', 'precip']) AS measure,
           unnest([a.tempf, a.dewPt, a.rh, a.wspd, a.gust, a.pressure, a.precip]) AS old_value,
           unnest([b.tempf, b.dewPt, b.rh, b.wspd, b.gust, b.pressure, b.precip]) AS new_value,
           a.fetch_id AS old_fetch_id, b.fetch_id AS new_fetch_id
    FROM first_fetched a JOIN readings b USING (location_key, valid_time_gmt)
) WHERE old_value IS DISTINCT FROM new_value"""

DAILY_WEATHER = f"""{_WEATHER_CTES},
dated AS (
    SELECT *, timezone(timezone, to_timestamp(valid_time_gmt))::DATE AS local_date
    FROM readings JOIN weather_stations USING (location_key)
),
voted AS (
    SELECT *, count(wx_phrase) OVER (PARTITION BY location_key, local_date, wx_phrase) AS votes FROM dated
)
SELECT location_key, local_date, count(*) AS readings, min(tempf) AS min_tempf, max(tempf) AS max_tempf,
       avg(tempf) AS mean_tempf, sum(precip) AS precip, max(gust) AS max_gust,
       first(wx_phrase ORDER BY votes DESC, wx_phrase) AS main_phrase
FROM voted GROUP BY ALL"""

HOURLY_GRID = f"""{_WEATHER_CTES},
hours AS (
    SELECT location_key, unnest(
        generate_series(ceil(min(valid_time_gmt) / 3600)::BIGINT * 3600, max(valid_time_gmt), 3600)
    ) AS hour_epoch
    FROM temperatures GROUP BY location_key
),
bracketed AS (
    SELECT hours.*, a.valid_time_gmt AS t0, a.tempf AS y0, b.valid_time_gmt AS t1, b.tempf AS y1
    FROM hours
    ASOF JOIN temperatures a ON a.location_key = hours.location_key AND hour_epoch >= a.valid_time_gmt
    ASOF JOIN temperatures b ON b.location_key = hours.location_key AND hour_epoch <= b.valid_time_gmt
)
SELECT location_key, hour_epoch,
       CASE WHEN t0 = t1 THEN y0
            WHEN t1 - t0 <= 21600 THEN y0 + (y1 - y0) * (hour_epoch - t0) / (t1 - t0) END AS tempf,
       CASE WHEN t0 = t1 THEN 'observed' WHEN t1 - t0 <= 21600 THEN 'interpolated' ELSE 'missing' END AS origin
FROM bracketed"""

OUTAGES = f"""{_WEATHER_CTES},
gaps AS (
    SELECT location_key, valid_time_gmt AS last_seen,
           lead(valid_time_gmt) OVER (PARTITION BY location_key ORDER BY valid_time_gmt) AS next_seen,
           next_seen - last_seen AS gap_seconds
    FROM readings QUALIFY next_seen IS NOT NULL
),
rhythms AS (
    SELECT location_key, list(gap_seconds ORDER BY gap_seconds)[(count(*) + 1) // 2] AS usual_seconds
    FROM gaps GROUP BY ALL
)
SELECT * FROM gaps JOIN rhythms USING (location_key) WHERE gap_seconds > 3 * usual_seconds"""

WET_SPELLS = f"""{_WEATHER_CTES},
marked AS (
    SELECT *, lag(precip) OVER turn > 0 AND valid_time_gmt - lag(valid_time_gmt) OVER turn <= 21600 AS goes_on
    FROM readings WINDOW turn AS (PARTITION BY location_key ORDER BY valid_time_gmt)
),
numbered AS (
    SELECT *, sum((goes_on IS NOT TRUE)::INT) OVER (PARTITION BY location_key ORDER BY valid_time_gmt) AS spell
    FROM marked WHERE precip > 0
)
SELECT location_key, min(valid_time_gmt) AS start_epoch, max(valid_time_gmt) AS end_epoch,
       count(*) AS readings, sum(precip) AS precip, max(gust) AS max_gust, min(tempf) AS min_tempf
FROM numbered GROUP BY location_key, spell"""

TEMPERATURE_OUTLIERS = f"""{_WEATHER_CTES}
SELECT location_key, a.valid_time_gmt, a.tempf, median(b.tempf) AS median_tempf, count(*) AS window_readings
FROM temperatures a JOIN temperatures b USING (location_key)
WHERE b.valid_time_gmt BETWEEN a.valid_time_gmt - 86400 AND a.valid_time_gmt + 86400
GROUP BY ALL HAVING count(*) >= 5 AND round(abs(a.tempf - median(b.tempf)), 2) > 30"""
