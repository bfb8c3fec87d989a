"""DuckDB reference queries for the transit jobs with their default parameters.

The queries read the landing tables by name. Tests compare job output against their results.
"""

from geoloom.sources.feeds import GTFS_COLUMNS, WEEKDAYS


def _parse_int_sql(field: str) -> str:
    pattern = " *[+-]?[0-9]{1,9} *"
    return (
        f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN trim({field})::INT END"
    )


def _parse_double_sql(field: str) -> str:
    pattern = " *[+-]?[0-9]+([.][0-9]+)? *"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN trim({field})::DOUBLE END"


def _parse_date_sql(field: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({field}, '[0-9]{{8}}') AND {field} >= '0001' "
        f"THEN try_strptime({field}, '%Y%m%d')::DATE END"
    )


def _latest_lines_sql(file_name: str, key: str) -> str:
    return (
        f"SELECT * EXCLUDE (load_seq) FROM valid_{file_name} "
        f"QUALIFY load_seq = max(load_seq) OVER (PARTITION BY feed_id, {key})"
    )


def _haversine_km_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"2 * 6371.009 * asin(least(1, sqrt(sin(radians({lat2} - {lat1}) / 2) ** 2 + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ** 2)))"
    )


def _format_time_sql(seconds: str) -> str:
    return f"printf('%02d:%02d:%02d', {seconds} // 3600, {seconds} // 60 % 60, {seconds} % 60)"


_TIME_PATTERN = "'[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]'"

TRANSIT_CTES = f"""
WITH valid_agency AS (
    SELECT * EXCLUDE (landed_at) FROM gtfs_agency
    WHERE agency_id <> '' AND agency_url <> '' AND agency_name <> '' AND agency_timezone <> ''
), agency AS ({_latest_lines_sql("agency", "agency_id")}
), valid_calendar AS (
    SELECT load_seq, feed_id, service_id, {", ".join(f"{d} = '1' AS {d}" for d in WEEKDAYS)},
        {_parse_date_sql("start_date")} AS start_date, {_parse_date_sql("end_date")} AS end_date
    FROM gtfs_calendar
    WHERE service_id <> '' AND {" AND ".join(f"{d} IN ('0', '1')" for d in WEEKDAYS)}
        AND {_parse_date_sql("start_date")} IS NOT NULL AND {_parse_date_sql("end_date")} IS NOT NULL
), calendar AS ({_latest_lines_sql("calendar", "service_id")}
), valid_calendar_dates AS (
    SELECT load_seq, feed_id, service_id, {_parse_date_sql("exception_date")} AS exception_date,
        {_parse_int_sql("exception_type")} AS exception_type
    FROM gtfs_calendar_dates
    WHERE service_id <> '' AND exception_type IN ('1', '2')
        AND {_parse_date_sql("exception_date")} IS NOT NULL
), calendar_dates AS ({_latest_lines_sql("calendar_dates", "service_id, exception_date")}
), services AS (
    SELECT feed_id, service_id FROM calendar UNION SELECT feed_id, service_id FROM calendar_dates
), valid_stops AS (
    SELECT load_seq, feed_id, stop_id, stop_name, {_parse_double_sql("stop_lat")} AS stop_lat,
        {_parse_double_sql("stop_lon")} AS stop_lon, {_parse_int_sql("location_type")} AS location_type
    FROM gtfs_stops
    WHERE stop_id <> '' AND stop_name <> ''
        AND {_parse_double_sql("stop_lat")} IS NOT NULL AND {_parse_double_sql("stop_lon")} IS NOT NULL
), stops AS ({_latest_lines_sql("stops", "stop_id")}
), valid_routes AS (
    SELECT load_seq, feed_id, route_id, agency_id, {_parse_int_sql("route_type")} AS route_type,
        nullif(route_short_name, '') AS route_short_name,
        nullif(route_long_name, '') AS route_long_name
    FROM gtfs_routes SEMI JOIN agency USING (feed_id, agency_id) WHERE route_id <> ''
), routes AS ({_latest_lines_sql("routes", "route_id")}
), valid_trips AS (
    SELECT load_seq, feed_id, trip_id, route_id, service_id,
        CASE WHEN monday IS NULL THEN 'calendar_dates' ELSE 'calendar' END AS service_source,
        nullif(trip_headsign, '') AS trip_headsign
    FROM gtfs_trips SEMI JOIN routes USING (feed_id, route_id)
        SEMI JOIN services USING (feed_id, service_id)
        LEFT JOIN calendar USING (feed_id, service_id)
    WHERE trip_id <> ''
), trips AS ({_latest_lines_sql("trips", "trip_id")}
), valid_stop_times AS (
    SELECT load_seq, feed_id, trip_id, {_parse_int_sql("stop_sequence")} AS stop_sequence, stop_id,
        epoch(try_cast(arrival_time AS INTERVAL))::INT AS arrival_s,
        epoch(try_cast(departure_time AS INTERVAL))::INT AS departure_s,
        nullif(stop_headsign, '') AS stop_headsign,
        coalesce({_parse_int_sql("pickup_type")}, 0) AS pickup_type,
        coalesce({_parse_int_sql("drop_off_type")}, 0) AS drop_off_type,
        coalesce({_parse_int_sql("timepoint")}, 1) AS timepoint
    FROM gtfs_stop_times SEMI JOIN trips USING (feed_id, trip_id)
        SEMI JOIN stops USING (feed_id, stop_id)
    WHERE regexp_full_match(arrival_time, {_TIME_PATTERN}) AND regexp_full_match(departure_time, {_TIME_PATTERN})
), stop_times AS (
    SELECT feed_id, trip_id, row_number() OVER (
            PARTITION BY feed_id, trip_id ORDER BY stop_sequence NULLS LAST, load_seq
        )::INT AS stop_order, * EXCLUDE (load_seq, feed_id, trip_id)
    FROM (
        SELECT * FROM valid_stop_times QUALIFY stop_sequence IS NULL
            OR load_seq = max(load_seq) OVER (PARTITION BY feed_id, trip_id, stop_sequence)
    )
), timetable AS (
    SELECT feed_id, trip_id, stop_order, agency_id, agency_name, route_id, route_long_name,
        stop_id, stop_name, stop_lat, stop_lon, arrival_s, departure_s
    FROM stop_times JOIN trips USING (feed_id, trip_id) JOIN routes USING (feed_id, route_id)
        JOIN agency USING (feed_id, agency_id) JOIN stops USING (feed_id, stop_id)
), segments AS (
    SELECT a.feed_id, a.agency_id, a.trip_id, a.stop_order AS segment_no,
        a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, b.arrival_s - a.departure_s AS run_s,
        'From ' || a.stop_name || ' to ' || b.stop_name AS name,
        a.stop_lon AS from_lon, a.stop_lat AS from_lat, b.stop_lon AS to_lon, b.stop_lat AS to_lat,
        {_haversine_km_sql("a.stop_lat", "a.stop_lon", "b.stop_lat", "b.stop_lon")} AS distance_km
    FROM timetable a JOIN timetable b
        ON a.feed_id = b.feed_id AND a.trip_id = b.trip_id AND b.stop_order = a.stop_order + 1
), links AS (
    SELECT * EXCLUDE (trip_id, segment_no, run_s), count(*) AS segment_count
    FROM segments GROUP BY ALL
), served_stops AS (
    SELECT feed_id, agency_id, stop_id, stop_name, stop_lat, stop_lon,
        first(distance_km ORDER BY trip_id, segment_no) AS first_segment_km
    FROM (SELECT *, unnest([from_stop_id, to_stop_id]) AS stop_id FROM segments)
        JOIN stops USING (feed_id, stop_id)
    GROUP BY ALL
)"""

AGENCIES_SQL = f"{TRANSIT_CTES} SELECT * FROM agency"
CALENDAR_SQL = f"{TRANSIT_CTES} SELECT * FROM calendar"
CALENDAR_DATES_SQL = f"{TRANSIT_CTES} SELECT * FROM calendar_dates"
STOPS_SQL = f"{TRANSIT_CTES} SELECT * FROM stops"
ROUTES_SQL = f"{TRANSIT_CTES} SELECT * FROM routes"
TRIPS_SQL = f"{TRANSIT_CTES} SELECT * FROM trips"
STOP_TIMES_SQL = f"{TRANSIT_CTES} SELECT * FROM stop_times"
TIMETABLE_SQL = f"{TRANSIT_CTES} SELECT * FROM timetable"
SERVED_STOPS_SQL = f"{TRANSIT_CTES} SELECT * FROM served_stops"

_LINE_STAGES_SQL = " UNION ALL ".join(
    f"SELECT feed_id, '{file_name}' AS file_name, '{stage}' AS stage FROM {prefix}{file_name}"
    for file_name in GTFS_COLUMNS
    for stage, prefix in (("read", "gtfs_"), ("valid", "valid_"), ("stored", ""))
)

IMPORT_SUMMARY_SQL = f"""{TRANSIT_CTES}, stages AS ({_LINE_STAGES_SQL}), files AS (
    SELECT feed_id, unnest({list(GTFS_COLUMNS)}) AS file_name
    FROM (SELECT DISTINCT feed_id FROM stages)
)
SELECT feed_id, file_name, count(*) FILTER (stage = 'read') AS lines_read,
    count(*) FILTER (stage = 'read') - count(*) FILTER (stage = 'valid') AS lines_skipped,
    count(*) FILTER (stage = 'valid') - count(*) FILTER (stage = 'stored') AS lines_replaced,
    count(*) FILTER (stage = 'stored') AS rows_stored
FROM files LEFT JOIN stages USING (feed_id, file_name) GROUP BY feed_id, file_name"""

ORPHANS_SQL = TRANSIT_CTES + " UNION ALL ".join(
    f"""
    SELECT '{file_name}' AS file_name, load_seq, '{column}' AS column_name, feed_id,
        nullif({column}, '') AS missing_id
    FROM gtfs_{file_name} ANTI JOIN {parent_table} USING (feed_id, {column})"""
    for file_name, column, parent_table in (
        ("routes", "agency_id", "agency"),
        ("trips", "route_id", "routes"),
        ("trips", "service_id", "services"),
        ("stop_times", "trip_id", "trips"),
        ("stop_times", "stop_id", "stops"),
    )
)

SEGMENTS_SQL = f"""{TRANSIT_CTES}
SELECT feed_id, trip_id, segment_no, from_stop_id, to_stop_id, distance_km,
    CASE WHEN distance_km <= 200 THEN 5000 ELSE 50000 END AS altitude_m,
    CASE WHEN distance_km < 200 THEN 50000 WHEN distance_km <= 500 THEN 100000
        ELSE 1500000 END AS view_scale
FROM segments"""

ENDPOINTS_SQL = f"""{TRANSIT_CTES}
SELECT feed_id, trip_id, first(stop_id ORDER BY stop_order) AS first_stop_id,
    last(stop_id ORDER BY stop_order) AS last_stop_id, count(*)::INT AS stop_count,
    'From ' || first(stop_name ORDER BY stop_order) || ' to ' || last(stop_name ORDER BY stop_order)
        AS trip_label,
    count(*) > 2 AS is_long
FROM timetable GROUP BY feed_id, trip_id"""

LINKS_SQL = f"""{TRANSIT_CTES}
SELECT feed_id, agency_id, from_stop_id, to_stop_id, segment_count, distance_km FROM links"""

RUN_TIMES_SQL = f"""{TRANSIT_CTES}
SELECT feed_id, agency_id, from_stop_id, to_stop_id, count(*) AS segment_count,
    count(*) FILTER (run_s < 0) AS backward_count, distance_km,
    min(run_s) FILTER (run_s >= 0) AS min_run_s, avg(run_s) FILTER (run_s >= 0) AS avg_run_s,
    max(run_s) FILTER (run_s >= 0) AS max_run_s, 3600 * distance_km / nullif(avg_run_s, 0) speed_kmh
FROM segments GROUP BY feed_id, agency_id, from_stop_id, to_stop_id, distance_km"""

EXTENT_SQL = f"""{TRANSIT_CTES}
SELECT feed_id, agency_id, min(from_lat) AS min_lat, max(from_lat) AS max_lat,
    min(from_lon) AS min_lon, max(from_lon) AS max_lon,
    (min_lat + max_lat) / 2 AS mid_lat, (min_lon + max_lon) / 2 AS mid_lon
FROM segments GROUP BY feed_id, agency_id"""

PATTERNS_SQL = f"""{TRANSIT_CTES}
SELECT feed_id, route_id, min(trip_id) AS first_trip_id, count(*) AS trip_count,
    len(ids)::INT AS stop_count, array_to_string(ids, '>') AS stop_ids
FROM (
    SELECT feed_id, route_id, trip_id, list(stop_id ORDER BY stop_order) AS ids
    FROM timetable GROUP BY ALL
) GROUP BY feed_id, route_id, ids"""

PATH_POINTS_SQL = f"""{TRANSIT_CTES}, points AS (
    SELECT *, (to_lat - from_lat) / 100 AS lat_step, (to_lon - from_lon) / 100 AS lon_step,
        from_lat + point_no * lat_step AS lat, from_lon + point_no * lon_step AS lon
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM links)
)
SELECT feed_id, agency_id, from_stop_id, to_stop_id, point_no, lat, lon,
    {_haversine_km_sql("lat", "lon", "(lat + lat_step)", "(lon + lon_step)")} AS step_km
FROM points"""

COMPONENTS_SQL = f"""{TRANSIT_CTES}, neighbours AS (
    SELECT feed_id, from_stop_id AS here, to_stop_id AS there FROM links
    UNION SELECT feed_id, to_stop_id, from_stop_id FROM links
)
SELECT *, count(*) OVER (PARTITION BY feed_id, component_id) AS component_size FROM (
    WITH RECURSIVE reached AS (
        SELECT feed_id, stop_id, stop_id AS here FROM stops
        UNION SELECT feed_id, stop_id, there FROM reached JOIN neighbours USING (feed_id, here)
    )
    SELECT feed_id, stop_id, min(here) AS component_id FROM reached GROUP BY ALL
)"""

NETWORK_SHAPES_SQL = f"""{TRANSIT_CTES}
SELECT feed_id, agency_id, 'line' AS kind, from_stop_id, to_stop_id, name,
    from_lon, from_lat, to_lon, to_lat,
    CASE WHEN distance_km <= 200 THEN 5000 ELSE 50000 END AS altitude_m
FROM links
UNION ALL
SELECT feed_id, agency_id, 'stop', stop_id, stop_id, stop_name || ' HUB',
    stop_lon, stop_lat, stop_lon, stop_lat,
    CASE WHEN first_segment_km <= 200 THEN 5000 ELSE 50000 END
FROM served_stops"""

_EXPORTED_FIELDS = {
    "agency": GTFS_COLUMNS["agency"],
    "calendar": (
        "service_id",
        *(f"{day}::INT" for day in WEEKDAYS),
        "strftime(start_date, '%Y%m%d')",
        "strftime(end_date, '%Y%m%d')",
    ),
    "calendar_dates": (
        "service_id",
        "strftime(exception_date, '%Y%m%d')",
        "exception_type",
    ),
    "stops": (
        "stop_id",
        "stop_name",
        "stop_lat::DECIMAL(30, 6)",
        "stop_lon::DECIMAL(30, 6)",
        "location_type",
    ),
    "routes": GTFS_COLUMNS["routes"],
    "trips": GTFS_COLUMNS["trips"],
    "stop_times": (
        *(
            "trip_id",
            "stop_id",
            _format_time_sql("arrival_s"),
            _format_time_sql("departure_s"),
            "stop_order",
        ),
        *("stop_headsign", "pickup_type", "drop_off_type", "timepoint"),
    ),
}

EXPORTED_RECORDS_SQL = TRANSIT_CTES + " UNION ALL ".join(f"""
    SELECT feed_id, '{file_name}' AS file_name,
        concat_ws('|', {", ".join(f"coalesce(({field})::VARCHAR, '')" for field in fields)})
            AS record_text
    FROM {file_name}""" for file_name, fields in _EXPORTED_FIELDS.items())

ROUTE_DAYS_SQL = f"""{TRANSIT_CTES}, calendar_days AS (
    SELECT *, start_date + unnest(range(end_date - start_date + 1))::INT AS service_date
    FROM calendar
), running AS (
    SELECT feed_id, service_id, service_date FROM calendar_days
    WHERE [{", ".join(WEEKDAYS)}][isodow(service_date)]
    UNION SELECT feed_id, service_id, exception_date FROM calendar_dates WHERE exception_type = 1
    EXCEPT SELECT feed_id, service_id, exception_date FROM calendar_dates WHERE exception_type = 2
), spans AS (
    SELECT feed_id, trip_id, min(departure_s) AS first_s, max(arrival_s) AS last_s
    FROM stop_times GROUP BY ALL
)
SELECT feed_id, route_id, service_date, agency_id, count(*) AS trip_count,
    min(first_s) AS first_departure_s, max(last_s) AS last_arrival_s
FROM trips JOIN routes USING (feed_id, route_id) LEFT JOIN spans USING (feed_id, trip_id)
    JOIN running USING (feed_id, service_id)
GROUP BY ALL"""
