"""DuckDB reference queries for the earthquake jobs with their default parameters.

The queries read the landing table by name. Tests compare job output against their results.
Free-text columns, such as pop-up text, are excluded.
"""


def _json_number_sql(path: str) -> str:
    return (
        f"CASE WHEN json_type(document, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN json_extract_string(document, '{path}')::DOUBLE END"
    )


def _ring_vertices_sql(shapes_sql: str, num_vertices: int) -> str:
    return f"""
    SELECT *, degrees(vertex_phi) AS lat,
        ((longitude + 180 + degrees(atan2(sin(bearing) * sin(arc) * cos(phi),
            cos(arc) - sin(phi) * sin(vertex_phi)))) % 360 + 360) % 360 - 180 AS lon
    FROM (
        SELECT *, radians(latitude) AS phi, radius_m / 6371009 AS arc,
            2 * pi() * (vertex_no % {num_vertices}) / {num_vertices} AS bearing,
            asin(least(1, greatest(-1,
                sin(phi) * cos(arc) + cos(phi) * sin(arc) * cos(bearing)))) AS vertex_phi
        FROM (SELECT *, unnest(range({num_vertices + 1}))::INT AS vertex_no FROM ({shapes_sql}))
    )"""


def _circles_sql(from_clause: str, *extra_columns: str) -> str:
    return f"""{QUAKE_CTES}
    SELECT event_id, latitude, longitude,
        CASE WHEN radius_m > 0 THEN 'circle' ELSE 'point' END AS shape, radius_m,
        magnitude_class AS color, min(lat) AS min_lat, max(lat) AS max_lat, {", ".join(extra_columns)}
    FROM ({_ring_vertices_sql(f"SELECT *, 2000 * abs(magnitude) AS radius_m FROM {from_clause}", 100)})
    GROUP BY ALL"""


def _discs_sql(condition: str) -> str:
    return f"""{QUAKE_CTES}
    SELECT event_id, place AS name, strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ') AS description,
        latitude, longitude, radius_m,
        CASE magnitude_class WHEN 'green' THEN '1e00FF14' WHEN 'orange' THEN '1e1478FF'
            ELSE '1e1400FF' END AS color,
        min(lat) AS min_lat, max(lat) AS max_lat
    FROM ({_ring_vertices_sql(f"{_DISC_RADII_SQL} AND {condition}", 36)}) GROUP BY ALL"""


QUAKE_CTES = f"""
WITH features AS (
    SELECT json_extract_string(document, '$.id') AS event_id,
        json_extract_string(document, '$.properties.place') AS place,
        {_json_number_sql("$.properties.mag")} AS magnitude,
        {_json_number_sql("$.geometry.coordinates[2]")} AS depth,
        {_json_number_sql("$.geometry.coordinates[1]")} AS latitude,
        {_json_number_sql("$.geometry.coordinates[0]")} AS longitude,
        CASE WHEN json_type(document, '$.properties.time') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(document, '$.properties.time') AS BIGINT)
            END AS time_ms,
        document AS geojson, load_seq
    FROM (SELECT *, CASE WHEN json_valid(feature) THEN feature END AS document FROM quake_features)
), quakes AS (
    SELECT event_id, epoch_ms(time_ms) AS event_time, place, magnitude, depth, latitude, longitude,
        CASE WHEN longitude NOT BETWEEN -180 AND 180 THEN 0 WHEN longitude = 180 THEN 6
            WHEN longitude >= 0 THEN floor(longitude / 30) + 1
            ELSE floor(longitude / 30) + 13 END::INT AS quadrant_x,
        greatest(1, least(8, 4 - floor(latitude / 20)))::INT AS quadrant_y,
        quadrant_x || ',' || quadrant_y AS quadrant, time_ms, geojson
    FROM features
    WHERE event_id <> '' AND place IS DISTINCT FROM '' AND time_ms IS NOT NULL
        AND longitude IS NOT NULL AND latitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_seq DESC) = 1
), shown AS (
    SELECT * REPLACE (coalesce(magnitude, 0) AS magnitude, coalesce(depth, 0) AS depth),
        CASE WHEN abs(coalesce(magnitude, 0)) <= 2 THEN 'green'
            WHEN abs(magnitude) <= 5 THEN 'orange' ELSE 'red' END AS magnitude_class
    FROM quakes
)"""

_IN_2023 = "year(event_time) = 2023"
_SINCE_JULY = "event_time >= TIMESTAMP '2023-07-01'"
_LAST_WEEK = "event_time >= TIMESTAMP '2024-03-03'"
_NORTH_AMERICA = "latitude BETWEEN 20 AND 60 AND longitude BETWEEN -130 AND -60"
_TIME_RANK = "row_number() OVER (ORDER BY event_time, event_id)"
_DISC_RADII_SQL = (
    "SELECT *, 20000 * abs(magnitude) AS radius_m FROM shown WHERE magnitude <> 0"
)
_BASE_SEARCH_SQL = f"""{QUAKE_CTES}
SELECT event_id, event_time, place, magnitude, depth, latitude, longitude, quadrant_x, quadrant_y
FROM shown WHERE"""

EARTHQUAKES_SQL = f"{QUAKE_CTES} SELECT * FROM quakes"
EVENT_CELLS_SQL = f"{QUAKE_CTES} SELECT * EXCLUDE (time_ms, geojson) FROM quakes"

SINCE_IN_BOX_SQL = f"""SELECT *, {_TIME_RANK} - 1 AS row_index
FROM ({_BASE_SEARCH_SQL} {_SINCE_JULY} AND {_NORTH_AMERICA})"""

PERIOD_IN_BOX_SQL = f"""{_BASE_SEARCH_SQL} {_SINCE_JULY} AND event_time < TIMESTAMP '2024-03-07'
AND latitude BETWEEN -40 AND 60 AND abs(longitude) >= 170"""

SINCE_IN_CELLS_SQL = f"""{_BASE_SEARCH_SQL} {_SINCE_JULY}
AND longitude BETWEEN 90 AND 180 AND latitude >= -20 AND latitude < 40"""

PERIOD_IN_CELLS_SQL = f"""{_BASE_SEARCH_SQL} {_IN_2023}
AND longitude >= -180 AND longitude < -60 AND latitude >= 20"""

PERIOD_NEAR_BOX_SQL = f"""{_BASE_SEARCH_SQL} {_IN_2023}
AND quadrant_x IN (11, 12, 1, 2) AND quadrant_y IN (2, 3)"""

LAST_WEEK_SQL = f"{_BASE_SEARCH_SQL} {_LAST_WEEK}"

DESCRIBED_EVENTS_SQL = f"""{QUAKE_CTES}
SELECT event_id, json_extract_string(geojson, '$.properties.url') AS detail_url,
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS display_time,
    strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ') AS kml_time, magnitude_class
FROM shown"""

HEAT_POINTS_SQL = f"""{QUAKE_CTES}
SELECT event_id, latitude, longitude, magnitude, coalesce(nullif(magnitude, 0), 1) AS weight,
    place, event_time
FROM shown WHERE {_IN_2023}"""

BUFFER_VERTICES_SQL = f"""{QUAKE_CTES}
SELECT event_id, vertex_no, radius_m, lat, lon FROM ({_ring_vertices_sql(_DISC_RADII_SQL, 36)})"""

CELL_SUMMARY_SQL = f"""{QUAKE_CTES}
SELECT date_trunc('month', event_time)::DATE AS event_month, quadrant_x, quadrant_y,
    count(*) AS event_count,
    count(*) FILTER (magnitude_class = 'green') AS green_count,
    count(*) FILTER (magnitude_class = 'orange') AS orange_count,
    count(*) FILTER (magnitude_class = 'red') AS red_count,
    max(magnitude) AS max_magnitude,
    first(event_id ORDER BY magnitude DESC, event_id) AS strongest_event_id
FROM shown GROUP BY ALL"""

CIRCLES_SQL = _circles_sql(f"shown WHERE {_IN_2023} AND {_NORTH_AMERICA}")

LAST_WEEK_CIRCLES_SQL = _circles_sql(
    f"(SELECT *, {_TIME_RANK} AS quake_no FROM shown WHERE {_LAST_WEEK}) WHERE quake_no <= 666",
    "quake_no",
    "event_time",
)

DISCS_SQL = _discs_sql(_IN_2023)
LAST_WEEK_DISCS_SQL = _discs_sql(_LAST_WEEK)

_RIPPLES_SQL = f"""SELECT *, 200 * ring_no * abs(magnitude) AS radius_m FROM (
    SELECT *, unnest(range(1, 11))::INT AS ring_no FROM shown
    WHERE magnitude <> 0 AND {_IN_2023} AND {_NORTH_AMERICA})"""

RIPPLE_BOUNDS_SQL = f"""{QUAKE_CTES}
SELECT event_id, ring_no, radius_m, magnitude_class AS color,
    min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM ({_ring_vertices_sql(_RIPPLES_SQL, 100)}) GROUP BY ALL"""

SHARDS_SQL = f"""{QUAKE_CTES}
SELECT year(event_time)::INT AS event_year, quadrant_x, quadrant_y, count(*) AS placemark_count,
    first(event_id ORDER BY event_time, event_id) AS first_event_id,
    last(event_id ORDER BY event_time, event_id) AS last_event_id
FROM quakes GROUP BY ALL"""

INDEXED_EVENTS_SQL = f"""{QUAKE_CTES}
SELECT event_id, {_TIME_RANK} - 1 AS row_index, time_ms FROM quakes"""

EARTHQUAKE_ENTITIES_SQL = f"""{QUAKE_CTES}
SELECT event_id AS entity_id, 'Earthquake' AS entity_type,
    strftime(event_time, '%Y/%m/%d') AS fecha, coalesce(place, '0') AS place,
    depth, latitude, longitude, magnitude, time_ms
FROM shown"""
