"""DuckDB reference queries for the weather jobs with their default parameters.

The queries read the landed tables by name, and tests compare job output against their results.
Free-form text columns, such as pop-up text, are excluded.
"""

from geoloom.metrics import CORE_METRICS, LIMIT_METRICS, PROFILE_METRICS
from geoloom.sources.feeds import MONTHLY_NUMERIC_FIELDS, MONTHLY_STRING_FIELDS


def expand_template(template: str, names=CORE_METRICS, separator: str = ", ") -> str:
    """Substitute each name for ``#`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("#", name) for name in names)


def _parse_number_sql(field: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({field}, ' *[+-]?[0-9]+([.,][0-9]+)? *') "
        f"THEN replace(trim({field}), ',', '.')::DOUBLE END"
    )


def _dms_to_degrees_sql(field: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({field}, '[0-9]{{6}}[NSEW]') "
        f"THEN ({field}[1:2]::INT + {field}[3:4]::INT / 60 + {field}[5:6]::INT / 3600) "
        f"* CASE WHEN {field}[7] IN ('S', 'W') THEN -1 ELSE 1 END END"
    )


def _finite_or_null_sql(field: str) -> str:
    return f"CASE WHEN isfinite({field}) THEN {field} END"


WEATHER_CTES = f"""
WITH stations AS (
    SELECT indicativo AS station_id, nombre AS name, provincia AS province, indsinop,
        {_dms_to_degrees_sql("latitud")} AS latitude, {_dms_to_degrees_sql("longitud")} AS longitude,
        CASE WHEN regexp_full_match(altitud, ' *[+-]?[0-9]{{1,9}} *')
            THEN trim(altitud)::INT END AS altitude
    FROM station_inventory WHERE indicativo <> ''
    QUALIFY row_number() OVER (PARTITION BY indicativo ORDER BY load_seq DESC) = 1
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(fecha, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND fecha >= '0001' THEN try_cast(fecha AS DATE) END AS measure_date
    FROM daily_records
), deliveries AS (
    SELECT indicativo AS station_id, measure_date,
        {_parse_number_sql("tmax")} AS max_temp, {_parse_number_sql("tmed")} AS med_temp,
        {_parse_number_sql("tmin")} AS min_temp, {_parse_number_sql("presmax")} AS max_pressure,
        {_parse_number_sql("presmin")} AS min_pressure, {_parse_number_sql("prec")} AS precip,
        {_parse_number_sql("velmedia")} AS wind_med_vel, {_parse_number_sql("racha")} AS wind_streak,
        {_parse_number_sql("sol")} AS insolation,
        horatmax AS max_temp_hour, horatmin AS min_temp_hour, horapresmax AS max_press_hour,
        horapresmin AS min_press_hour, dir AS wind_dir, horaracha AS wind_streak_hour,
        load_seq, landed_at
    FROM dated WHERE measure_date IS NOT NULL AND indicativo IN (SELECT station_id FROM stations)
), daily AS (
    SELECT * EXCLUDE (load_seq, landed_at) FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY station_id, measure_date ORDER BY load_seq DESC) = 1
), station_means AS (
    SELECT station_id, {expand_template("avg(#) AS #")} FROM daily GROUP BY station_id
), cleaned AS (
    SELECT d.* REPLACE (
        {expand_template("coalesce(d.#, m.#) AS #", CORE_METRICS[:3])},
        {expand_template("coalesce(d.#, m.#, 0) AS #", CORE_METRICS[3:])},
        coalesce(wind_med_vel, 0) AS wind_med_vel, coalesce(wind_dir, '0.0') AS wind_dir)
    FROM daily d JOIN station_means m ON d.station_id = m.station_id
), limits AS (
    SELECT station_id, count(*) AS day_count,
        {expand_template("max(#) AS max_#, avg(#) AS avg_#, min(#) AS min_#", LIMIT_METRICS)}
    FROM cleaned GROUP BY station_id
), points AS (
    SELECT station_id, unnest([{expand_template("'#'")}]) AS metric, measure_date,
        unnest([{expand_template("#")}]) AS metric_value
    FROM cleaned
)"""

WITH_READINGS = f"""
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(
            fint, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        AND fint >= '0001' THEN try_cast(fint AS TIMESTAMP) END AS observed_at
    FROM station_observations
), readings AS (
    SELECT idema AS station_id, observed_at, ubi AS name,
        {_finite_or_null_sql("lat")} AS latitude, {_finite_or_null_sql("lon")} AS longitude,
        {_finite_or_null_sql("ta")} AS temperature, {_finite_or_null_sql("tamax")} AS max_temp,
        {_finite_or_null_sql("tamin")} AS min_temp, {_finite_or_null_sql("hr")} AS humidity, {_finite_or_null_sql("prec")} AS precip,
        {_finite_or_null_sql("pres")} AS pressure, {_finite_or_null_sql("inso")} AS insolation
    FROM timed WHERE idema <> '' AND observed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idema, observed_at ORDER BY load_seq DESC) = 1
)"""

STATIONS_SQL = f"{WEATHER_CTES} SELECT * FROM stations"
STATION_BY_ID_SQL = f"{STATIONS_SQL} WHERE station_id = '104217X'"
DAILY_SQL = f"{WEATHER_CTES} SELECT * FROM daily"
CLEAN_DAILY_SQL = f"{WEATHER_CTES} SELECT * FROM cleaned"
LIMITS_SQL = f"{WEATHER_CTES} SELECT * EXCLUDE (day_count) FROM limits"
LIMITS_WITH_COUNT_SQL = f"{WEATHER_CTES} SELECT * FROM limits"
READINGS_SQL = f"{WITH_READINGS} SELECT * FROM readings"

MONTHLY_SQL = f"""{WEATHER_CTES}, periods AS (
    SELECT *, try_cast(fecha[1:4] AS INT) AS year_no, try_cast(fecha[6:] AS INT) AS period_no
    FROM monthly_records
    WHERE regexp_full_match(fecha, '[0-9]{{4}}-[0-9]{{1,2}}') AND fecha >= '0001'
        AND indicativo IN (SELECT station_id FROM stations)
)
SELECT indicativo AS station_id,
    CASE WHEN period_no BETWEEN 1 AND 12 THEN make_date(year_no, period_no, 2)
        ELSE make_date(year_no, 1, 1) END AS measure_date,
    period_no NOT BETWEEN 1 AND 12 AS is_annual,
    {", ".join(f"{_parse_number_sql(field)} AS {name}" for name, field in MONTHLY_NUMERIC_FIELDS.items())},
    {", ".join(f"{field} AS {name}" for name, field in MONTHLY_STRING_FIELDS.items())}
FROM periods
QUALIFY row_number() OVER (PARTITION BY station_id, measure_date ORDER BY load_seq DESC) = 1"""

RECONCILED_PERIODS_SQL = f"""{WEATHER_CTES}, summary AS ({MONTHLY_SQL}), rolled AS (
    SELECT station_id, coalesce(make_date(year_no, month_no, 2), make_date(year_no, 1, 1))
            AS measure_date, count(*) AS days, {expand_template("avg(#) AS avg_#", CORE_METRICS[:3])},
        sum((min_temp < 0)::INT)::BIGINT AS frost_days, sum((max_temp > 30)::INT)::BIGINT hot_days,
        sum((precip > 1)::INT)::BIGINT AS wet_days
    FROM (SELECT *, year(measure_date) AS year_no, month(measure_date) AS month_no FROM daily)
    GROUP BY station_id, year_no, ROLLUP (month_no)
)
SELECT station_id, measure_date, dayofyear(measure_date) = 1 AS is_annual,
    coalesce(days, 0) AS day_count, summary.is_annual IS NOT NULL AS has_summary,
    avg_max_temp, avg_med_temp, avg_min_temp, frost_days, hot_days, wet_days,
    avg_max_temp - med_max_temperature AS avg_max_temp_diff,
    avg_med_temp - med_temperature AS avg_med_temp_diff,
    avg_min_temp - med_min_temperature AS avg_min_temp_diff,
    frost_days - temp_under_0 AS frost_days_diff, hot_days - temp_over_30 AS hot_days_diff,
    wet_days - rain_over_1mm AS wet_days_diff
FROM rolled FULL JOIN summary USING (station_id, measure_date)"""

MERGED_BATCH_SQL = f"""{WEATHER_CTES}, sided AS (
    SELECT *, landed_at >= TIMESTAMP '2024-03-01' AS in_batch FROM deliveries
)
SELECT * EXCLUDE (load_seq, landed_at, in_batch),
    CASE WHEN NOT in_batch THEN 'kept'
        WHEN bool_and(in_batch) OVER (PARTITION BY station_id, measure_date) THEN 'inserted'
        ELSE 'replaced' END AS outcome
FROM sided
QUALIFY row_number() OVER (
    PARTITION BY station_id, measure_date ORDER BY in_batch DESC, load_seq DESC) = 1"""

REFRESH_SUMMARY_SQL = f"""{WEATHER_CTES}, history AS (
    SELECT station_id, min(measure_date) AS first_date, max(measure_date) AS last_date,
        {expand_template("count(*) FILTER (d.# IS NULL AND c.# IS NOT NULL)", separator=" + ")}
            AS filled_values,
        ({expand_template("sign(count(c.#))", separator=" + ")})::INT AS model_count
    FROM daily d JOIN cleaned c USING (station_id, measure_date) GROUP BY station_id
)
SELECT station_id, day_count, first_date, last_date, filled_values,
    max_max_temp, avg_med_temp, min_min_temp, avg_precip, model_count
FROM history JOIN limits USING (station_id)"""

LOAD_AUDIT_SQL = f"""{WEATHER_CTES}, fates AS (
    SELECT landed_at::DATE AS landed_date, CASE
        WHEN row_number() OVER (PARTITION BY load_seq) > 1 THEN 'repeated_rows'
        WHEN station_id IS NULL THEN 'unknown_station'
        WHEN measure_date IS NULL THEN 'bad_date'
        WHEN load_seq < max(load_seq) OVER (PARTITION BY indicativo, fecha) THEN 'superseded'
        ELSE 'rows_stored' END AS fate
    FROM dated LEFT JOIN stations ON indicativo = station_id
)
SELECT landed_date, count(*) AS rows_read,
    count(*) FILTER (fate = 'repeated_rows') AS repeated_rows,
    count(*) FILTER (fate = 'unknown_station') AS unknown_station,
    count(*) FILTER (fate = 'bad_date') AS bad_date,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'rows_stored') AS rows_stored
FROM fates GROUP BY landed_date"""

STATION_DIRECTORY_SQL = f"""{WEATHER_CTES}
SELECT station_id,
    row_number() OVER (ORDER BY name NULLS FIRST, province NULLS FIRST, station_id) AS list_no,
    name, province, latitude, longitude, altitude
FROM stations"""

DAILY_BY_DATE_SQL = f"""{WEATHER_CTES}
SELECT station_id, measure_date, name, province, latitude, longitude, {expand_template("#")}
FROM cleaned JOIN stations USING (station_id) WHERE measure_date = DATE '2024-02-15'"""

DAILY_BY_STATION_AND_DATE_SQL = f"{DAILY_BY_DATE_SQL} AND station_id = '104217X'"

RECENT_DAYS_SQL = f"""{WEATHER_CTES}
SELECT station_id, measure_date, {expand_template("#")}, wind_med_vel, wind_streak
FROM cleaned WHERE measure_date BETWEEN DATE '2024-02-29' AND DATE '2024-03-10'"""

DAILY_WITH_STATION_SQL = f"""{WEATHER_CTES}
SELECT station_id, measure_date, name, province, latitude, longitude, altitude, {expand_template("#")}
FROM cleaned JOIN stations USING (station_id)"""

INTERVAL_MEANS_SQL = f"""{WEATHER_CTES}
SELECT station_id, name, province, latitude, longitude, count(*) AS day_count,
    {expand_template("avg(#) AS avg_#")}
FROM cleaned JOIN stations USING (station_id)
WHERE measure_date BETWEEN DATE '2023-02-01' AND DATE '2024-01-31' GROUP BY ALL"""

INTERVAL_MARKERS_SQL = f"""SELECT * EXCLUDE (province, day_count) FROM ({INTERVAL_MEANS_SQL})
WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

STATION_MEANS_SQL = f"""{WEATHER_CTES}
SELECT station_id, count(*) AS day_count, {expand_template("avg(#) AS avg_#")} FROM cleaned
WHERE station_id = '104217X' AND measure_date BETWEEN DATE '2023-06-01' AND DATE '2023-08-31'
GROUP BY station_id"""

LIMITS_WITH_STATION_SQL = f"""{WEATHER_CTES}
SELECT limits.*, name, province, latitude, longitude FROM limits JOIN stations USING (station_id)"""

PROFILES_SQL = f"""{WEATHER_CTES}, profiles AS (
    SELECT station_id, 'max' AS statistic, {expand_template("max(#) AS #", PROFILE_METRICS)}
    FROM cleaned GROUP BY station_id
    UNION ALL
    SELECT station_id, 'min', {expand_template("min(#)", PROFILE_METRICS)} FROM cleaned GROUP BY station_id
    UNION ALL
    SELECT station_id, 'avg', {expand_template("avg(#)", PROFILE_METRICS)} FROM cleaned GROUP BY station_id
)
SELECT * FROM profiles JOIN stations USING (station_id)"""

METRIC_SERIES_SQL = f"""{WEATHER_CTES}
SELECT *, row_number() OVER (PARTITION BY station_id, metric ORDER BY measure_date) AS point_no,
    count(metric_value) OVER (PARTITION BY station_id, metric) AS value_count
FROM points"""

CHART_SERIES_SQL = f"""{WEATHER_CTES}
SELECT *, row_number() OVER (ORDER BY measure_date) - 1 AS row_index FROM cleaned
WHERE station_id = '104217X' AND measure_date BETWEEN DATE '2022-12-01' AND DATE '2024-02-29'"""

CLIMATOLOGY_SQL = f"""{WEATHER_CTES}
SELECT s.station_id, count(measure_date) AS year_count, {expand_template("avg(#) AS #")}
FROM stations s LEFT JOIN cleaned c
    ON s.station_id = c.station_id AND strftime(measure_date, '%m-%d') = '02-15'
GROUP BY s.station_id"""

LATEST_READINGS_SQL = f"""{READINGS_SQL}
QUALIFY observed_at = max(observed_at) OVER (PARTITION BY station_id)"""

READING_MARKERS_SQL = f"""
SELECT station_id, observed_at, name, longitude, latitude, temperature, max_temp, min_temp,
    humidity, coalesce(precip, 0) AS precip,
    strftime(observed_at, '%H:%M:%S %Y-%m-%d') AS display_time,
    row_number() OVER (ORDER BY station_id) % 3 = 0 AS in_tour
FROM ({LATEST_READINGS_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

DAY_MARKERS_SQL = f"""
SELECT station_id, name, longitude, latitude, '15-02-2024' AS display_date, {expand_template("#")}
FROM ({DAILY_BY_DATE_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

LIMIT_MARKERS_SQL = f"""{WEATHER_CTES}
SELECT station_id, name, longitude, latitude, {expand_template("max_#, avg_#, min_#", CORE_METRICS[:3])},
    avg_max_pressure, avg_min_pressure, avg_precip, max_precip
FROM limits JOIN stations USING (station_id)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

TEMPERATURE_SOLIDS_SQL = f"""
SELECT station_id, kind, coalesce(name, '') || '-' || kind AS solid_name, color, temperature,
    longitude + shift AS centre_lon, latitude + shift AS centre_lat,
    2000 * trunc(round(temperature, 6))::BIGINT AS height_m,
    2200 * trunc(round(temperature, 6))::BIGINT AS label_altitude_m
FROM (
    SELECT *, unnest(['max', 'med', 'min']) AS kind, unnest(['red', 'green', 'blue']) AS color,
        unnest([max_temp, med_temp, min_temp]) AS temperature, unnest([0.025, 0, -0.025]) AS shift
    FROM ({DAY_MARKERS_SQL}) WHERE max_temp + med_temp + min_temp IS NOT NULL
)"""

SOLID_VERTICES_SQL = f"""
WITH numbered AS (
    SELECT *, unnest(range(707)) AS n FROM ({TEMPERATURE_SOLIDS_SQL})
), aimed AS (
    SELECT *, 1000 / 6371009 AS arc, radians(centre_lat) AS phi,
        radians(3.6 * (CASE WHEN n BETWEEN 101 AND 504 THEN (n - 101) // 2 ELSE n END % 101))
            AS bearing,
        asin(sin(phi) * cos(arc) + cos(phi) * sin(arc) * cos(bearing)) AS vertex_phi
    FROM numbered
)
SELECT station_id, kind, CASE WHEN n < 606 THEN 'body' ELSE 'cap' END AS surface,
    (n % 606)::INT AS vertex_no,
    (centre_lon + 540
        + degrees(atan2(sin(bearing), cos(phi) * cot(arc) - sin(phi) * cos(bearing)))) % 360 - 180
        AS lon,
    degrees(vertex_phi) AS lat,
    CASE WHEN n < 101 THEN height_m + 10 WHEN n < 303 THEN height_m * (n % 2)
        WHEN n < 505 THEN height_m * (1 - n % 2) WHEN n < 606 THEN 0
        ELSE height_m + 20 END AS altitude_m
FROM aimed"""

STATION_ENTITIES_SQL = f"""{WEATHER_CTES}
SELECT station_id AS entity_id, 'Station' AS entity_type, name, indsinop, province,
    longitude + 0 * latitude AS longitude, latitude + 0 * longitude AS latitude
FROM stations"""

MEASUREMENT_ENTITIES_SQL = f"""{WEATHER_CTES}
SELECT station_id || '-' || measure_date AS entity_id, 'Measurement' AS entity_type,
    measure_date::VARCHAR AS date_text, {expand_template("coalesce(#, 0) AS #")}, wind_med_vel
FROM cleaned"""
