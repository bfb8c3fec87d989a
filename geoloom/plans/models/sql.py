"""DuckDB reference queries for the default output of model jobs that involve no randomness.

The queries read the landing tables by name. Tests compare job output against their results.
"""

from geoloom.plans.weather.sql import WITH_READINGS, WEATHER_CTES, expand_template

LABEL_CTES = f"""{WEATHER_CTES}, labels AS (
    SELECT label_kind, label_text, count(*) AS day_count,
        (row_number() OVER (PARTITION BY label_kind ORDER BY count(*) DESC, label_text) - 1)::INT
            AS label_index
    FROM (
        SELECT unnest(['station', 'province']) AS label_kind,
            unnest([station_id, province]) AS label_text
        FROM cleaned JOIN stations USING (station_id)
    ) WHERE label_text IS NOT NULL GROUP BY label_kind, label_text
), climates AS (
    SELECT station_id, province, label_index AS province_index, {expand_template("avg(#) AS avg_#")}
    FROM cleaned JOIN stations USING (station_id)
        JOIN labels ON label_kind = 'province' AND label_text = province
    GROUP BY ALL
), complete_climates AS (
    SELECT * FROM climates WHERE {expand_template("avg_# IS NOT NULL", separator=" AND ")}
)"""

LABELS_SQL = f"{LABEL_CTES} SELECT * FROM labels"
STATION_CLIMATES_SQL = f"{LABEL_CTES} SELECT * FROM climates"

FEATURE_VECTORS_SQL = f"""{LABEL_CTES}
SELECT station_id, measure_date, label_index::DOUBLE AS station_label, [{expand_template("#")}] AS features
FROM cleaned JOIN labels ON label_kind = 'station' AND label_text = station_id
WHERE {expand_template("# IS NOT NULL", separator=" AND ")}"""

FIRST_READING_FEATURES_SQL = f"""{WITH_READINGS}
SELECT station_id, observed_at, max_temp, (max_temp + min_temp) / 2 AS med_temp, min_temp,
    pressure AS max_pressure, pressure AS min_pressure, precip,
    coalesce(insolation, 0) AS insolation
FROM readings QUALIFY observed_at = min(observed_at) OVER (PARTITION BY station_id)"""

SAME_DAY_REGRESSIONS_SQL = f"""{WEATHER_CTES}, series AS (
    SELECT station_id, metric, count(*) AS n, avg(metric_value) AS m,
        CASE WHEN max(metric_value) - min(metric_value) < 1e-9 THEN 0
            ELSE stddev_pop(metric_value) END AS s
    FROM points WHERE metric_value IS NOT NULL GROUP BY ALL
)
SELECT station_id, metric, n, s / (s + 0.1) AS slope, m * (1 - slope) AS intercept,
    s * (1 - slope) AS rmse
FROM series"""

NEXT_DAY_FORECAST_SQL = f"""{WEATHER_CTES}, pairs AS (
    SELECT a.station_id, a.metric, a.metric_value AS x, b.metric_value AS y
    FROM points a JOIN points b ON a.station_id = b.station_id AND a.metric = b.metric
        AND b.measure_date = a.measure_date + 1
    WHERE x IS NOT NULL AND y IS NOT NULL
), fitted AS (
    SELECT station_id, metric, count(*) AS n,
        CASE WHEN least(max(x) - min(x), max(y) - min(y)) < 1e-9 THEN 0
            ELSE covar_pop(x, y) / (var_pop(x) * (1 + 0.1 / stddev_pop(y))) END AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM pairs GROUP BY station_id, metric
), last_points AS (
    SELECT * FROM points QUALIFY measure_date = max(measure_date) OVER (PARTITION BY station_id)
)
SELECT fitted.*, measure_date + 1 AS forecast_date, slope * metric_value + intercept AS forecast
FROM fitted JOIN last_points USING (station_id, metric)"""

PROVINCE_WEIGHTS_SQL = f"""{LABEL_CTES}, shifted AS (
    SELECT *, greatest(0, -min(level) OVER (PARTITION BY metric)) AS shift FROM (
        SELECT province, unnest([{expand_template("'#'")}]) AS metric, unnest([{expand_template("avg_#")}]) AS level
        FROM complete_climates
    )
), totals AS (
    SELECT province, metric, count(*) AS station_count, shift, sum(level + shift) AS total
    FROM shifted GROUP BY ALL
)
SELECT * EXCLUDE (total),
    ln((station_count + 1) / sum(station_count + 1) OVER (PARTITION BY metric)) AS log_prior,
    ln((total + 1) / (sum(total) OVER (PARTITION BY province) + 7)) AS log_weight
FROM totals"""

PROVINCE_GAUSSIANS_SQL = f"""{LABEL_CTES}, levels AS (
    SELECT province, unnest([{expand_template("'#'")}]) AS metric, unnest([{expand_template("avg_#")}]) AS level
    FROM complete_climates
), spreads AS (SELECT var_pop(level) AS spread FROM levels GROUP BY metric)
SELECT province, metric, count(*) AS station_count,
    ln(count(*) / sum(count(*)) OVER (PARTITION BY metric)) AS log_prior, avg(level) AS mean,
    var_pop(level) + 1e-9 * (SELECT max(spread) FROM spreads) AS variance
FROM levels GROUP BY province, metric"""

_FORECAST_METHODS = ("climatology", "regression", "persistence")

FORECAST_ERRORS_SQL = f"""{WEATHER_CTES}, measured AS (
    SELECT station_id, unnest([{expand_template("'#'")}]) AS metric, measure_date, unnest([{expand_template("#")}]) AS v
    FROM daily
), past AS (
    SELECT * REPLACE (coalesce(v, avg(v) OVER (PARTITION BY station_id, metric),
        CASE WHEN metric NOT LIKE '%temp' THEN 0 END) AS v)
    FROM measured WHERE measure_date < DATE '2024-01-01'
), fitted AS (
    SELECT station_id, metric,
        CASE WHEN least(max(a.v) - min(a.v), max(b.v) - min(b.v)) < 1e-9 THEN 0
            ELSE covar_pop(a.v, b.v) / (var_pop(a.v) * (1 + 0.1 / stddev_pop(b.v))) END AS slope,
        avg(b.v) - slope * avg(a.v) AS intercept
    FROM (SELECT * REPLACE (measure_date + 1 AS measure_date) FROM past) a
        JOIN past b USING (station_id, metric, measure_date)
    WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY station_id, metric
), usual AS (
    SELECT station_id, metric, strftime(measure_date, '%m%d') AS day, avg(v) AS climatology
    FROM past WHERE v IS NOT NULL GROUP BY ALL
), cases AS (
    SELECT station_id, metric, strftime(measure_date, '%m%d') AS day, a.v AS persistence, b.v AS y
    FROM (SELECT * REPLACE (measure_date + 1 AS measure_date) FROM measured) a
        JOIN measured b USING (station_id, metric, measure_date)
    WHERE measure_date >= DATE '2024-01-01' AND a.v IS NOT NULL AND b.v IS NOT NULL
)
SELECT station_id, metric, count(*) AS case_count,
    {expand_template("sqrt(avg((# - y) ** 2)) AS #_rmse, avg(# - y) AS #_bias", _FORECAST_METHODS)}
FROM (
    SELECT *, slope * persistence + intercept AS regression
    FROM cases JOIN usual USING (station_id, metric, day) JOIN fitted USING (station_id, metric)
) GROUP BY station_id, metric"""
