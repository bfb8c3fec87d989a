"""DuckDB reference query used by tests to verify the table row count health check."""

from geoloom.plans.models.sql import LABEL_CTES
from geoloom.plans.quakes.sql import EARTHQUAKES_SQL
from geoloom.plans.weather import sql as weather

_TABLE_QUERIES = {
    "station": weather.STATIONS_SQL,
    "daily_measurement": weather.DAILY_SQL,
    "clean_daily_measurement": weather.CLEAN_DAILY_SQL,
    "monthly_measurement": weather.MONTHLY_SQL,
    "station_limits": weather.LIMITS_SQL,
    "earthquake": EARTHQUAKES_SQL,
    "regression_report": f"{weather.WEATHER_CTES} SELECT DISTINCT station_id FROM daily",
    "province_prediction": f"{LABEL_CTES} SELECT * FROM complete_climates",
}

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in _TABLE_QUERIES.items()
)
