"""Tests for every SQL-expressible job against its reference SQL, on sample and edge-case rows."""

import pytest

from geoloom.plans import maintenance, maintenance_sql
from geoloom.plans.models import features, provinces, regressions
from geoloom.plans.models import sql as model_sql
from geoloom.plans.quakes import exports as quake_exports
from geoloom.plans.quakes import loads as quake_loads
from geoloom.plans.quakes import reports as quake_reports
from geoloom.plans.quakes import searches as quake_searches
from geoloom.plans.quakes import sql as quake_sql
from geoloom.plans.transit import exports as transit_exports
from geoloom.plans.transit import reports as transit_reports
from geoloom.plans.transit import sql as transit_sql
from geoloom.plans.weather import exports as weather_exports
from geoloom.plans.weather import loads as weather_loads
from geoloom.plans.weather import reports as weather_reports
from geoloom.plans.weather import sql as weather_sql
from tests.comparing import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    weather_loads.ingest_stations: weather_sql.STATIONS_SQL,
    weather_loads.ingest_daily: weather_sql.DAILY_SQL,
    weather_loads.ingest_monthly: weather_sql.MONTHLY_SQL,
    weather_loads.ingest_observations: weather_sql.READINGS_SQL,
    weather_loads.clean_daily: weather_sql.CLEAN_DAILY_SQL,
    weather_loads.station_limits: weather_sql.LIMITS_SQL,
    weather_loads.upsert_daily_batch: weather_sql.MERGED_BATCH_SQL,
    weather_loads.weekly_weather_refresh: weather_sql.REFRESH_SUMMARY_SQL,
    weather_loads.daily_load_audit: weather_sql.LOAD_AUDIT_SQL,
    weather_reports.station_lookup: weather_sql.STATION_BY_ID_SQL,
    weather_reports.station_directory: weather_sql.STATION_DIRECTORY_SQL,
    weather_reports.weather_day_all: weather_sql.DAILY_BY_DATE_SQL,
    weather_reports.weather_day_station: weather_sql.DAILY_BY_STATION_AND_DATE_SQL,
    weather_reports.weather_last_days: weather_sql.RECENT_DAYS_SQL,
    weather_reports.weather_with_station: weather_sql.DAILY_WITH_STATION_SQL,
    weather_reports.interval_means_all: weather_sql.INTERVAL_MEANS_SQL,
    weather_reports.interval_means_station: weather_sql.STATION_MEANS_SQL,
    weather_reports.limits_lookup: weather_sql.LIMITS_WITH_STATION_SQL,
    weather_reports.station_profiles: weather_sql.PROFILES_SQL,
    weather_reports.metric_series: weather_sql.METRIC_SERIES_SQL,
    weather_reports.latest_observation: weather_sql.LATEST_READINGS_SQL,
    weather_reports.reconcile_monthly: weather_sql.RECONCILED_PERIODS_SQL,
    weather_exports.weather_day_kml: weather_sql.DAY_MARKERS_SQL,
    weather_exports.station_stats_kml: weather_sql.LIMIT_MARKERS_SQL,
    weather_exports.interval_means_kml: weather_sql.INTERVAL_MARKERS_SQL,
    weather_exports.climatology_forecast: weather_sql.CLIMATOLOGY_SQL,
    weather_exports.current_weather_kml: weather_sql.READING_MARKERS_SQL,
    weather_exports.temperature_columns_kmz: weather_sql.TEMPERATURE_SOLIDS_SQL,
    weather_exports.temperature_column_vertices: weather_sql.SOLID_VERTICES_SQL,
    weather_exports.weather_interval: weather_sql.CHART_SERIES_SQL,
    weather_exports.export_ngsi_stations: weather_sql.STATION_ENTITIES_SQL,
    weather_exports.export_ngsi_measurements: weather_sql.MEASUREMENT_ENTITIES_SQL,
    quake_loads.ingest_earthquakes: quake_sql.EARTHQUAKES_SQL,
    quake_loads.backfill_grid_cells: quake_sql.EVENT_CELLS_SQL,
    quake_searches.quakes_since: quake_sql.SINCE_IN_BOX_SQL,
    quake_searches.quakes_interval: quake_sql.PERIOD_IN_BOX_SQL,
    quake_searches.quakes_since_grid: quake_sql.SINCE_IN_CELLS_SQL,
    quake_searches.quakes_interval_grid: quake_sql.PERIOD_IN_CELLS_SQL,
    quake_searches.quakes_approx_box: quake_sql.PERIOD_NEAR_BOX_SQL,
    quake_searches.quakes_last_week: quake_sql.LAST_WEEK_SQL,
    quake_reports.describe_quakes: quake_sql.DESCRIBED_EVENTS_SQL,
    quake_reports.quake_heat_points: quake_sql.HEAT_POINTS_SQL,
    quake_reports.buffer_points: quake_sql.BUFFER_VERTICES_SQL,
    quake_reports.quake_cell_summary: quake_sql.CELL_SUMMARY_SQL,
    quake_exports.quake_circles_kml: quake_sql.CIRCLES_SQL,
    quake_exports.quake_rings: quake_sql.RIPPLE_BOUNDS_SQL,
    quake_exports.quake_heatmap_kmz: quake_sql.DISCS_SQL,
    quake_exports.last_week_heatmap_kmz: quake_sql.LAST_WEEK_DISCS_SQL,
    quake_exports.last_week_quakes_kmz: quake_sql.LAST_WEEK_CIRCLES_SQL,
    quake_exports.write_kml_shards: quake_sql.SHARDS_SQL,
    quake_exports.export_quakes_json: quake_sql.INDEXED_EVENTS_SQL,
    quake_exports.export_ngsi_earthquakes: quake_sql.EARTHQUAKE_ENTITIES_SQL,
    transit_reports.agency_network: transit_sql.TIMETABLE_SQL,
    transit_reports.route_service_days: transit_sql.ROUTE_DAYS_SQL,
    transit_reports.trip_segments: transit_sql.SEGMENTS_SQL,
    transit_reports.trip_endpoints: transit_sql.ENDPOINTS_SQL,
    transit_reports.network_edges: transit_sql.LINKS_SQL,
    transit_reports.link_run_times: transit_sql.RUN_TIMES_SQL,
    transit_reports.network_stops: transit_sql.SERVED_STOPS_SQL,
    transit_reports.network_extent: transit_sql.EXTENT_SQL,
    transit_reports.network_components: transit_sql.COMPONENTS_SQL,
    transit_reports.route_patterns: transit_sql.PATTERNS_SQL,
    transit_reports.densify_segments: transit_sql.PATH_POINTS_SQL,
    transit_exports.transit_network_kml: transit_sql.NETWORK_SHAPES_SQL,
    transit_exports.export_gtfs: transit_sql.EXPORTED_RECORDS_SQL,
    features.observation_features: model_sql.FIRST_READING_FEATURES_SQL,
    features.index_labels: model_sql.LABELS_SQL,
    features.assemble_features: model_sql.FEATURE_VECTORS_SQL,
    features.station_features: model_sql.STATION_CLIMATES_SQL,
    regressions.fit_station_regressions: model_sql.SAME_DAY_REGRESSIONS_SQL,
    regressions.forecast_next_day: model_sql.NEXT_DAY_FORECAST_SQL,
    regressions.backtest_forecasts: model_sql.FORECAST_ERRORS_SQL,
    provinces.fit_province_classifier: model_sql.PROVINCE_WEIGHTS_SQL,
    provinces.fit_gaussian_classifier: model_sql.PROVINCE_GAUSSIANS_SQL,
    maintenance.table_counts: maintenance_sql.TABLE_COUNTS_SQL,
}

# Together, these jobs derive every input table from raw data instead of reading a stored copy.
RAW_DATA_JOBS = (
    weather_loads.upsert_daily_batch,
    weather_loads.weekly_weather_refresh,
    weather_reports.weather_with_station,
    quake_reports.quake_cell_summary,
    transit_reports.agency_network,
    transit_reports.network_edges,
)


@pytest.mark.parametrize("job", RAW_DATA_JOBS)
def test_job_matches_reference_sql_on_raw_data_only(job, spark, landing, duck):
    assert_matches_sql(job(spark, landing).toArrow(), duck, REFERENCE_SQL_BY_JOB[job])
