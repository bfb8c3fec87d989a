"""Jobs that export weather data as maps, JSON records and NGSI entities.

Each job overwrites the export of the same name and returns the exported rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from geoloom.metrics import CORE_METRICS
from geoloom.operators import ngsi
from geoloom.operators.weather import lookups, markers, solids, summaries
from geoloom.operators.weather.markers import MARKER_LAYER
from geoloom.plans import defaults
from geoloom.plans.defaults import Period
from geoloom.plans.weather import recipes
from geoloom.plans.workspace import Workspace
from geoloom.storage.scratch import materialize


def weather_day_kml(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    day: date = defaults.MAP_DAY,
    station_id: str | None = None,
) -> DataFrame:
    """Export one day's weather as KML, with one placemark per station."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    daily_weather = recipes.get_cleaned_day(work, day, station_id)
    placemarks = materialize(
        markers.day_markers(daily_weather, work.rows(recipes.stations), day)
    )
    work.export_map("weather_day_kml", placemarks, MARKER_LAYER)
    return placemarks


def station_stats_kml(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    station_id: str | None = None,
) -> DataFrame:
    """Export the stored all-time statistics as KML, for one station or all stations."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    station_stats = lookups.filter_by_station(work.stored(recipes.limits), station_id)
    placemarks = materialize(
        markers.statistic_markers(station_stats, work.rows(recipes.stations))
    )
    work.export_map("station_stats_kml", placemarks, MARKER_LAYER)
    return placemarks


def interval_means_kml(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = defaults.TWELVE_MONTHS,
    station_id: str | None = None,
) -> DataFrame:
    """Export mean weather metrics over a period as KML, for one station or all stations."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    daily_weather = lookups.filter_by_station(
        work.rows(recipes.cleaned, *period.years), station_id
    )
    means = summaries.compute_means(
        lookups.filter_by_date_range(daily_weather, *period)
    )
    display_columns = [f"avg_{metric}" for metric in CORE_METRICS]
    placemarks = materialize(
        markers.statistic_markers(means, work.rows(recipes.stations), display_columns)
    )
    work.export_map("interval_means_kml", placemarks, MARKER_LAYER)
    return placemarks


def climatology_forecast(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    day: date = defaults.FORECAST_DAY,
    station_id: str | None = None,
) -> DataFrame:
    """Export a forecast map using each station's mean for that calendar day across all years.

    Every station is returned, but only those with a forecast and coordinates appear on the map.
    """
    work = Workspace(spark, landing_dir, warehouse_dir)
    stations = lookups.filter_by_station(work.rows(recipes.stations), station_id)
    forecast = materialize(
        summaries.compute_climatology(work.rows(recipes.cleaned), stations, day)
    )
    placemarks = markers.day_markers(
        forecast.filter("year_count > 0"), stations, day, "Forecast for"
    )
    work.export_map("climatology_forecast", materialize(placemarks), MARKER_LAYER)
    return forecast


def current_weather_kml(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    tour_step: int = defaults.TOUR_STEP,
    zipped: bool = False,
) -> DataFrame:
    """Export each station's latest observation as KML.

    One in every ``tour_step`` stations is flagged for a guided tour. If the observation stream
    maintains its table, only that table is read.
    """
    work = Workspace(spark, landing_dir, warehouse_dir)
    placemarks = markers.reading_markers(work.rows(recipes.latest_readings), tour_step)
    work.export_map("current_weather_kml", placemarks, MARKER_LAYER, zipped=zipped)
    return placemarks


def temperature_columns_kmz(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    day: date = defaults.MAP_DAY,
    station_id: str | None = None,
) -> DataFrame:
    """Export one day's maximum, mean and minimum temperature to KMZ as coloured 3D columns."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    solids_df = materialize(_build_temperature_solids(work, day, station_id))
    work.export_map(
        "temperature_columns_kmz", solids_df, solids.SOLID_LAYER, zipped=True
    )
    return solids_df


def temperature_column_vertices(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    day: date = defaults.MAP_DAY,
    station_id: str | None = None,
) -> DataFrame:
    """List the vertices of one day's 3D temperature columns, for viewers without KML support."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    return solids.explode_solid_vertices(
        _build_temperature_solids(work, day, station_id)
    )


def weather_interval(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    station_id: str = defaults.STATION,
    period: Period = defaults.CHART_PERIOD,
) -> DataFrame:
    """Export one station's cleaned time series over a period as JSON records for charts."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    daily_weather = lookups.filter_by_station(
        work.rows(recipes.cleaned, *period.years), station_id
    )
    records = materialize(
        lookups.build_chart_records(
            lookups.filter_by_date_range(daily_weather, *period)
        )
    )
    work.export_lines("weather_interval", records, "json_record")
    return records.drop("json_record")


def export_ngsi_stations(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export all stations as NGSI v2 entities, one per line."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    entities = ngsi.build_station_entities(work.settled(recipes.stations))
    work.export_lines("export_ngsi_stations", entities, "entity")
    return entities


def export_ngsi_measurements(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export every cleaned station-day as an NGSI v2 entity, one per line."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    entities = ngsi.build_measurement_entities(work.settled(recipes.cleaned))
    work.export_lines("export_ngsi_measurements", entities, "entity")
    return entities


def _build_temperature_solids(
    work: Workspace, day: date, station_id: str | None
) -> DataFrame:
    daily_weather = recipes.get_cleaned_day(work, day, station_id)
    return solids.build_temperature_solids(daily_weather, work.rows(recipes.stations))
