"""Jobs that train, apply and evaluate the per-station regression models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from geoloom.metrics import CORE_METRICS
from geoloom.operators.models import backtesting, regression
from geoloom.operators.weather import lookups, markers
from geoloom.plans import defaults
from geoloom.plans.models import recipes
from geoloom.plans.weather import recipes as weather
from geoloom.plans.workspace import Workspace
from geoloom.storage import tables
from geoloom.storage.scratch import materialize


def train_station_regressions(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Tune a ridge model for each station and metric, overwriting all stored models.

    These models use the same day's value as both feature and target. For a next-day forecast, see
    :func:`forecast_next_day`.
    """
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    workspace.stored(weather.cleaned)
    return workspace.rebuild(recipes.linear_models)


def predict_weather(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    metrics: Sequence[str] = CORE_METRICS,
    station_id: str | None = None,
) -> DataFrame:
    """Score each station's earliest observation with its stored models and export a prediction map."""
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    readings = lookups.filter_by_station(
        recipes.get_first_readings(workspace), station_id
    )
    models = workspace.stored(recipes.linear_models)
    predictions = materialize(regression.predict(readings, models, metrics))
    markers_df = materialize(
        markers.prediction_markers(predictions, workspace.rows(weather.stations))
    )
    workspace.export_map("predict_weather", markers_df, markers.MARKER_LAYER)
    return predictions


def regression_report(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    metrics: Sequence[str] = CORE_METRICS,
) -> DataFrame:
    """Store the mean actual and predicted values on each station's holdout set.

    Only the columns for ``metrics`` are updated; other columns in the stored report are preserved.
    """
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    daily_df = workspace.stored(weather.cleaned)
    report = regression.build_holdout_report(
        daily_df, workspace.rows(recipes.linear_models), metrics
    )
    workspace.warehouse.update_columns(tables.REGRESSION_REPORT, report)
    return workspace.warehouse.read(tables.REGRESSION_REPORT)


def fit_station_regressions(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    reg_param: float = 0.1,
    horizon_days: int = 0,
) -> DataFrame:
    """Fit a ridge model per station and metric on all cleaned data, with a fixed ``reg_param``."""
    daily_df = Workspace(spark, landing_dir, warehouse_dir).rows(weather.cleaned)
    return regression.fit(daily_df, reg_param, horizon_days)


def forecast_next_day(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    reg_param: float = 0.1,
    horizon_days: int = 1,
) -> DataFrame:
    """Fit autoregressive models and forecast ``horizon_days`` past each station's latest record."""
    daily_df = Workspace(spark, landing_dir, warehouse_dir).rows(weather.cleaned)
    return regression.forecast(daily_df, reg_param, horizon_days)


def backtest_forecasts(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    cut_off: date = defaults.BACKTEST_CUT_OFF,
    reg_param: float = 0.1,
) -> DataFrame:
    """Fit both forecast models on data before ``cut_off`` and measure their errors on the rest.

    Climatology and next-day regression are compared with a persistence baseline (previous day's value).
    """
    daily_df = Workspace(spark, landing_dir, warehouse_dir).rows(weather.daily)
    return backtesting.backtest(daily_df, cut_off, reg_param)
