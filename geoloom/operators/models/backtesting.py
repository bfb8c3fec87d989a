"""Backtest forecasts on held-out days."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from geoloom.functions.expressions import all_not_null, columns
from geoloom.functions.times import date_literal
from geoloom.metrics import CORE_METRICS
from geoloom.operators.models import regression
from geoloom.operators.models.regression import SERIES_KEY
from geoloom.operators.weather.cleaning import impute_missing_values
from geoloom.operators.weather.summaries import unpivot_metrics

# Each method's SQL expression for forecasting a day's value y, where x is the previous day's value.
FORECAST_EXPRS = {
    "climatology": "usual",
    "regression": "slope * x + intercept",
    "persistence": "x",
}


def backtest(
    daily: DataFrame,
    cutoff_date: date,
    reg_param: float,
    metrics: Sequence[str] = CORE_METRICS,
) -> DataFrame:
    """Compute each method's ``_rmse`` and ``_bias`` per station and metric from ``cutoff_date`` on.

    Earlier days are imputed separately to prevent test data from leaking into means or models.
    All methods are evaluated on the same ``case_count`` days: those with observed values for both
    the day and the previous day, and a forecast from every method.
    """
    observations = daily.select("station_id", "measure_date", *metrics)
    history = impute_missing_values(
        observations.filter(f"measure_date < {date_literal(cutoff_date)}")
    )
    coefficients = regression.fit(history, reg_param, 1, metrics).select(
        *SERIES_KEY, "slope", "intercept"
    )
    means = history.groupBy(
        "station_id", *columns(_calendar_day_expr("measure_date"))
    ).agg(*columns(*(f"avg({name}) AS {name}" for name in metrics)))
    climatology = unpivot_metrics(
        means, ["station_id", "calendar_day"], metrics, usual="{}"
    )

    test_days = observations.filter(f"measure_date >= {date_literal(cutoff_date)} - 1")
    test_days = test_days.selectExpr("*", _calendar_day_expr("measure_date + 1"))
    test_pairs = regression.build_lagged_pairs(
        test_days, 1, metrics, keep=["calendar_day"]
    )
    error_exprs = (
        error_expr
        for name, forecast in FORECAST_EXPRS.items()
        for error_expr in (
            f"sqrt(avg(pow({forecast} - y, 2))) AS {name}_rmse",
            f"avg({forecast} - y) AS {name}_bias",
        )
    )
    return (
        test_pairs.join(climatology, [*SERIES_KEY, "calendar_day"])
        .join(coefficients, SERIES_KEY)
        .filter(all_not_null(FORECAST_EXPRS.values()))
        .groupBy(*SERIES_KEY)
        .agg(*columns("count(*) AS case_count", *error_exprs))
    )


def _calendar_day_expr(date_expr: str) -> str:
    return f"100 * month({date_expr}) + day({date_expr}) AS calendar_day"
