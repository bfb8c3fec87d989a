"""Missing value imputation for the daily history."""

from pyspark.sql import DataFrame

from geoloom.functions.expressions import columns
from geoloom.metrics import CORE_METRICS, TEMPERATURES


def impute_missing_values(daily: DataFrame) -> DataFrame:
    """Replace each missing core value with the station's all-time mean of that metric.

    If a station has never reported a metric, pressure, precipitation and sunshine default to 0 and
    temperatures stay null. Missing mean wind speed and direction default to 0 (calm). Gust and
    hour columns are unchanged, and no dates are added.
    ``daily`` must contain the full history of its stations, with one row per station and date.
    """
    fill_exprs = {
        "wind_med_vel": "coalesce(wind_med_vel, 0D)",
        "wind_dir": "coalesce(wind_dir, '0.0')",
    }
    for metric in CORE_METRICS:
        mean_expr = f"avg({metric}) OVER (PARTITION BY station_id)"
        fill_exprs[metric] = (
            f"coalesce({metric}, {mean_expr}, {'NULL' if metric in TEMPERATURES else '0D'})"
        )
    return daily.selectExpr(
        *(f"{fill_exprs.get(name, name)} AS {name}" for name in daily.columns)
    )


def build_refresh_summary(
    daily: DataFrame, cleaned: DataFrame, limits: DataFrame, models: DataFrame
) -> DataFrame:
    """Summarize each station's date range, imputed value count, main statistics and model count."""
    value_count_expr = " + ".join(f"count({metric})" for metric in CORE_METRICS)
    history_stats = daily.groupBy("station_id").agg(
        *columns(
            "count(*) AS day_count",
            "min(measure_date) AS first_date",
            "max(measure_date) AS last_date",
            f"{value_count_expr} AS measured_values",
        )
    )
    cleaned_counts = cleaned.groupBy("station_id").agg(
        *columns(f"{value_count_expr} AS cleaned_values")
    )
    model_counts = models.groupBy("station_id").agg(
        *columns("int(count(*)) AS model_count")
    )
    summary_cols = ["max_max_temp", "avg_med_temp", "min_min_temp", "avg_precip"]
    return (
        history_stats.join(cleaned_counts, "station_id", "left")
        .join(limits.select("station_id", *summary_cols), "station_id", "left")
        .join(model_counts, "station_id", "left")
        .selectExpr(
            "station_id",
            "day_count",
            "first_date",
            "last_date",
            "cleaned_values - measured_values AS filled_values",
            *summary_cols,
            "coalesce(model_count, 0) AS model_count",
        )
    )
