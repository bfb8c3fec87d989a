"""Per-station statistics over the cleaned daily history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from geoloom.functions.expressions import columns, literal, named_struct
from geoloom.metrics import CORE_METRICS, LIMIT_METRICS, PROFILE_METRICS, STATISTICS


def compute_limits(
    daily: DataFrame, metrics: Sequence[str] = LIMIT_METRICS
) -> DataFrame:
    """Compute each station's ``day_count`` and the maximum, mean and minimum of each metric."""
    agg_exprs = (
        f"{stat}({name}) AS {stat}_{name}" for name in metrics for stat in STATISTICS
    )
    return daily.groupBy("station_id").agg(
        *columns("count(*) AS day_count", *agg_exprs)
    )


def compute_profiles(
    daily: DataFrame, metrics: Sequence[str] = PROFILE_METRICS
) -> DataFrame:
    """Unpivot the output of :func:`compute_limits` to one row per station and ``statistic``."""
    stat_structs = (
        named_struct(
            {"statistic": literal(stat)} | {name: f"{stat}_{name}" for name in metrics}
        )
        for stat in STATISTICS
    )
    return compute_limits(daily, metrics).selectExpr(
        "station_id", f"inline(array({', '.join(stat_structs)}))"
    )


def compute_means(daily: DataFrame, metrics: Sequence[str] = CORE_METRICS) -> DataFrame:
    """Compute each station's ``day_count`` and the mean of each metric."""
    agg_exprs = (f"avg({name}) AS avg_{name}" for name in metrics)
    return daily.groupBy("station_id").agg(
        *columns("count(*) AS day_count", *agg_exprs)
    )


def compute_climatology(
    daily: DataFrame, stations: DataFrame, target_date: date
) -> DataFrame:
    """Compute each station's mean weather for the given calendar day across all recorded years.

    Stations that have never reported on that day are included with a ``year_count`` of 0.
    """
    same_day = daily.filter(
        f"month(measure_date) = {target_date.month} AND day(measure_date) = {target_date.day}"
    )
    return (
        stations.select("station_id")
        .join(compute_means(same_day), "station_id", "left")
        .selectExpr(
            "station_id",
            "coalesce(day_count, 0) AS year_count",
            *(f"avg_{name} AS {name}" for name in CORE_METRICS),
        )
    )


def unpivot_metrics(
    df: DataFrame, id_cols: Sequence[str], metrics: Sequence[str], **value_exprs: str
) -> DataFrame:
    """Unpivot metric columns to one row per input row and ``metric``.

    Each keyword maps an output column to its SQL expression, with ``{}`` as the metric placeholder.
    """
    metric_structs = (
        named_struct(
            {"metric": literal(name)}
            | {k: v.replace("{}", name) for k, v in value_exprs.items()}
        )
        for name in metrics
    )
    return df.selectExpr(*id_cols, f"inline(array({', '.join(metric_structs)}))")


def build_chart_series(
    daily: DataFrame, metrics: Sequence[str] = CORE_METRICS
) -> DataFrame:
    """Build chart points, each with its position in the series and the series' non-null count.

    Points are numbered before unpivoting, so only one row per day is sorted.
    """
    date_window = "PARTITION BY station_id ORDER BY measure_date"
    unbounded_window = (
        f"{date_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    numbered = daily.selectExpr(
        "station_id",
        "measure_date",
        *metrics,
        f"bigint(row_number() OVER ({date_window})) AS point_no",
        *(
            f"count({name}) OVER ({unbounded_window}) AS count_{name}"
            for name in metrics
        ),
    )
    return unpivot_metrics(
        numbered,
        ["station_id"],
        metrics,
        measure_date="measure_date",
        metric_value="{}",
        point_no="point_no",
        value_count="count_{}",
    )
