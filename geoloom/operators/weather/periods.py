"""Roll up daily weather by month and year, and reconcile it with the provider's summaries."""

from pyspark.sql import DataFrame

from geoloom.functions.expressions import columns
from geoloom.operators.weather.records import STATION_DAY_KEY

# Output column -> (aggregate expression, provider summary column it should match).
_PERIOD_AGGREGATES = {
    "avg_max_temp": ("avg(max_temp)", "med_max_temperature"),
    "avg_med_temp": ("avg(med_temp)", "med_temperature"),
    "avg_min_temp": ("avg(min_temp)", "med_min_temperature"),
    "frost_days": ("sum(int(min_temp < 0))", "temp_under_0"),
    "hot_days": ("sum(int(max_temp > 30))", "temp_over_30"),
    "wet_days": ("sum(int(precip > 1))", "rain_over_1mm"),
}


def roll_up(daily: DataFrame) -> DataFrame:
    """Aggregate each station's days by month and year, using the monthly table's date convention.

    Aggregates ignore nulls and are null if all their inputs are null.
    """
    period_dates = (
        "array(trunc(measure_date, 'month') + 1, trunc(measure_date, 'year'))"
    )
    agg_exprs = (
        f"{agg_expr} AS {name}" for name, (agg_expr, _) in _PERIOD_AGGREGATES.items()
    )
    return (
        daily.selectExpr(
            "* EXCEPT (measure_date)", f"explode({period_dates}) AS measure_date"
        )
        .groupBy(*STATION_DAY_KEY)
        .agg(*columns("count(*) AS day_count", *agg_exprs))
    )


def reconcile(daily: DataFrame, summaries: DataFrame) -> DataFrame:
    """Full outer join rollups to provider summaries and add differences (computed - reported)."""
    reported_cols = (column for _, column in _PERIOD_AGGREGATES.values())
    reported = summaries.selectExpr(
        *STATION_DAY_KEY, "true AS has_summary", *reported_cols
    )
    return (
        roll_up(daily)
        .join(reported, STATION_DAY_KEY, "full")
        .selectExpr(
            *STATION_DAY_KEY,
            "day(measure_date) = 1 AS is_annual",
            "coalesce(day_count, 0) AS day_count",
            "has_summary IS NOT NULL AS has_summary",
            *_PERIOD_AGGREGATES,
            *(
                f"{name} - {column} AS {name}_diff"
                for name, (_, column) in _PERIOD_AGGREGATES.items()
            ),
        )
    )
