"""Daily weather metrics and the subsets used by different jobs.

``med`` stands for the daily mean, and ``wind_streak`` is the strongest gust.
"""

TEMPERATURES = ("max_temp", "med_temp", "min_temp")
WIND_SPEEDS = ("wind_med_vel", "wind_streak")

# Used for imputation, averages, charts and models.
CORE_METRICS = (*TEMPERATURES, "max_pressure", "min_pressure", "precip", "insolation")
# Aggregated to an all-time maximum, mean and minimum.
LIMIT_METRICS = (*TEMPERATURES, "max_pressure", "min_pressure", "precip", *WIND_SPEEDS)
# Shown in station profiles.
PROFILE_METRICS = (*TEMPERATURES, "max_pressure", "precip", *WIND_SPEEDS)

STATISTICS = ("max", "avg", "min")
LIMIT_COLUMNS = tuple(
    f"{stat}_{metric}" for metric in LIMIT_METRICS for stat in STATISTICS
)

# Display label and unit for each metric.
METRIC_LABELS = {
    "temperature": ("Temperature", "°C"),
    "max_temp": ("Maximum temperature", "°C"),
    "med_temp": ("Mean temperature", "°C"),
    "min_temp": ("Minimum temperature", "°C"),
    "max_pressure": ("Maximum pressure", "hPa"),
    "min_pressure": ("Minimum pressure", "hPa"),
    "precip": ("Precipitation", "mm"),
    "insolation": ("Insolation", "h"),
    "humidity": ("Relative humidity", "%"),
    "pressure": ("Pressure", "hPa"),
    "sunshine": ("Sunshine", "min"),
}
