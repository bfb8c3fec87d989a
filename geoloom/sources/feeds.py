"""Raw feed schemas and the mappings between provider field names and table columns."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Ingestion metadata present on every raw row. A higher load_seq means a later arrival.
ARRIVAL_COLUMNS = {"load_seq": "bigint", "landed_at": "timestamp_ntz"}

# On read, load_seq becomes this sort key, compared field by field: the file's stamp, its part
# number, then the row's position in the file. A landing table sorts as one file before all others.
ARRIVAL_ORDER = "struct<stamp:bigint,part:bigint,position:bigint>"
TABLE_STAMP = -1


def arrival_order_expr(stamp: str, part: str, position: str) -> str:
    """Return the SQL expression for a row's arrival-order sort key."""
    return f"struct(bigint({stamp}) stamp, bigint({part}) part, bigint({position}) position)"


def with_arrival_order(df: DataFrame) -> DataFrame:
    """Convert a landing table's numeric ``load_seq`` to the sort key used by file sources."""
    key_expr = arrival_order_expr(str(TABLE_STAMP), "0", "load_seq")
    return df.selectExpr(f"{key_expr} AS load_seq", "* EXCEPT (load_seq)")


def columns_of_type(names: Iterable[str], data_type: str) -> dict[str, str]:
    """Map each column name to ``data_type``."""
    return dict.fromkeys(names, data_type)


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Feed:
    """A raw feed definition. ``spellings`` maps fields to their source names where they differ."""

    name: str
    fields: Mapping[str, str]
    spellings: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The DDL schema of the raw rows, including ingestion metadata."""
        return to_ddl_schema({**ARRIVAL_COLUMNS, **self.fields})

    def spelling(self, name: str) -> str:
        """Return the name of a field in the provider's files."""
        return self.spellings.get(name, name)


# Daily table columns mapped to their source fields in a daily record.
DAILY_NUMERIC_FIELDS = {
    "max_temp": "tmax",
    "med_temp": "tmed",
    "min_temp": "tmin",
    "max_pressure": "presmax",
    "min_pressure": "presmin",
    "precip": "prec",
    "wind_med_vel": "velmedia",
    "wind_streak": "racha",
    "insolation": "sol",
}
DAILY_STRING_FIELDS = {
    "max_temp_hour": "horatmax",
    "min_temp_hour": "horatmin",
    "max_press_hour": "horapresmax",
    "min_press_hour": "horapresmin",
    "wind_dir": "dir",
    "wind_streak_hour": "horaracha",
}

# Monthly table columns mapped to their source fields in a monthly summary.
MONTHLY_NUMERIC_FIELDS = {
    "steam_press": "e",
    "evap": "evap",
    "relative_humidity": "hr",
    "insolation_hours": "inso",
    "covered_days": "n_cub",
    "clear_days": "n_des",
    "foggy_days": "n_fog",
    "hail_days": "n_gra",
    "rain_days": "n_llu",
    "snow_days": "n_nie",
    "cloud_days": "n_nub",
    "storm_days": "n_tor",
    "rain_over_01mm": "np_001",
    "rain_over_1mm": "np_010",
    "rain_over_10mm": "np_100",
    "rain_over_30mm": "np_300",
    "temp_under_0": "nt_00",
    "temp_over_30": "nt_30",
    "visibility_under_50m": "nv_0050",
    "visibility_under_100m": "nv_0100",
    "visibility_under_1000m": "nv_01000",
    "wind_over_55km": "nw_55",
    "wind_over_91km": "nw_91",
    "lower_max_temperature": "ti_max",
    "med_max_temperature": "tm_max",
    "med_temperature": "tm_mes",
    "med_min_temperature": "tm_min",
    "high_min_temperature": "ts_min",
    "wind_med_velocity": "w_med",
}
MONTHLY_STRING_FIELDS = {
    "max_daily_rain": "p_max",
    "total_monthly_rain": "p_mes",
    "month_percent_insol": "p_sol",
    "sea_lvl_pressure_med": "q_mar",
    "max_abs_pressure": "q_max",
    "med_abs_pressure": "q_med",
    "min_abs_pressure": "q_min",
    "max_abs_temperature": "ta_max",
    "min_abs_temperature": "ta_min",
    "high_gust_dir_vel_date": "w_racha",
}

# Typed reading columns mapped to their source fields in an observation.
OBSERVATION_NUMERIC_FIELDS = {
    "latitude": "lat",
    "longitude": "lon",
    "temperature": "ta",
    "max_temp": "tamax",
    "min_temp": "tamin",
    "humidity": "hr",
    "precip": "prec",
    "pressure": "pres",
    "insolation": "inso",
}

STATION_INVENTORY = Feed(
    "station_inventory",
    columns_of_type(
        [
            "indicativo",
            "nombre",
            "provincia",
            "indsinop",
            "latitud",
            "longitud",
            "altitud",
        ],
        "string",
    ),
)
DAILY_RECORDS = Feed(
    "daily_records",
    columns_of_type(
        [
            "indicativo",
            "fecha",
            *DAILY_NUMERIC_FIELDS.values(),
            *DAILY_STRING_FIELDS.values(),
        ],
        "string",
    ),
    {
        name.lower(): name
        for name in ("presMax", "presMin", "horaPresMax", "horaPresMin")
    },
)
MONTHLY_RECORDS = Feed(
    "monthly_records",
    columns_of_type(
        [
            "indicativo",
            "fecha",
            *MONTHLY_NUMERIC_FIELDS.values(),
            *MONTHLY_STRING_FIELDS.values(),
        ],
        "string",
    ),
)
STATION_OBSERVATIONS = Feed(
    "station_observations",
    columns_of_type(["idema", "ubi", "fint"], "string")
    | columns_of_type(OBSERVATION_NUMERIC_FIELDS.values(), "double"),
)
QUAKE_FEATURES = Feed("quake_features", {"feature": "string"})

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Supported GTFS files and their columns, with parent tables before child tables.
GTFS_COLUMNS = {
    "agency": ("agency_id", "agency_url", "agency_name", "agency_timezone"),
    "calendar": ("service_id", *WEEKDAYS, "start_date", "end_date"),
    "calendar_dates": ("service_id", "exception_date", "exception_type"),
    "stops": ("stop_id", "stop_name", "stop_lat", "stop_lon", "location_type"),
    "routes": (
        "route_id",
        "route_type",
        "route_short_name",
        "route_long_name",
        "agency_id",
    ),
    "trips": ("trip_id", "route_id", "service_id", "trip_headsign"),
    "stop_times": (
        "trip_id",
        "stop_id",
        "arrival_time",
        "departure_time",
        "stop_sequence",
        "stop_headsign",
        "pickup_type",
        "drop_off_type",
        "shape_dist_traveled",
        "timepoint",
    ),
}
GTFS_FEEDS = {
    file_name: Feed(
        f"gtfs_{file_name}",
        {"feed_id": "bigint"} | columns_of_type(names, "string"),
        {"exception_date": "date"},
    )
    for file_name, names in GTFS_COLUMNS.items()
}
