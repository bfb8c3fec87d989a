"""Labels, feature vectors and the train/test split."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from geoloom.functions.expressions import all_not_null, columns
from geoloom.functions.sampling import DEFAULT_SEED, random_fraction
from geoloom.metrics import CORE_METRICS
from geoloom.operators.ordering import with_global_row_number
from geoloom.operators.weather import summaries
from geoloom.operators.weather.records import STATION_DAY_KEY
from geoloom.storage.scratch import materialize

TEST_FRACTION = 0.1


def with_train_test_split(
    daily: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append ``subset`` (``train`` or ``test``), determined only by station, date and seed."""
    is_test_expr = (
        f"{random_fraction(STATION_DAY_KEY, 'test', seed)} < {float(test_fraction)}D"
    )
    return daily.selectExpr("*", f"if({is_test_expr}, 'test', 'train') AS subset")


def count_days_per_station(daily: DataFrame) -> DataFrame:
    """Return the number of days per station as ``day_count``."""
    return daily.groupBy("station_id").agg(*columns("count(*) AS day_count"))


def build_label_index(
    day_counts: DataFrame, label_col: str, index_col: str
) -> DataFrame:
    """Index non-null labels from 0 by descending day count, breaking ties lexicographically.

    ``day_counts`` must have a ``day_count`` column. Unlike MLlib's ``StringIndexer``, which holds
    all labels in one process, this scales to any number of labels.
    """
    totals = (
        day_counts.filter(f"{label_col} IS NOT NULL")
        .groupBy(label_col)
        .agg(*columns("sum(day_count) AS day_count"))
    )
    indexed = with_global_row_number(totals, ["-day_count", label_col], index_col)
    return indexed.selectExpr(
        label_col, "day_count", f"int({index_col}) AS {index_col}"
    )


def build_feature_vectors(daily: DataFrame) -> DataFrame:
    """Assemble the seven core metrics into ``features``, dropping incomplete station-days."""
    complete_df = daily.filter(all_not_null(CORE_METRICS))
    return complete_df.selectExpr(
        *STATION_DAY_KEY, f"array({', '.join(CORE_METRICS)}) AS features"
    )


def build_labelled_vectors(daily: DataFrame) -> DataFrame:
    """Return :func:`build_feature_vectors` output with the station index as ``station_label``."""
    labels = build_label_index(count_days_per_station(daily), "station_id", "label")
    return (
        build_feature_vectors(daily)
        .join(labels, "station_id")
        .selectExpr(*STATION_DAY_KEY, "double(label) AS station_label", "features")
    )


def with_label_feature(df: DataFrame, label_col: str) -> DataFrame:
    """Move the numeric column ``label_col`` to the end of ``features``."""
    return df.withColumn(
        "features", expr(f"features || array(double({label_col}))")
    ).drop(label_col)


def mask_column(df: DataFrame, column: str, value: float = 0.0) -> DataFrame:
    """Overwrite a column with a constant to prevent label leakage during scoring."""
    if column not in df.columns:
        raise ValueError(f"no column to mask: {column}")
    return df.withColumn(column, lit(float(value)))


def compute_station_climates(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the province, ``day_count`` and seven metric means of each station with a province.

    The result is small and is read many times, so it is materialised.
    """
    provinces = stations.filter("province IS NOT NULL").select("station_id", "province")
    return materialize(provinces.join(summaries.compute_means(daily), "station_id"))


def build_province_index(climates: DataFrame) -> DataFrame:
    """Assign a ``province_index`` to each province."""
    return build_label_index(climates, "province", "province_index").drop("day_count")
