"""Jobs that prepare labels, features and train/test splits."""

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.sampling import DEFAULT_SEED
from geoloom.metrics import CORE_METRICS
from geoloom.operators.models import features
from geoloom.operators.versions import union_all
from geoloom.operators.weather import lookups
from geoloom.operators.weather.records import STATION_DAY_KEY
from geoloom.plans.models import recipes
from geoloom.plans.weather import recipes as weather
from geoloom.plans.workspace import Workspace
from geoloom.session import run_concurrently
from geoloom.storage.scratch import materialize


def observation_features(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract the seven model input metrics from each station's earliest observation."""
    return recipes.get_first_readings(Workspace(spark, landing_dir, warehouse_dir))


def index_labels(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign label indices to stations and provinces in descending order of daily record count."""
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    counts = features.count_days_per_station(workspace.rows(weather.cleaned))
    enriched_df = materialize(
        lookups.with_station_attributes(
            counts, workspace.rows(weather.stations), ["province"]
        )
    )

    def build_labels(kind: str, column: str) -> DataFrame:
        return features.build_label_index(
            enriched_df, column, "label_index"
        ).selectExpr(
            f"'{kind}' AS label_kind",
            f"{column} AS label_text",
            "day_count",
            "label_index",
        )

    tasks = (
        lambda: build_labels("station", "station_id"),
        lambda: build_labels("province", "province"),
    )
    return union_all(run_concurrently(spark, *tasks))


def assemble_features(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    for_scoring: bool = False,
    masked_label: float = 0.0,
) -> DataFrame:
    """Build a feature vector and numeric station label for each station-day with no missing metrics.

    With ``for_scoring``, every label is replaced with ``masked_label``.
    """
    daily_df = Workspace(spark, landing_dir, warehouse_dir).rows(weather.cleaned)
    vectors = features.build_labelled_vectors(daily_df)
    return (
        features.mask_column(vectors, "station_label", masked_label)
        if for_scoring
        else vectors
    )


def station_features(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each station's province index and the means of its seven core metrics."""
    climates = recipes.get_station_climates(
        Workspace(spark, landing_dir, warehouse_dir)
    )
    return climates.join(features.build_province_index(climates), "province").select(
        "station_id",
        "province",
        "province_index",
        *(f"avg_{metric}" for metric in CORE_METRICS),
    )


def train_test_split(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    test_share: float = features.TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the cleaned station-days into disjoint, reproducible training and test sets."""
    daily_df = Workspace(spark, landing_dir, warehouse_dir).rows(weather.cleaned)
    return features.with_train_test_split(
        daily_df.select(*STATION_DAY_KEY), test_share, seed
    )
