"""Jobs that cluster daily station records by weather conditions."""

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.sampling import DEFAULT_SEED
from geoloom.metrics import CORE_METRICS
from geoloom.operators.models import clustering, features
from geoloom.operators.weather.records import STATION_DAY_KEY
from geoloom.plans.weather import recipes as weather
from geoloom.plans.workspace import Workspace
from geoloom.session import run_concurrently
from geoloom.storage.scratch import materialize

MAX_DEFAULT_CLUSTERS = 100


def cluster_weather(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    k: int | None = None,
    seed: int = DEFAULT_SEED,
    include_label_feature: bool = False,
) -> DataFrame:
    """Run k-means and assign each station-day with no missing metrics to one of ``k`` clusters.

    ``k`` defaults to the number of stations, capped at 100. ``include_label_feature`` adds the
    station index as an eighth feature, which keeps records from the same station together.
    """
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    assignments, _ = _run_kmeans(workspace, k, seed, include_label_feature)
    return assignments.select(*STATION_DAY_KEY, "cluster_id", "squared_distance")


def summarize_clusters(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    k: int | None = None,
    seed: int = DEFAULT_SEED,
    include_label_feature: bool = False,
) -> DataFrame:
    """Return each cluster's centroid, size and within-cluster sum of squares.

    With ``include_label_feature``, the centroids have an additional ``station_label`` dimension.
    """
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    assignments, centroids = _run_kmeans(workspace, k, seed, include_label_feature)
    return clustering.summarize(
        assignments, centroids, _get_feature_names(include_label_feature)
    )


def _get_feature_names(with_label: bool) -> tuple[str, ...]:
    return (*CORE_METRICS, "station_label") if with_label else tuple(CORE_METRICS)


def _run_kmeans(
    workspace: Workspace, k: int | None, seed: int, with_label: bool
) -> tuple[DataFrame, clustering.Centroids]:
    daily_df, k = run_concurrently(
        workspace.spark,
        lambda: workspace.stored(weather.cleaned),
        lambda: k
        or min(workspace.rows(weather.stations).count(), MAX_DEFAULT_CLUSTERS),
    )
    if with_label:
        labelled_df = features.build_labelled_vectors(daily_df)
        vectors = materialize(features.with_label_feature(labelled_df, "station_label"))
    else:
        vectors = features.build_feature_vectors(daily_df)
    return clustering.cluster(vectors, k, seed, _get_feature_names(with_label))
