"""Cluster station-days into weather types using k-means on their ``features``."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit

from geoloom.functions.expressions import columns, typed_literal
from geoloom.functions.sampling import DEFAULT_SEED
from geoloom.metrics import CORE_METRICS
from geoloom.storage.scratch import materialize

Centroids = list[list[float]]

# Stations without a barometer are 1000 hPa from all others. MLlib's default two init steps are
# spent finding those groups, so two more are needed to find good initial centroids within them.
INIT_STEPS = 4


def cluster(
    points: DataFrame,
    k: int,
    seed: int = DEFAULT_SEED,
    feature_names: Sequence[str] = CORE_METRICS,
) -> tuple[DataFrame, Centroids]:
    """Fit at most ``k`` centroids and append each point's ``cluster_id`` and ``squared_distance``.

    ``points`` is scanned several times, so it should come directly from a stored table. MLlib
    caches it between iterations, and partitions lost with an executor are simply re-read.
    ``feature_names`` lists the elements of ``features``.
    """
    feature_indices = range(len(feature_names))
    assignments = points.selectExpr("*", "0 AS cluster_id")
    if points.isEmpty():
        centroids = []
    elif k == 1:
        centroids = [
            list(
                points.selectExpr(
                    *(f"avg(features[{i}])" for i in feature_indices)
                ).first()
            )
        ]
    else:
        vectors = points.withColumn("vector", array_to_vector("features"))
        model = KMeans(
            featuresCol="vector",
            predictionCol="cluster_id",
            k=k,
            seed=seed,
            initSteps=INIT_STEPS,
            # The default block solver fails if there are fewer than k distinct points.
            solver="row",
        ).fit(vectors)
        assignments = model.transform(vectors).drop("vector")
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    distance_expr = " + ".join(
        f"pow(features[{i}] - centre[{i}], 2)" for i in feature_indices
    )
    scored = _with_centroid(assignments, centroids).selectExpr(
        "*", f"{distance_expr} AS squared_distance"
    )
    return scored.drop("centre"), centroids


def summarize(
    assignments: DataFrame,
    centroids: Centroids,
    feature_names: Sequence[str] = CORE_METRICS,
) -> DataFrame:
    """Return each cluster's centroid, point count and ``cost``, plus the overall ``total_cost``."""
    placeholder_rows = assignments.sparkSession.range(len(centroids)).selectExpr(
        "int(id) AS cluster_id", "double(NULL) AS squared_distance"
    )
    clusters = materialize(
        assignments.select(*placeholder_rows.columns)
        .unionByName(placeholder_rows)
        .groupBy("cluster_id")
        .agg(
            *columns(
                "count(squared_distance) AS day_count",
                "coalesce(sum(squared_distance), 0D) AS cost",
            )
        )
    )
    total_cost = clusters.selectExpr("coalesce(sum(cost), 0D)").first()[0]
    coordinate_exprs = (
        f"centre[{i}] AS {name}" for i, name in enumerate(feature_names)
    )
    return (
        _with_centroid(clusters, centroids)
        .selectExpr("cluster_id", *coordinate_exprs, "day_count", "cost")
        .withColumn("total_cost", lit(total_cost))
    )


def _with_centroid(df: DataFrame, centroids: Centroids) -> DataFrame:
    return df.withColumn(
        "centre", get(typed_literal(centroids, "array<array<double>>"), "cluster_id")
    )
