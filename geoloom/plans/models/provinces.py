"""Jobs for the naive Bayes classifiers that predict a station's province from its climate."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.sampling import DEFAULT_SEED
from geoloom.operators.models import bayes, gaussian
from geoloom.operators.versions import union_all
from geoloom.plans.models import recipes
from geoloom.plans.weather import recipes as weather
from geoloom.plans.workspace import Workspace
from geoloom.session import run_concurrently
from geoloom.storage import tables


def classify_provinces(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    likelihood: str = "multinomial",
    include_label_feature: bool = False,
) -> DataFrame:
    """Train a classifier on a sample of stations and upsert predictions for all stations.

    ``likelihood`` is either ``multinomial`` (tuned smoothing) or ``gaussian`` (no smoothing).
    ``include_label_feature`` adds the province index as an eighth feature. This causes target
    leakage, so use it only to reproduce models that were trained that way.
    """
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    run_concurrently(
        spark,
        lambda: workspace.stored(weather.stations),
        lambda: workspace.stored(weather.cleaned),
    )
    predictions = recipes.get_predictions(workspace, likelihood, include_label_feature)
    return workspace.upsert(tables.PROVINCE_PREDICTION, predictions)


def report_classifier_accuracy(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report classification accuracy on all stations and on the holdout set."""
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    return bayes.build_accuracy_report(workspace.rows(recipes.province_predictions))


def fit_province_classifier(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    smoothing: int = 1,
) -> DataFrame:
    """Fit a multinomial classifier on all stations and return its priors and feature weights."""
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    features_df, shifts = bayes.build_non_negative_features(
        recipes.get_station_climates(workspace)
    )
    return bayes.describe(bayes.train(features_df, [smoothing]), shifts)


def tune_province_classifier(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate smoothing values from 1 to 10 and return all out-of-fold predictions."""
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    features_df, _ = bayes.build_non_negative_features(
        recipes.get_station_climates(workspace)
    )
    return bayes.cross_validate(features_df, seed=seed)


def fit_gaussian_classifier(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit a Gaussian classifier on all stations and return its priors, means and variances."""
    climates = recipes.get_station_climates(
        Workspace(spark, landing_dir, warehouse_dir)
    )
    return gaussian.describe(gaussian.train(bayes.build_climate_features(climates)))


def compare_province_classifiers(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    include_label_feature: bool = False,
) -> DataFrame:
    """Report the accuracy for each ``likelihood``, using the same training sample of stations.

    Set ``include_label_feature`` to measure how much leaking the province index inflates accuracy.
    """
    climates = recipes.get_station_climates(
        Workspace(spark, landing_dir, warehouse_dir)
    )

    def evaluate(likelihood: str) -> DataFrame:
        predictions = recipes.classify_stations(
            climates, likelihood, seed, include_label_feature
        )
        return bayes.build_accuracy_report(predictions).selectExpr(
            f"'{likelihood}' AS likelihood", "*"
        )

    return union_all(
        run_concurrently(
            spark, *(partial(evaluate, name) for name in recipes.LIKELIHOODS)
        )
    )
