"""Definitions of the model tables derived from the cleaned weather history."""

from pyspark.sql import DataFrame

from geoloom.functions.sampling import DEFAULT_SEED
from geoloom.operators.models import bayes, features, gaussian, regression
from geoloom.operators.weather import observations
from geoloom.plans.weather import recipes as weather
from geoloom.plans.workspace import Workspace, table_definition
from geoloom.session import run_concurrently
from geoloom.storage import tables
from geoloom.storage.scratch import materialize

LIKELIHOODS = ("multinomial", "gaussian")


@table_definition(tables.LINEAR_MODEL)
def linear_models(work: Workspace) -> DataFrame:
    """Tune a ridge regression model for each station and metric."""
    return regression.tune(work.rows(weather.cleaned))


@table_definition(tables.REGRESSION_REPORT)
def held_out_report(work: Workspace) -> DataFrame:
    """Compute the actual and predicted means on each station's holdout set."""
    return regression.build_holdout_report(
        work.rows(weather.cleaned), work.rows(linear_models)
    )


@table_definition(tables.PROVINCE_PREDICTION)
def province_predictions(work: Workspace) -> DataFrame:
    """Predict each station's province with the multinomial classifier."""
    return get_predictions(work, "multinomial")


def classify_stations(
    station_climates: DataFrame,
    likelihood: str,
    seed: int = DEFAULT_SEED,
    with_label: bool = False,
) -> DataFrame:
    """Train on a sample of the stations with complete climate features, then classify all of them.

    ``with_label`` adds the index of the true province to the features.
    """
    if likelihood not in LIKELIHOODS:
        raise ValueError(
            f"likelihood must be one of {', '.join(LIKELIHOODS)}, not {likelihood!r}"
        )
    if likelihood == "multinomial":
        classify = bayes.tune_and_classify
        features_df = bayes.build_non_negative_features(station_climates)[0]
    else:
        classify = gaussian.train_and_classify
        features_df = bayes.build_climate_features(station_climates)
        features_df = features_df.selectExpr("*", "int(NULL) AS smoothing")
    if not with_label:
        return classify(features_df, seed)
    indexed_df = features_df.join(
        features.build_province_index(station_climates), "province"
    )
    labelled_df = materialize(features.with_label_feature(indexed_df, "province_index"))
    return classify(labelled_df, seed, range(len(bayes.FEATURE_INDICES) + 1))


def get_predictions(
    work: Workspace, likelihood: str, with_label: bool = False
) -> DataFrame:
    """Return the name and index of each station's true and predicted province."""
    station_climates = get_station_climates(work)
    predictions, province_index = run_concurrently(
        work.spark,
        lambda: classify_stations(station_climates, likelihood, with_label=with_label),
        lambda: features.build_province_index(station_climates),
    )
    prediction_index = province_index.toDF("predicted_province", "prediction")
    return predictions.join(province_index, "province").join(
        prediction_index, "predicted_province"
    )


def get_station_climates(work: Workspace) -> DataFrame:
    """Return the province and mean weather metrics for each station with a known province."""
    return features.compute_station_climates(
        work.rows(weather.cleaned), work.rows(weather.stations)
    )


def get_first_readings(work: Workspace) -> DataFrame:
    """Return each station's earliest observation, converted to the seven core metrics."""
    return observations.as_core_metrics(
        observations.earliest(weather.get_readings(work))
    )
