"""Tests for the province classifier against MLlib and a NumPy reference implementation."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector

from geoloom.metrics import CORE_METRICS
from geoloom.operators.models import bayes, gaussian
from geoloom.plans.models import provinces, recipes
from geoloom.plans.models.features import station_features
from tests.building import make_df, collect_sorted_tuples

STATIONS_SCHEMA = "station_id string, province string, features array<double>"


def get_top_scoring_provinces(
    training_data: list[tuple[str, np.ndarray]], smoothing: int, features
) -> set:
    """Return the provinces with the highest naive Bayes score, within floating-point tolerance."""
    scores = {}
    for province, count in Counter(province for province, _ in training_data).items():
        feature_sums = sum(vector for name, vector in training_data if name == province)
        weights = (feature_sums + smoothing) / (feature_sums.sum() + 7 * smoothing)
        scores[province] = np.log(count + smoothing) + features @ np.log(weights)
    return {
        name for name, score in scores.items() if score > max(scores.values()) - 1e-9
    } or {None}


@pytest.fixture(scope="module")
def separable(spark):
    """Return stations from five separable provinces, each with one dominant feature."""
    noise = np.random.default_rng(5).uniform(0, 10, size=(400, 7))
    rows = [
        (f"s{n}", str(n % 5), (noise[n] + 25 * np.eye(7)[n % 5]).tolist())
        for n in range(400)
    ]
    return make_df(spark, rows[3:], STATIONS_SCHEMA)


def test_multinomial_model_matches_mllib(separable):
    labelled_df = separable.withColumn("features", array_to_vector("features"))
    mllib_model = NaiveBayes(smoothing=3).fit(
        labelled_df.selectExpr("*", "double(province) AS label")
    )
    model_params = bayes.describe(bayes.train(separable, [3]), [0.0] * 7).collect()
    assert len(model_params) == 5 * 7
    for row in model_params:
        label = int(row.province)
        feature_index = CORE_METRICS.index(row.metric)
        assert row.log_prior == pytest.approx(mllib_model.pi[label])
        assert row.log_weight == pytest.approx(mllib_model.theta[label, feature_index])


def test_holdout_accuracy_is_perfect_on_separable_data(separable):
    report = bayes.build_accuracy_report(bayes.tune_and_classify(separable)).first()
    assert 20 < report.held_out_count < 60
    assert report.held_out_accuracy == 1


def test_multi_pass_scoring_matches_single_pass(separable):
    stations_df = separable.selectExpr("*", "1 AS smoothing")
    model = bayes.train(separable, [1])
    multi_pass_df = bayes.classify(stations_df, model, classes_per_pass=2)
    assert collect_sorted_tuples(multi_pass_df) == collect_sorted_tuples(
        bayes.classify(stations_df, model)
    )


def test_single_station_is_used_for_training_but_cannot_be_cross_validated(separable):
    station = (
        bayes.with_training_flag(separable)
        .filter("NOT in_training")
        .drop("in_training")
        .first()
    )
    stations_df = make_df(separable.sparkSession, [station], STATIONS_SCHEMA)
    predictions_df = bayes.tune_and_classify(stations_df)
    assert collect_sorted_tuples(
        predictions_df, "in_training", "predicted_province"
    ) == [(True, station.province)]
    cv_results = collect_sorted_tuples(
        bayes.cross_validate(stations_df), "smoothing", "predicted_province", "is_best"
    )
    assert cv_results == [
        (smoothing, None, smoothing == 1) for smoothing in range(1, 11)
    ]


def test_gaussian_model_matches_mllib_on_negative_features(spark):
    rng = np.random.default_rng(6)
    means = rng.normal(-3, 1, (5, 7))
    stddevs = rng.uniform(0.5, 4, (5, 7))
    classes = [0, *rng.integers(1, 5, 300)]
    rows = [
        (f"s{n}", str(c), rng.normal(means[c], stddevs[c]))
        for n, c in enumerate(classes)
    ]
    stations_df = make_df(spark, rows, STATIONS_SCHEMA)
    labelled_df = stations_df.withColumn("features", array_to_vector("features"))
    labelled_df = labelled_df.selectExpr("*", "double(province) AS label")
    mllib_model = NaiveBayes(modelType="gaussian").fit(labelled_df)

    model = gaussian.train(stations_df)
    model_params = gaussian.describe(model).collect()
    assert len(model_params) == 5 * 7 and min(row.mean for row in model_params) < 0
    for row in model_params:
        label = int(row.province)
        feature_index = CORE_METRICS.index(row.metric)
        assert row.log_prior == pytest.approx(mllib_model.pi[label])
        assert row.mean == pytest.approx(mllib_model.theta[label, feature_index])
        assert row.variance == pytest.approx(
            mllib_model.sigma[label, feature_index], rel=1e-5
        )
    predictions = collect_sorted_tuples(
        gaussian.classify(stations_df, model), "station_id", "predicted_province"
    )
    expected_df = mllib_model.transform(labelled_df).selectExpr(
        "station_id", "string(int(prediction))"
    )
    assert (
        predictions
        == collect_sorted_tuples(expected_df)
        != collect_sorted_tuples(stations_df, "station_id", "province")
    )


@pytest.mark.parametrize("rows", [[], [("lone", "p", [-1.0] * 7)]])
def test_gaussian_model_handles_empty_and_zero_variance_input(spark, rows):
    predictions_df = gaussian.train_and_classify(make_df(spark, rows, STATIONS_SCHEMA))
    assert collect_sorted_tuples(predictions_df, "predicted_province") == [
        ("p",)
    ] * len(rows)


@pytest.mark.parametrize("likelihood", recipes.LIKELIHOODS)
def test_predictions_match_mllib_with_label_as_feature(spark, likelihood):
    means = np.random.default_rng(3).uniform(0, 2, size=(60, 7)).tolist()
    labels = [0] * 30 + [1] * 20 + [2] * 10
    avg_columns_ddl = ", ".join(f"avg_{metric} double" for metric in CORE_METRICS)
    climates_df = make_df(
        spark,
        [(f"s{n}", str(label), 1, *means[n]) for n, label in enumerate(labels)],
        f"station_id string, province string, day_count bigint, {avg_columns_ddl}",
    )
    predictions_df = recipes.classify_stations(climates_df, likelihood, with_label=True)
    vectors_df = predictions_df.selectExpr("*", "double(province) AS label").withColumn(
        "vector", array_to_vector("features")
    )
    smoothing = predictions_df.first()["smoothing"] or 1
    estimator = NaiveBayes(
        featuresCol="vector", modelType=likelihood, smoothing=smoothing
    )
    rows = (
        estimator.fit(vectors_df.filter("in_training")).transform(vectors_df).collect()
    )
    assert (
        sorted(row.features[7] for row in rows if row.features[7] == row.label)
        == labels
    )
    assert [float(row.predicted_province) for row in rows] == [
        row.prediction for row in rows
    ]
