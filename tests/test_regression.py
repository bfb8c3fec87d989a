"""Tests comparing per-station regressions with MLlib and a NumPy reference grid search."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from geoloom.operators.models import regression
from geoloom.plans.models import regressions
from geoloom.plans.models.features import assemble_features, observation_features
from geoloom.storage import tables
from tests.building import make_df, collect_sorted_tuples

START_DATE = date(2023, 1, 1)


def reference_ridge(
    pairs: np.ndarray, reg_param: float, fit_intercept: bool
) -> tuple[float, float]:
    """Fit ridge regression as ordinary least squares augmented with an L2 penalty row."""
    x, y = pairs.T
    if min(np.ptp(x), np.ptp(y)) < 1e-9:
        return 0, y.mean() * fit_intercept
    penalty_weight = np.sqrt(len(x) * reg_param * x.var() / y.std())
    design = np.vstack(
        [
            np.column_stack([x, np.full(len(x), float(fit_intercept))]),
            [penalty_weight, 0],
        ]
    )
    return tuple(np.linalg.lstsq(design, np.append(y, 0))[0])


def compute_rmse(pairs: np.ndarray, coefficients: tuple[float, float]) -> float:
    return np.sqrt(np.mean((pairs[:, 1] - np.polyval(coefficients, pairs[:, 0])) ** 2))


def split_pairs(daily_df, metrics, horizon_days: int) -> dict:
    """Return the (feature, label) pairs of each station and metric, grouped by data split."""
    rows = regression.with_validation_split(daily_df).collect()
    rows_by_key = {(row.station_id, row.measure_date): row for row in rows}
    series = defaultdict(lambda: defaultdict(list))
    for row, metric in product(rows, metrics):
        label_row = rows_by_key.get(
            (row.station_id, row.measure_date + timedelta(horizon_days))
        )
        if label_row and row[metric] is not None:
            assert (row.part == "test") == (row.subset == "test")
            series[row.station_id, metric][row.part].append(
                (row[metric], label_row[metric])
            )
    return series


def assert_tuned(models: list[dict], series: dict) -> None:
    assert {(model["station_id"], model["metric"]) for model in models} == set(series)
    for model in models:
        splits = series[model["station_id"], model["metric"]]
        best_params = model["reg_param"], model["fit_intercept"]
        refit_pairs = splits["fit"] + splits["check"]
        if splits["fit"] and splits["check"]:
            train_pairs, validation_pairs = np.array(splits["fit"]), np.array(
                splits["check"]
            )
            rmse_by_params = {
                candidate: compute_rmse(
                    validation_pairs, reference_ridge(train_pairs, *candidate)
                )
                for candidate in product(regression.REG_PARAMS, (False, True))
            }
            assert model["rmse"] == pytest.approx(rmse_by_params[best_params], abs=1e-9)
            assert model["rmse"] == pytest.approx(
                min(rmse_by_params.values()), abs=1e-9
            )
        else:
            refit_pairs += splits["test"]
            assert model["rmse"] is None
        assert model["n"] == len(refit_pairs)
        expected = reference_ridge(np.array(refit_pairs), *best_params)
        assert (model["slope"], model["intercept"]) == pytest.approx(expected, abs=1e-8)


@pytest.fixture(scope="module")
def values() -> np.ndarray:
    noise = np.random.default_rng(3).normal(size=300)
    return 12 + 8 * np.sin(np.arange(300) / 30) + noise


@pytest.fixture(scope="module")
def days(spark, values):
    rows = [
        ("noisy", START_DATE + timedelta(n), value) for n, value in enumerate(values)
    ]
    rows += [("constant", START_DATE + timedelta(n), 7.0) for n in range(60)]
    rows += [("short", START_DATE + timedelta(n), float(n)) for n in (0, 1, 5)]
    rows += [("silent", START_DATE + timedelta(n), None) for n in range(5)]
    return make_df(spark, rows, "station_id string, measure_date date, max_temp double")


def test_coefficients_match_mllib(spark, days, values):
    pairs = np.column_stack([values[:-2], values[2:]])
    assembler = VectorAssembler(inputCols=["x"], outputCol="features")
    train_df = assembler.transform(
        make_df(spark, pairs.tolist(), "x double, label double")
    )
    for fit_intercept in (False, True):
        model = LinearRegression(regParam=0.1, fitIntercept=fit_intercept).fit(train_df)
        coefficients = model.coefficients[0], model.intercept
        assert reference_ridge(pairs, 0.1, fit_intercept) == pytest.approx(
            coefficients, abs=1e-10
        )

    models_df = regression.fit(days, 0.1, horizon_days=2, metrics=["max_temp"])
    assert collect_sorted_tuples(models_df, "n", "slope", "intercept", "rmse") == [
        (58, 0, 7, 0),
        pytest.approx(
            (298, *coefficients, model.summary.rootMeanSquaredError), abs=1e-10
        ),
    ]


def test_tuning_with_one_day_horizon(days):
    models = (
        regression.tune(days, horizon_days=1, metrics=["max_temp"])
        .toArrow()
        .to_pylist()
    )
    series = split_pairs(days, ["max_temp"], 1)
    assert_tuned(models, series)
    train_count, validation_count = (
        len(series["noisy", "max_temp"][split]) for split in ("fit", "check")
    )
    assert validation_count / (train_count + validation_count) == pytest.approx(
        0.2, abs=0.03
    )
    by_station = {model["station_id"]: model for model in models}
    constant = by_station["constant"]
    noisy = by_station["noisy"]
    assert (constant["reg_param"], constant["slope"], constant["intercept"]) == (
        0.1,
        0,
        7,
    )
    test_pairs = np.array(series["noisy", "max_temp"]["test"])
    assert (
        compute_rmse(test_pairs, (noisy["slope"], noisy["intercept"]))
        < test_pairs[:, 1].std() / 2
    )
