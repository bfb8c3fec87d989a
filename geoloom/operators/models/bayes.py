"""Multinomial naive Bayes classifier that predicts a station's province from its climate.

The model needs only per-province feature sums, so a single aggregation trains every fold and
smoothing value, whereas a cross-validator would fit thirty models sequentially. Priors and weights
match those of MLlib's ``NaiveBayes``.
"""

from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import batched
from statistics import mean

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, try_element_at

from geoloom.functions.expressions import (
    all_not_null,
    columns,
    typed_literal,
    literal,
    named_struct,
)
from geoloom.functions.sampling import DEFAULT_SEED, random_rank, random_fraction
from geoloom.metrics import CORE_METRICS
from geoloom.storage.scratch import materialize

SMOOTHING_GRID = tuple(range(1, 11))
NUM_FOLDS = 3
TRAIN_FRACTION = 0.9

# Maximum number of model rows collected and sent to the tasks per batch, about 2 MB.
CLASSES_PER_PASS = 10_000

FEATURE_INDICES = range(len(CORE_METRICS))
_CLASSES_SCHEMA = (
    "map<string, array<struct<province: string, bias: double, weights: array<double>>>>"
)


def build_climate_features(climates: DataFrame) -> DataFrame:
    """Assemble the seven metric means into ``features``, dropping stations with a null mean."""
    mean_cols = [f"avg_{metric}" for metric in CORE_METRICS]
    features_expr = f"array({', '.join(mean_cols)}) AS features"
    return climates.filter(all_not_null(mean_cols)).selectExpr(
        "station_id", "province", features_expr
    )


def build_non_negative_features(climates: DataFrame) -> tuple[DataFrame, list[float]]:
    """Return the shifted output of :func:`build_climate_features` and each feature's shift.

    The model requires non-negative input, so features with negatives are shifted to a minimum of 0.
    """
    stations = build_climate_features(climates)
    shifts = stations.selectExpr(
        *(f"greatest(0D, -min(features[{i}]))" for i in FEATURE_INDICES)
    ).first()
    shifted_exprs = (
        f"features[{i}] + double('{shift!r}')"
        for i, shift in zip(FEATURE_INDICES, shifts)
    )
    return stations.withColumn(
        "features", expr(f"array({', '.join(shifted_exprs)})")
    ), list(shifts)


def with_training_flag(stations: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Append ``in_training``. If the sample is empty, use the station closest to the threshold."""
    random_expr = random_fraction(["station_id"], "training", seed)
    threshold = stations.selectExpr(
        f"greatest({TRAIN_FRACTION}D, min({random_expr}))"
    ).first()[0]
    return stations.selectExpr("*", f"{random_expr} <= {threshold!r}D AS in_training")


def train(
    stations: DataFrame,
    smoothing_grid: Sequence[int],
    by: Sequence[str] = (),
    axes: range = FEATURE_INDICES,
) -> DataFrame:
    """Fit per-province counts and ``log_weights`` for each smoothing value and ``by`` group."""
    sums_expr = ", ".join(f"sum(features[{i}])" for i in axes)
    total_expr = " + ".join(f"sums[{i}]" for i in axes)
    weight_expr = f"ln((amount + smoothing) / ({total_expr} + {len(axes)} * smoothing))"
    return (
        stations.groupBy(*by, "province")
        .agg(*columns("count(*) AS station_count", f"array({sums_expr}) AS sums"))
        .selectExpr("*", _explode_smoothings_expr(smoothing_grid))
        .selectExpr(
            "* EXCEPT (sums)",
            f"transform(sums, amount -> {weight_expr}) AS log_weights",
        )
    )


def describe(model: DataFrame, shifts: Sequence[float]) -> DataFrame:
    """Flatten a single model to one row per province and metric, with normalised priors."""
    total = model.selectExpr("coalesce(sum(station_count + smoothing), 1)").first()[0]
    feature_structs = (
        named_struct(
            {
                "metric": literal(name),
                "shift": f"{shift!r}D",
                "log_weight": f"log_weights[{i}]",
            }
        )
        for i, name, shift in zip(FEATURE_INDICES, CORE_METRICS, shifts)
    )
    return model.selectExpr(
        "*", f"inline(array({', '.join(feature_structs)}))"
    ).selectExpr(
        "province",
        "metric",
        "station_count",
        "shift",
        f"ln((station_count + smoothing) / {total}) AS log_prior",
        "log_weight",
    )


def classify(
    stations: DataFrame,
    model: DataFrame,
    by: Sequence[str] = (),
    classes_per_pass: int = CLASSES_PER_PASS,
    axes: range = FEATURE_INDICES,
) -> DataFrame:
    """Append ``predicted_province`` using the model matching the row's ``smoothing`` and ``by``."""
    classes = model.selectExpr(
        "*", "ln(station_count + smoothing) AS bias", "log_weights weights"
    )
    score_expr = " + ".join(
        ["c.bias", *(f"features[{i}] * c.weights[{i}]" for i in axes)]
    )
    return with_predicted_class(
        stations, classes, score_expr, [*by, "smoothing"], classes_per_pass
    )


def with_predicted_class(
    stations: DataFrame,
    classes: DataFrame,
    score_expr: str,
    by: Sequence[str] = (),
    classes_per_pass: int = CLASSES_PER_PASS,
) -> DataFrame:
    """Append the ``predicted_province`` whose class ``c`` maximises ``score_expr``.

    Each station is scored against the ``classes (province, bias, weights)`` with its ``by`` values.
    Classes are embedded as literals to avoid shuffling the stations. They are collected in bounded
    batches, with one scoring pass per batch that keeps the best province so far.
    """
    model_key_expr = f"concat_ws('/', {', '.join([literal(''), *by])})"
    classes = classes.selectExpr(
        f"{model_key_expr} AS model", "province", "bias", "weights"
    )
    best_class_expr = f"array_max(transform(classes, c -> ({score_expr} AS score, c.province AS province)))"
    scored = stations.selectExpr(
        "*", "CAST(NULL AS struct<score: double, province: string>) best"
    )
    for batch_index, batch in enumerate(
        batched(classes.toLocalIterator(), classes_per_pass)
    ):
        classes_by_model = defaultdict(list)
        for row in batch:
            classes_by_model[row.model].append(row.asDict())
        candidates = try_element_at(
            typed_literal(classes_by_model, _CLASSES_SCHEMA), expr(model_key_expr)
        )
        scored = (
            (materialize(scored) if batch_index else scored)
            .withColumn("classes", candidates)
            .withColumn("best", expr(f"greatest(best, {best_class_expr})"))
            .drop("classes")
        )
    return scored.selectExpr("* EXCEPT (best)", "best.province AS predicted_province")


def predict_out_of_fold(
    stations: DataFrame,
    smoothing_grid: Sequence[int] = SMOOTHING_GRID,
    seed: int = DEFAULT_SEED,
    axes: range = FEATURE_INDICES,
) -> DataFrame:
    """Classify each station per smoothing value, using the model trained on the other folds."""
    fold_expr = f"int(pmod({random_rank(['station_id'], 'fold', seed)}, {NUM_FOLDS}))"
    other_folds_expr = (
        f"explode(array_remove(sequence(0, {NUM_FOLDS - 1}), {fold_expr})) AS fold"
    )
    model = train(
        stations.selectExpr("*", other_folds_expr),
        smoothing_grid,
        by=["fold"],
        axes=axes,
    )
    validation_df = stations.selectExpr(
        "*", f"{fold_expr} AS fold", _explode_smoothings_expr(smoothing_grid)
    )
    return classify(validation_df, model, by=["fold"], axes=axes)


def compute_cv_accuracy(predictions: DataFrame) -> dict[int, Fraction]:
    """Return mean fold accuracy per smoothing value, as fractions so ties are detected exactly."""
    fold_counts = predictions.groupBy("smoothing", "fold").agg(
        *columns("count_if(predicted_province = province)", "count(*)")
    )
    fold_accuracies = defaultdict(list)
    for smoothing, _, correct, total in fold_counts.collect():
        fold_accuracies[smoothing].append(Fraction(correct, total))
    return {
        smoothing: mean(accuracies) for smoothing, accuracies in fold_accuracies.items()
    }


def select_best_smoothing(accuracy: dict[int, Fraction]) -> int:
    """Return the smoothing value with the highest accuracy, preferring the smallest on ties."""
    return max(sorted(accuracy), key=accuracy.get, default=SMOOTHING_GRID[0])


def cross_validate(
    stations: DataFrame,
    smoothing_grid: Sequence[int] = SMOOTHING_GRID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return out-of-fold predictions with ``cv_accuracy`` and ``is_best`` per smoothing value."""
    predictions = predict_out_of_fold(stations, smoothing_grid, seed).select(
        "station_id", "smoothing", "province", "fold", "predicted_province"
    )
    accuracy = compute_cv_accuracy(predictions)
    accuracy_entries = ", ".join(
        f"{value}, {float(accuracy.get(value, 0))!r}D" for value in smoothing_grid
    )
    return predictions.selectExpr(
        "*",
        f"map({accuracy_entries})[smoothing] AS cv_accuracy",
        f"smoothing = {select_best_smoothing(accuracy)} AS is_best",
    )


def tune_and_classify(
    stations: DataFrame, seed: int = DEFAULT_SEED, axes: range = FEATURE_INDICES
) -> DataFrame:
    """Tune and fit a model on the training split, then classify all stations."""
    flagged_df = with_training_flag(stations, seed)
    train_df = flagged_df.filter("in_training")
    cv_predictions = predict_out_of_fold(train_df, seed=seed, axes=axes)
    smoothing = select_best_smoothing(compute_cv_accuracy(cv_predictions))
    model = train(train_df, [smoothing], axes=axes)
    return classify(
        flagged_df.withColumn("smoothing", lit(smoothing)), model, axes=axes
    )


def build_accuracy_report(predictions: DataFrame) -> DataFrame:
    """Compute classification accuracy for all stations and for the held-out stations."""
    correct_expr = "predicted_province = province"
    held_out_expr = "count_if(NOT in_training)"
    held_out_correct_expr = f"count_if({correct_expr} AND NOT in_training)"
    return predictions.selectExpr(
        "count(*) AS station_count",
        f"count_if({correct_expr}) AS correct_count",
        f"try_divide(count_if({correct_expr}), count(*)) AS accuracy",
        f"{held_out_expr} AS held_out_count",
        f"{held_out_correct_expr} AS held_out_correct",
        f"try_divide({held_out_correct_expr}, {held_out_expr}) AS held_out_accuracy",
    )


def _explode_smoothings_expr(smoothing_grid: Sequence[int]) -> str:
    return f"explode(array({', '.join(str(int(value)) for value in smoothing_grid)})) AS smoothing"
