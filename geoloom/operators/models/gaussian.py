"""Gaussian naive Bayes classifier that predicts a station's province from its climate.

Unlike the multinomial model, it treats features as continuous, so negative values need no shift.
Training is a single aggregation. Priors, means and variances match those of MLlib's ``NaiveBayes``.
"""

from pyspark.sql import DataFrame

from geoloom.functions.expressions import columns, literal, named_struct
from geoloom.functions.sampling import DEFAULT_SEED
from geoloom.metrics import CORE_METRICS
from geoloom.operators.models import bayes
from geoloom.operators.models.bayes import FEATURE_INDICES

# Fraction of the largest overall feature variance that is added to every variance, so the density
# is still defined for a province with a single station or a constant feature.
VAR_SMOOTHING = 1e-9


def train(stations: DataFrame, axes: range = FEATURE_INDICES) -> DataFrame:
    """Compute each province's ``station_count``, ``log_prior``, ``means`` and ``variances``."""
    variance_exprs = [f"var_pop(features[{i}])" for i in axes]
    max_variance_expr = f"greatest({', '.join(variance_exprs)}, {VAR_SMOOTHING})"
    total, epsilon = stations.selectExpr(
        "count(*)", f"{VAR_SMOOTHING} * {max_variance_expr}"
    ).first()
    return stations.groupBy("province").agg(
        *columns(
            "count(*) AS station_count",
            f"ln(count(*) / {total}) AS log_prior",
            f"array({', '.join(f'avg(features[{i}])' for i in axes)}) AS means",
            f"array({', '.join(f'{variance} + {epsilon!r}D' for variance in variance_exprs)}) AS variances",
        )
    )


def describe(model: DataFrame) -> DataFrame:
    """Flatten the model to one row per province and metric."""
    feature_structs = (
        named_struct(
            {
                "metric": literal(name),
                "mean": f"means[{i}]",
                "variance": f"variances[{i}]",
            }
        )
        for i, name in zip(FEATURE_INDICES, CORE_METRICS)
    )
    return model.selectExpr("*", f"inline(array({', '.join(feature_structs)}))").select(
        "province", "metric", "station_count", "log_prior", "mean", "variance"
    )


def classify(
    stations: DataFrame, model: DataFrame, axes: range = FEATURE_INDICES
) -> DataFrame:
    """Append ``predicted_province``, the most probable province given ``features``."""
    log_variance_expr = " + ".join(f"ln(variances[{i}])" for i in axes)
    bias_expr = f"log_prior - ({log_variance_expr}) / 2 AS bias"
    classes = model.selectExpr(
        "province", bias_expr, "concat(means, variances) AS weights"
    )
    distance_exprs = (
        f"pow(features[{i}] - c.weights[{i}], 2) / c.weights[{len(axes) + i}]"
        for i in axes
    )
    return bayes.with_predicted_class(
        stations, classes, f"c.bias - ({' + '.join(distance_exprs)}) / 2"
    )


def train_and_classify(
    stations: DataFrame, seed: int = DEFAULT_SEED, axes: range = FEATURE_INDICES
) -> DataFrame:
    """Train on the same split as the multinomial model, then classify all stations."""
    flagged_df = bayes.with_training_flag(stations, seed)
    return classify(flagged_df, train(flagged_df.filter("in_training"), axes), axes)
