"""Single-feature ridge regression per station and metric, with all models fitted in one pass.

Single-feature ridge regression has a closed-form solution in terms of the means, variances and
covariance of the data, as does its error on held-out data. One aggregation therefore computes all
statistics needed for fitting and tuning, regardless of the number of models and candidates. The
coefficients match those of MLlib's ``LinearRegression`` with standardised features.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from geoloom.functions.expressions import columns, typed_literal, named_struct
from geoloom.functions.sampling import DEFAULT_SEED, random_rank
from geoloom.metrics import CORE_METRICS
from geoloom.operators.models.features import with_train_test_split
from geoloom.operators.weather.summaries import unpivot_metrics

SERIES_KEY = ["station_id", "metric"]

REG_PARAMS = (0.1, 0.01, 0.001, 0.0001)
DAYS_PER_VALIDATION_SAMPLE = 5

# A series with a range below this is treated as constant; imputed means differ only by rounding.
CONSTANT_SERIES_TOLERANCE = 1e-9

_MOMENTS = named_struct(
    {
        "n": "count(*)",
        "mean_x": "avg(x)",
        "mean_y": "avg(y)",
        "var_x": "var_pop(x)",
        "var_y": "var_pop(y)",
        "cov": "covar_pop(x, y)",
        "min_x": "min(x)",
        "min_y": "min(y)",
        "max_x": "max(x)",
        "max_y": "max(y)",
    }
)


def fit(
    daily_df: DataFrame,
    reg_param: float,
    horizon_days: int = 0,
    metrics: Sequence[str] = CORE_METRICS,
) -> DataFrame:
    """Fit a model with an intercept for each series, using all days.

    Returns ``n``, ``slope``, ``intercept`` and ``rmse`` per series. Each model predicts the value
    ``horizon_days`` ahead. With a horizon of 0, the target is the feature itself.
    """
    series_stats = (
        build_lagged_pairs(daily_df, horizon_days, metrics)
        .groupBy(*SERIES_KEY)
        .agg(*columns(f"{_MOMENTS} AS data", "var_pop(y - x) AS var_change"))
    )
    fitted = series_stats.selectExpr(
        "*", f"{_ridge_fit_expr('data', f'{float(reg_param)}D', 'true')} AS line"
    )
    return fitted.selectExpr(
        *SERIES_KEY, "data.n", "line.*", f"{_rmse('data', 'line')} AS rmse"
    )


def with_validation_split(daily_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a ``part`` column: ``fit`` (training), ``check`` (validation) or ``test``.

    Non-test days are split 80/20. One validation day is sampled from each block of five
    consecutive dates, so that even a short series has validation data.
    """
    day_offset = f"pmod(unix_date(measure_date), {DAYS_PER_VALIDATION_SAMPLE})"
    block_rank = random_rank(
        ["station_id", f"unix_date(measure_date) - {day_offset}"], "check", seed
    )
    is_validation = f"pmod({block_rank}, {DAYS_PER_VALIDATION_SAMPLE}) = {day_offset}"
    split_expr = f"CASE WHEN subset = 'test' THEN 'test' WHEN {is_validation} THEN 'check' ELSE 'fit' END"
    return with_train_test_split(daily_df, seed=seed).selectExpr(
        "*", f"{split_expr} AS part"
    )


def tune(
    daily_df: DataFrame,
    horizon_days: int = 0,
    metrics: Sequence[str] = CORE_METRICS,
    reg_params: Sequence[float] = REG_PARAMS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grid-search ``reg_param`` and ``fit_intercept`` for each series, then refit.

    Test days are held out. The training days are split 80/20; the candidate with the lowest
    validation ``rmse`` is refitted on all ``n`` training days, with ties broken by grid order.
    A series too short to split uses all its days and the last candidate, and has a null ``rmse``.
    """
    series_stats = (
        build_lagged_pairs(
            with_validation_split(daily_df, seed), horizon_days, metrics, keep=["part"]
        )
        .groupBy(*SERIES_KEY, "part")
        .agg(*columns(f"{_MOMENTS} AS data", "var_pop(y - x) AS var_change"))
        .groupBy(*SERIES_KEY)
        .agg(
            *columns(
                *(
                    f"any_value(if(part = '{split}', data, NULL), true) AS {split}_days"
                    for split in ("fit", "check", "test")
                ),
                "max(if(part = 'check', var_change, NULL)) AS var_change",
            )
        )
    )
    param_grid = [
        {"position": position, "reg_param": reg_param, "fit_intercept": fit_intercept}
        for position, (reg_param, fit_intercept) in enumerate(
            product(reg_params, (False, True))
        )
    ]
    grid_type = (
        "array<struct<position: int, reg_param: double, fit_intercept: boolean>>"
    )
    fit_expr = _ridge_fit_expr("fit_days", "choice.reg_param", "choice.fit_intercept")
    candidates = (
        f"transform(grid, choice -> named_struct('choice', choice, 'line', {fit_expr}))"
    )
    score = named_struct(
        {"rmse": _rmse("check_days", "tried.line"), "choice": "tried.choice"}
    )
    fallback = named_struct({"rmse": "double(NULL)", "choice": "element_at(grid, -1)"})
    can_split = "fit_days IS NOT NULL AND check_days IS NOT NULL"
    best = f"if({can_split}, array_min(transform({candidates}, tried -> {score})), {fallback})"
    refit_moments = f"if({can_split}, train_days, {_pooled_moments_expr('train_days', 'test_days')})"
    return (
        series_stats.withColumn("grid", typed_literal(param_grid, grid_type))
        .selectExpr(
            "*",
            f"{best} AS best",
            f"{_pooled_moments_expr('fit_days', 'check_days')} AS train_days",
        )
        .selectExpr(
            *SERIES_KEY, "best.choice.*", "best.rmse", f"{refit_moments} AS data"
        )
        .selectExpr(
            "*", f"{_ridge_fit_expr('data', 'reg_param', 'fit_intercept')} AS line"
        )
        .selectExpr(
            *SERIES_KEY, "reg_param", "fit_intercept", "line.*", "rmse", "data.n"
        )
    )


def predict(
    readings: DataFrame, models: DataFrame, metrics: Sequence[str] = CORE_METRICS
) -> DataFrame:
    """Apply each station's models to its reading, skipping metrics with no model or value."""
    observed = unpivot_metrics(readings, ["station_id"], metrics, observed="{}")
    return (
        observed.filter("observed IS NOT NULL")
        .join(models.select(*SERIES_KEY, "slope", "intercept"), SERIES_KEY)
        .selectExpr("*", "slope * observed + intercept AS prediction")
    )


def forecast(
    daily_df: DataFrame,
    reg_param: float,
    horizon_days: int,
    metrics: Sequence[str] = CORE_METRICS,
) -> DataFrame:
    """Fit models and forecast ``horizon_days`` ahead of each station's latest day."""
    latest_day_expr = (
        f"max_by((measure_date, {', '.join(metrics)}), measure_date) AS last_day"
    )
    latest_days = daily_df.groupBy("station_id").agg(*columns(latest_day_expr))
    latest_values = unpivot_metrics(
        latest_days,
        ["station_id"],
        metrics,
        forecast_date=f"date_add(last_day.measure_date, {int(horizon_days)})",
        last_value="last_day.{}",
    )
    return (
        fit(daily_df, reg_param, horizon_days, metrics)
        .join(latest_values, SERIES_KEY)
        .selectExpr(
            "* EXCEPT (rmse, last_value)", "slope * last_value + intercept AS forecast"
        )
    )


def build_holdout_report(
    daily_df: DataFrame,
    models: DataFrame,
    metrics: Sequence[str] = CORE_METRICS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the mean actual and predicted values on the test set for each station and metric.

    The models are linear, so the mean prediction equals the prediction for the mean. This allows
    joining them to one aggregated row per station instead of to every day.
    """
    actuals = (
        with_train_test_split(daily_df, seed=seed)
        .groupBy("station_id")
        .agg(
            *columns(
                "count_if(subset = 'test') AS test_days",
                *(
                    f"avg(if(subset = 'test', {metric}, NULL)) AS {metric}"
                    for metric in metrics
                ),
            )
        )
    )
    coefficient_exprs = (
        f"max(if(metric = '{metric}', {coefficient}, NULL)) AS {metric}_{coefficient}"
        for metric in metrics
        for coefficient in ("slope", "intercept")
    )
    coefficients = models.groupBy("station_id").agg(*columns(*coefficient_exprs))
    report_exprs = (
        expr
        for metric in metrics
        for expr in (
            metric,
            f"{metric}_slope * {metric} + {metric}_intercept AS {metric}_pred",
        )
    )
    return actuals.join(coefficients, "station_id", "left").selectExpr(
        "station_id", "test_days", *report_exprs
    )


def build_lagged_pairs(
    daily_df: DataFrame,
    horizon_days: int,
    metrics: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Pair each value ``x`` with the value ``y`` exactly ``horizon_days`` later, if both exist."""
    if horizon_days < 0:
        raise ValueError("the horizon cannot lie in the past")
    target_template = "{}"
    if horizon_days:
        offset = f"{int(horizon_days)} FOLLOWING"
        window = (
            "PARTITION BY station_id ORDER BY unix_date(measure_date) "
            f"RANGE BETWEEN {offset} AND {offset}"
        )
        daily_df = daily_df.selectExpr(
            "*", *(f"max({m}) OVER ({window}) AS later_{m}" for m in metrics)
        )
        target_template = "later_{}"
    pairs = unpivot_metrics(
        daily_df, ["station_id", *keep], metrics, x="{}", y=target_template
    )
    return pairs.filter("x IS NOT NULL AND y IS NOT NULL")


def _ridge_fit_expr(moments: str, reg_param: str, fit_intercept: str) -> str:
    """Build a SQL expression for the ridge ``(slope, intercept)`` fitted from ``moments``."""
    is_constant = " OR ".join(
        f"{moments}.max_{axis} - {moments}.min_{axis} < {CONSTANT_SERIES_TOLERANCE}"
        for axis in "xy"
    )
    penalty = f"try_divide({reg_param} * {moments}.var_x, sqrt({moments}.var_y))"
    # Without an intercept, use raw moments (about zero) instead of central moments.
    mean_offset = f"if({fit_intercept}, 0D, {moments}.mean_x)"
    slope = (
        f"if({is_constant}, 0D, try_divide({moments}.cov + {mean_offset} * {moments}.mean_y, "
        f"{moments}.var_x + {mean_offset} * {moments}.mean_x + {penalty}))"
    )
    intercept = (
        f"if({fit_intercept}, {moments}.mean_y - {slope} * {moments}.mean_x, 0D)"
    )
    return named_struct({"slope": slope, "intercept": intercept})


def _rmse(moments: str, model: str) -> str:
    """Build a SQL expression for the RMSE of ``model`` on the data summarised by ``moments``.

    Requires a ``var_change`` column holding the variance of y - x. The formula is expanded around
    y = x because slopes are often within 1e-9 of 1, where the standard expansion suffers from
    catastrophic cancellation.
    """
    slope_delta = f"(1 - {model}.slope)"
    residual_var = f"var_change + {slope_delta} * (2 * ({moments}.cov - {moments}.var_x) + {slope_delta} * {moments}.var_x)"
    bias = f"{moments}.mean_y - {moments}.mean_x + {slope_delta} * {moments}.mean_x - {model}.intercept"
    return f"sqrt(greatest({residual_var}, 0D) + pow({bias}, 2))"


def _pooled_moments_expr(a: str, b: str) -> str:
    """Build a SQL expression pooling the moments of two disjoint samples. Either may be null."""
    weight_b = f"({b}.n / ({a}.n + {b}.n))"

    def weighted_mean(field: str) -> str:
        return f"{a}.{field} + {weight_b} * ({b}.{field} - {a}.{field})"

    def between_group_cov(first_axis: str, second_axis: str) -> str:
        mean_diffs = (
            f"({b}.mean_{axis} - {a}.mean_{axis})" for axis in (first_axis, second_axis)
        )
        return f"{weight_b} * (1 - {weight_b}) * {' * '.join(mean_diffs)}"

    pooled = {
        "n": f"{a}.n + {b}.n",
        "mean_x": weighted_mean("mean_x"),
        "mean_y": weighted_mean("mean_y"),
        "var_x": f"{weighted_mean('var_x')} + {between_group_cov('x', 'x')}",
        "var_y": f"{weighted_mean('var_y')} + {between_group_cov('y', 'y')}",
        "cov": f"{weighted_mean('cov')} + {between_group_cov('x', 'y')}",
        **{f"min_{axis}": f"least({a}.min_{axis}, {b}.min_{axis})" for axis in "xy"},
        **{f"max_{axis}": f"greatest({a}.max_{axis}, {b}.max_{axis})" for axis in "xy"},
    }
    return f"if({a} IS NULL OR {b} IS NULL, coalesce({a}, {b}), {named_struct(pooled)})"
