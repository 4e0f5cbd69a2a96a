"""Linear, logarithmic and robust (Huber) trend lines, fitted to the full dataset with aggregations."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    log10,
    regr_slope,
    sequence,
    try_divide,
    when,
)

from celscope import rules
from celscope.errors import ConvergenceError
from celscope.functions.features import fill_unknown
from celscope.functions.numeric import clip, round_for_comparison, grid_point
from celscope.operators.joins import add_group_aggregates
from celscope.operators.ordered import get_top_n_per_group
from celscope.operators.selection import filter_complete_cases
from celscope.schema import KEY
from celscope.sources.workspace import cached

MIN_TITLES_PER_TYPE = 10
HUBER_THRESHOLD = 0.5

_MAX_HUBER_PASSES = 200
_HUBER_TOLERANCE = 1e-11
# Candidate weights for the outliers' contribution to the Hessian. A weight of 1 gives an iteratively
# reweighted least squares step, which always descends; near 0 it gives a Newton step, which converges fast.
_OUTLIER_CURVATURES = (1e-9, 1e-6, 3e-5, 1e-3, 0.03, 1.0)


def fit_line(
    points: DataFrame,
    x: Column,
    y: Column,
    group_cols: Sequence[str] = (),
    figures: Sequence[Column] = (),
) -> DataFrame:
    """Fit a least-squares ``intercept`` and ``slope`` to ``n`` non-null points. Returns no row if x is constant."""
    slope = when(F.min(x) < F.max(x), regr_slope(y, x))
    fit = points.groupBy(*group_cols).agg(
        count("*").alias("n"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        slope.alias("slope"),
        *figures,
    )
    return fit.filter(col("slope").isNotNull())


def linear_trend(
    rows: DataFrame, x: str, y: str, points: int = rules.TREND_POINTS
) -> DataFrame:
    """Regress ``y`` on ``x`` and predict at evenly spaced points from the minimum to the maximum ``x``."""
    grid_x = grid_point(col("point"), col("lo"), col("hi"), max(points - 1, 1))
    grid = _build_prediction_grid(
        filter_complete_cases(rows, [x, y]), x, col(x), y, points
    )
    return grid.select("point", grid_x.alias(x), _evaluate_line(grid_x).alias(y))


def log_trend(
    rows: DataFrame, x: str, y: str, points: int = rules.TREND_POINTS
) -> DataFrame:
    """Regress ``y`` on log10 of positive ``x`` and predict at geometrically spaced points."""
    grid_x = col("lo") * F.pow(col("hi") / col("lo"), col("point") / max(points - 1, 1))
    grid = _build_prediction_grid(
        filter_complete_cases(rows, [y], positive=[x]), x, log10(x), y, points
    )
    return grid.select("point", grid_x.alias(x), _evaluate_line(log10(grid_x)).alias(y))


def find_trend_outperformers(
    selection: DataFrame, top_n: int = rules.TOP_N
) -> DataFrame:
    """Return the top titles per type by residual from that type's regression of score on log10 of members."""
    points = filter_complete_cases(selection, ["score"], positive=["members"]).select(
        KEY, fill_unknown("type").alias("type"), "score", "members"
    )
    fits = fit_line(points, log10("members"), col("score"), ["type"]).filter(
        col("n") >= MIN_TITLES_PER_TYPE
    )
    predictions = add_group_aggregates(points, fits, ["type"]).select(
        *points.columns, _evaluate_line(log10("members")).alias("expected_score")
    )
    return get_top_n_per_group(
        predictions,
        ["type"],
        [round_for_comparison(col("score") - col("expected_score")).desc()],
        KEY,
        top_n,
    )


def robust_log_trend(
    rows: DataFrame, x: str, y: str, threshold: float = HUBER_THRESHOLD
) -> DataFrame:
    """Regress ``y`` on log10 of positive ``x`` by minimising the Huber loss.

    Residuals beyond ``threshold`` are penalised linearly, which limits the influence of outliers. Returns
    one row with ``n``, ``intercept`` and ``slope``, or no rows if ``x`` is constant.
    """
    complete_df = filter_complete_cases(rows, [y], positive=[x])
    result = rows.sparkSession.range(1)
    with cached(complete_df.select(log10(x).alias("x"), col(y).alias("y"))) as points:
        n, x_varies, x_mean, y_median = points.selectExpr(
            "count(*)",
            "min(x) < max(x)",
            "avg(x)",
            "double(percentile_approx(y, 0.5, 100))",
        ).first()
        if x_varies:
            centred_intercept, slope = _minimise_huber(
                points.withColumn("x", col("x") - x_mean), [y_median, 0.0], threshold
            )
            intercept = centred_intercept - slope * x_mean
        else:
            result, intercept, slope = result.limit(0), 0.0, 0.0
    return result.select(lit(n).cast("bigint"), lit(intercept), lit(slope)).toDF(
        "n", "intercept", "slope"
    )


def _evaluate_line(x: Column) -> Column:
    return col("intercept") + col("slope") * x


def _build_prediction_grid(
    complete_df: DataFrame, x: str, regressor: Column, y: str, points: int
) -> DataFrame:
    if points < 1:
        raise ValueError("a trend line needs at least one point")
    fit = fit_line(
        complete_df,
        regressor,
        col(y),
        figures=[F.min(x).alias("lo"), F.max(x).alias("hi")],
    )
    return fit.withColumn("point", explode(sequence(lit(0), lit(points - 1))))


def _minimise_huber(
    points: DataFrame, coefs: list[float], threshold: float
) -> list[float]:
    """Minimise the Huber loss from ``coefs``. Each pass evaluates several candidate steps and takes the best."""
    best = _find_best_step(points, coefs, [np.zeros(2)], threshold)
    for _ in range(_MAX_HUBER_PASSES):
        inlier_hessian, outlier_hessian = np.reshape(best.inner, (2, 2)), np.reshape(
            best.outer, (2, 2)
        )
        steps = [
            np.linalg.lstsq(
                inlier_hessian + weight * outlier_hessian, best.pull, rcond=None
            )[0]
            for weight in _OUTLIER_CURVATURES
        ]
        if np.abs(steps[-1]).max() < _HUBER_TOLERANCE:
            return coefs
        best = _find_best_step(points, coefs, steps, threshold)
        if best.loss_change >= 0:
            return coefs
        coefs = np.add(coefs, best.step).tolist()
    raise ConvergenceError(
        f"the robust line did not settle in {_MAX_HUBER_PASSES} passes"
    )


def _find_best_step(
    points: DataFrame, coefs: list[float], steps: Sequence[np.ndarray], threshold: float
) -> Row:
    """Return the step that reduces the loss most, with the resulting negative gradient and inlier/outlier Hessians.

    Sums the per-point change in loss rather than the loss itself, which one extreme outlier could dominate.
    """
    x, prediction_delta = col("x"), col("move")
    old_residual = col("y") - (coefs[0] + coefs[1] * x)
    new_residual = old_residual - prediction_delta
    old_clipped, new_clipped = (
        clip(residual, -threshold, threshold)
        for residual in (old_residual, new_residual)
    )
    is_inlier = F.abs(new_residual) <= threshold

    def weighted_hessian(weight: Column) -> Column:
        off_diagonal = F.sum(weight * x)
        return array(F.sum(weight), off_diagonal, off_diagonal, F.sum(weight * x * x))

    return (
        points.withColumn("step", explode(lit(np.unique(steps, axis=0).tolist())))
        .withColumn("move", col("step")[0] + col("step")[1] * x)
        .groupBy("step")
        .agg(
            F.sum(
                (new_clipped - old_clipped)
                * (old_residual - (new_clipped + old_clipped) / 2)
                - new_clipped * prediction_delta
            ).alias("loss_change"),
            array(F.sum(new_clipped), F.sum(new_clipped * x)).alias("pull"),
            weighted_hessian(is_inlier.cast("double")).alias("inner"),
            weighted_hessian(
                when(is_inlier, 0.0).otherwise(try_divide(new_clipped, new_residual))
            ).alias("outer"),
        )
        .orderBy("loss_change", "step")
        .first()
    )
