"""Simple linear regression with Huber loss.

MLlib's Huber regression estimates its own scale, so it cannot use a fixed threshold between small
and large residuals. Here each iteration scores several candidate lines in a single aggregation
over the distinct points, and only the sums are collected to the driver.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from studbook.functions.statistics import slope
from studbook.operators.convergence import iterate_until_converged
from studbook.session import checkpointed

RELATIVE_TOLERANCE = 1e-10

# Weight of the large residuals in the Hessian of each candidate step. A weight of 1 gives the
# reweighted least squares step, which always descends. Near 0 it gives the Newton step, which
# completes convergence.
DAMPINGS = [4.0**-power for power in (0, 1, 2, 3, 4, 5, 6, 8, 10, 15)]


class HuberFit(NamedTuple):
    """Fitted coefficients and mean loss. Only ``n_points`` is set if no line can be fitted."""

    n_points: int
    slope: float | None = None
    intercept: float | None = None
    mean_loss: float | None = None


def fit_huber_line(pairs: DataFrame, x: str, y: str, limit: float) -> HuberFit:
    """Regress ``y`` on ``x``, with quadratic loss for residuals up to ``limit`` and linear beyond.

    No line is fitted unless ``x`` has at least two distinct values.
    """
    points = checkpointed(
        pairs.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).count()
    )
    stats = points.agg(
        F.zeroifnull(F.sum("count")).alias("n"),
        F.percentile_approx("x", 0.5).alias("x"),
        F.percentile_approx("y", 0.5).alias("y"),
        slope("x", "y").alias("slope"),
    ).first()
    if stats.slope is None:
        return HuberFit(stats.n)

    centred = points.withColumn("x", F.col("x") - stats.x)
    best = _select_best_line(centred, {(stats.y, 0.0), (stats.y, stats.slope)}, limit)
    for _ in iterate_until_converged("the robust line"):
        previous = best
        best = _select_best_line(centred, _generate_candidate_lines(best), limit)
        if (
            previous.loss - best.loss
            <= RELATIVE_TOLERANCE * best.loss + 1e-15 * stats.n
        ):
            break
    return HuberFit(
        stats.n, best.slope, best.level - best.slope * stats.x, best.loss / stats.n
    )


def _select_best_line(
    points: DataFrame, lines: set[tuple[float, float]], limit: float
) -> Row:
    """Return the ``(level, slope)`` with the lowest loss and the sums needed for the next step."""
    levels, slopes = (F.lit(list(values)) for values in zip(*lines))
    candidates = points.select(
        "*", F.inline(F.arrays_zip(levels, slopes)).alias("level", "slope")
    )
    x, count = F.col("x"), F.col("count")
    residual = F.col("y") - F.col("level") - F.col("slope") * x
    clipped = F.greatest(F.least(residual, F.lit(limit)), F.lit(-limit))
    is_inlier = F.abs(residual) <= limit
    weights = {
        "pull": count * clipped,
        "small": F.when(is_inlier, count).otherwise(0.0),
        "large": F.when(is_inlier, 0.0).otherwise(count * limit / F.abs(residual)),
    }
    scores = candidates.groupBy("level", "slope").agg(
        F.sum(count * clipped * (residual - clipped / 2)).alias("loss"),
        *(
            F.array(F.sum(w), F.sum(w * x), F.sum(w * x * x)).alias(n)
            for n, w in weights.items()
        ),
    )
    return min(
        scores.collect(), key=lambda score: (score.loss, score.level, score.slope)
    )


def _generate_candidate_lines(line: Row) -> set[tuple[float, float]]:
    candidates = {(line.level, line.slope)}
    for damping in DAMPINGS:
        w, wx, wxx = (
            inlier + damping * outlier
            for inlier, outlier in zip(line.small, line.large)
        )
        if (determinant := w * wxx - wx * wx) > 0:
            level_step = (wxx * line.pull[0] - wx * line.pull[1]) / determinant
            slope_step = (w * line.pull[1] - wx * line.pull[0]) / determinant
            candidates.add((line.level + level_step, line.slope + slope_step))
    return candidates
