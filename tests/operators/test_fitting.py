import numpy as np
import pytest
from pyspark.sql import functions as F

from studbook.operators.convergence import NotConvergedError
from studbook.operators.huber import fit_huber_line
from studbook.operators.kmeans import refine_clusters
from studbook.operators.rows import create_local_df
from tests.comparing import collect_sorted_rows

LIMIT = 1.5


def mean_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= LIMIT,
        abs_residuals**2 / 2,
        LIMIT * (abs_residuals - LIMIT / 2),
    ).mean()


def minimize_convex(objective, low: float, high: float) -> float:
    for _ in range(110):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (low, right) if objective(left) < objective(right) else (left, high)
    return objective(low)


def min_mean_loss(x: np.ndarray, y: np.ndarray) -> float:
    def min_loss_for_slope(slope: float) -> float:
        residuals = y - slope * x
        return minimize_convex(
            lambda intercept: mean_loss(residuals - intercept),
            residuals.min(),
            residuals.max(),
        )

    return minimize_convex(min_loss_for_slope, -1e4, 1e4)


def edge_case_points(case: str) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(6)
    x = rng.uniform(20, 80, 60).round()
    y = 18 - x / 10 + rng.normal(0, 1, 60)
    match case:
        case "mistyped life spans":
            y[:15] = 1200
        case "mistyped heights":
            x[:2] = 5e6, 700
        case "no small residuals":
            y = rng.normal(0, 3000, 60)
        case "perfect line":
            y = 3 + x / 4
    return x, y


@pytest.mark.parametrize(
    "case",
    ["mistyped life spans", "mistyped heights", "no small residuals", "perfect line"],
)
def test_huber_fit_reaches_minimum_loss(spark, case):
    x, y = edge_case_points(case)
    fit = fit_huber_line(
        create_local_df(spark, list(zip(x, y)), "x double, y double"), "x", "y", LIMIT
    )
    assert fit.mean_loss == pytest.approx(
        mean_loss(y - fit.intercept - fit.slope * x), abs=1e-9
    )
    assert fit.mean_loss <= min_mean_loss(x, y) * (1 + 1e-7) + 1e-13


def test_huber_fit_is_undefined_for_constant_x(spark):
    points = create_local_df(spark, [(0.1, 1.0), (0.1, 2.0)], "x double, y double")
    assert fit_huber_line(points, "x", "y", LIMIT) == (2, None, None, None)


@pytest.mark.parametrize("n_distinct", [1, 3, 5])
def test_assigns_one_cluster_per_point_with_at_most_k_distinct_points(
    spark, n_distinct
):
    rows = [(0.1 * (i // 2), 0.7 * i, 3) for i in range(n_distinct)]
    points = create_local_df(spark, rows, "x double, y double, count long")
    cluster = refine_clusters(points, start=F.lit("all"), k=5, tolerance=0.01)
    assert collect_sorted_rows(points.select("y", cluster)) == [
        (0.7 * i, i + 1) for i in range(n_distinct)
    ]


def test_raises_when_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr("studbook.operators.convergence.MAX_PASSES", 1)
    points = spark.range(30).selectExpr("double(id) x", "pow(id, 3) y", "1 count")
    with pytest.raises(NotConvergedError):
        fit_huber_line(points, "x", "y", limit=1.0)
    with pytest.raises(NotConvergedError):
        refine_clusters(points, F.col("x") % 2, k=2, tolerance=0.01)
