import random
import statistics
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from studbook.operators.distributions import exact_median, ks_distance, spearman
from studbook.operators.ranking import filter_max_rows, rank_by
from studbook.operators.rows import create_local_df
from studbook.operators.sampling import stratified_sample
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def values() -> list[tuple]:
    """Generate rows with ties, nulls, mixed signs, extremes and many values in one narrow range."""
    rng = random.Random(1)

    def generate_value() -> float | None:
        edge_case = rng.choice([0.0, 1e300, -1e300, float("inf")])
        return rng.choice(
            [None, 12.0, edge_case, rng.gauss(0, 50), 7 + rng.random() / 1e6]
        )

    return [(rng.choice(["a", "b", None]), generate_value()) for _ in range(600)]


@pytest.fixture
def table(spark, values):
    return create_local_df(spark, values, "g string, v double").repartition(5)


def group_values(values, group) -> list[float]:
    return [v for g, v in values if g == group and v is not None]


def test_rank_is_one_plus_count_of_greater_values(table, values):
    expected = [
        (
            g,
            v,
            (
                None
                if v is None
                else 1 + sum(other > v for other in group_values(values, g))
            ),
        )
        for g, v in values
    ]
    assert Counter(collect_sorted_rows(rank_by(table, "v", "rank", ["g"]))) == Counter(
        expected
    )
    expected_top = [row for row in expected if row[2] and row[2] <= 3]
    assert Counter(
        collect_sorted_rows(rank_by(table, "v", "rank", ["g"], top=3))
    ) == Counter(expected_top)


def test_filter_max_rows_keeps_all_ties(spark):
    df = create_local_df(spark, [(2,), (2,), (1,), (None,)], "v int")
    assert collect_sorted_rows(filter_max_rows(df, "v")) == [(2,), (2,)]
    assert filter_max_rows(df.where(F.isnull("v")), "v").isEmpty()


def test_median_is_exact(spark, table, values):
    expected = [
        (g, statistics.median(group_values(values, g))) for g in ("a", "b", None)
    ]
    assert collect_sorted_rows(exact_median(table, ["g"], "v", "median")) == expected
    even_count_df = create_local_df(spark, [(1.0,), (1.0,), (4.0,), (9.0,)], "v double")
    assert collect_sorted_rows(exact_median(even_count_df, [], "v", "median")) == [
        (2.5,)
    ]


def test_ks_distance(spark):
    counts = [("shifted", 1.0, 3, 0), ("shifted", 2.0, 1, 1), ("shifted", 3.0, 0, 1)]
    counts += [("same", 1.0, 1, 2), ("same", 2.0, 2, 4), ("empty", 1.0, 5, 0)]
    counts_df = create_local_df(spark, counts, "g string, v double, a long, b long")
    expected = [("empty", 5, 0, None), ("same", 3, 6, 0.0), ("shifted", 4, 2, 0.75)]
    assert collect_sorted_rows(ks_distance(counts_df, ["g"], "v", "a", "b")) == expected


def test_spearman_uses_average_rank_for_ties(spark):
    rng = random.Random(2)
    points = [
        (float(x := rng.randrange(9)), float(x + rng.randrange(7))) for _ in range(200)
    ]
    rows = [("tied", *point) for point in points] + [
        ("flat", 1.0, 1.0),
        ("flat", 1.0, 2.0),
    ]
    result_df = spearman(
        create_local_df(spark, rows, "g string, x double, y double"), ["g"], "x", "y"
    )
    rho = pd.DataFrame(points).rank().corr()[0][1]
    assert_same_rows(collect_sorted_rows(result_df), [("flat", None), ("tied", rho)])


def test_stratified_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    rows = (
        [("big", i) for i in range(200)] + [("big", -1)] * 100 + [(None, 1), (None, 1)]
    )
    df = create_local_df(spark, rows, "g string, v int")
    sample = collect_sorted_rows(stratified_sample(df, ["g"], 30))
    assert sample == collect_sorted_rows(
        stratified_sample(df.repartition(7), ["g"], 30)
    )
    strata = Counter((g, size, weight) for g, _, size, weight in sample)
    assert strata == {("big", 300, 10.0): 30, (None, 2, 1.0): 2}
    sample_counts = Counter(row[:2] for row in sample)
    assert sample_counts <= Counter(rows)
    assert sample_counts["big", -1] == 10


def test_stratified_sample_selects_rows_with_equal_probability(spark):
    stratum = [0, 1, 2, 3, 3]
    df = create_local_df(
        spark, [(g, v) for g in range(2000) for v in stratum], "g int, v int"
    )
    sample_counts = dict(
        collect_sorted_rows(stratified_sample(df, ["g"], 2).groupBy("v").count())
    )
    assert sample_counts == pytest.approx({0: 800, 1: 800, 2: 800, 3: 1600}, rel=0.1)
