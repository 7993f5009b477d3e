"""Test sketches on inputs that exceed their capacity and have more partitions than `LANES`."""

import pytest
from pyspark.sql import functions as F

from studbook.operators import sketches
from tests.comparing import collect_sorted_rows

N = 300_000


@pytest.fixture
def numbers(spark, configured, monkeypatch):
    monkeypatch.setattr(sketches, "LANES", 2)
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(0, N, numPartitions=6)


def test_hll_sketches_estimate_distinct_counts(numbers):
    sketches_df = sketches.build_hll_sketches(numbers.union(numbers), [], ["id"])
    estimate_df = sketches_df.select("n", F.hll_sketch_estimate("id"))
    assert collect_sorted_rows(estimate_df) == [(2 * N, pytest.approx(N, rel=0.03))]


def test_approximate_quantiles(numbers):
    values_df = numbers.select(
        F.lit("all").alias("group"), (F.col("id") / N).alias("value")
    )
    result = sketches.approximate_quantiles(
        values_df, ["group"], "value", [0.01, 0.5, 0.99]
    ).first()
    assert (result.n, result.quantiles) == (
        N,
        pytest.approx([0.01, 0.5, 0.99], abs=0.002),
    )


def test_finds_heavy_hitters_in_long_tailed_data(numbers):
    bucket = F.col("id") % 1000
    item = (
        F.when(bucket < 10, "on the cut")
        .when(bucket < 17, "below")
        .otherwise(F.bin("id"))
    )
    result_df = sketches.find_heavy_hitters(
        numbers.select(item.alias("item")), "item", min_share=0.01
    )
    assert collect_sorted_rows(result_df) == [
        ("on the cut", pytest.approx(N / 100, abs=N / 1000), N)
    ]
