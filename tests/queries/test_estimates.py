"""Check approximate queries and samples against exact statistics from the same data."""

import pandas as pd
import pytest

from studbook.plans.marts import HEIGHT, LIFE_SPAN
from studbook.queries import catalogue, profiling, traits
from tests.comparing import run_definition


@pytest.fixture(scope="module", params=["catalogue", "odd rows"])
def data_dir(request, data_root, odd_data):
    return data_root / "sf0.01" if request.param == "catalogue" else odd_data


@pytest.fixture(scope="module")
def history(data_dir) -> pd.DataFrame:
    columns, rows = run_definition("history_with_traits", data_dir)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, history):
    result_pdf = profiling.approx_measure_quantiles(spark, str(data_dir)).toPandas()
    counts = history.groupby("run_date")[result_pdf.measure_name.unique()].count()
    assert len(result_pdf) == 7 * (counts > 0).sum().sum()
    for (day, measure), quantiles in result_pdf.groupby(["run_date", "measure_name"]):
        values = history[measure][history.run_date == day].dropna()
        assert quantiles.sort_values("pct").quantile_value.is_monotonic_increasing
        for row in quantiles.itertuples():
            assert row.n_values == len(values) and (values == row.quantile_value).any()
            assert (values < row.quantile_value).sum() <= (row.pct + 0.5) / 100 * len(
                values
            ) + 1
            assert (values <= row.quantile_value).sum() >= (row.pct - 0.5) / 100 * len(
                values
            ) - 1


def test_distinct_counts_are_within_three_percent(spark, data_dir, history):
    estimates = profiling.approx_distinct_breeds(spark, str(data_dir)).collect()
    assert {row.run_date: row.n_records for row in estimates} == dict(
        history.run_date.value_counts()
    )
    for row in estimates:
        date_masks = history.run_date == row.run_date, history.run_date <= row.run_date
        exact_counts = [
            history[c][mask].nunique()
            for mask in date_masks
            for c in ("breed_id", "breed_name")
        ]
        assert list(row[2:]) == pytest.approx(exact_counts, rel=0.03)


def test_frequent_traits_have_no_false_negatives(spark, data_dir, history):
    exact_counts = history.traits.explode().value_counts()
    shares = exact_counts / exact_counts.sum()
    result_pdf = (
        traits.approx_frequent_traits(spark, str(data_dir))
        .toPandas()
        .set_index("trait_key")
    )
    required, allowed = (
        set(shares.index[shares >= min_share]) for min_share in (0.01, 0.008)
    )
    assert required <= set(result_pdf.index) <= allowed
    assert (result_pdf.total_mentions == exact_counts.sum()).all()
    assert (
        result_pdf.est_mentions - exact_counts[result_pdf.index]
    ).abs().max() <= 0.001 * exact_counts.sum()


def test_sample_is_representative_of_each_weight_class(spark, data_dir, history):
    latest_snapshot = history[history.run_date == history.run_date.max()].dropna(
        subset=[HEIGHT, LIFE_SPAN]
    )
    sample = (
        catalogue.scatter_sample(spark, str(data_dir))
        .toPandas()
        .fillna({"weight_class": ""})
    )
    for weight_class, stratum in latest_snapshot.fillna({"weight_class": ""}).groupby(
        "weight_class"
    ):
        stratum_sample = sample[sample.weight_class == weight_class]
        assert len(stratum_sample) == min(100, len(stratum))
        assert stratum_sample.sample_weight.sum() == pytest.approx(len(stratum))
        for measure in (HEIGHT, LIFE_SPAN):
            error = abs(stratum_sample[measure].mean() - stratum[measure].mean())
            assert error <= stratum[measure].std(ddof=0) / 2 + 1e-9
