import pytest

from studbook.operators.joins import BloomKeyFilter
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize("n_words, most_possible", [(1, 1000), (1000, 110)])
def test_no_false_negatives_or_lost_rows_even_when_saturated(
    spark, n_words, most_possible
):
    df = spark.range(1000).selectExpr("nullif(id, 0) key")
    lookup_df = df.filter("key is null or key < 100")
    bloom_filter = BloomKeyFilter(lookup_df, ["key"], n_words)
    candidates = collect_sorted_rows(bloom_filter.possible(df))
    assert (
        set(collect_sorted_rows(lookup_df)) <= set(candidates)
        and len(candidates) <= most_possible
    )
    assert collect_sorted_rows(
        bloom_filter.possible(df).union(bloom_filter.excluded(df))
    ) == collect_sorted_rows(df)


def test_flag_distinguishes_bloom_matches_from_extra_predicate_matches(spark):
    df = spark.range(5).selectExpr("id key")
    filtered_df = BloomKeyFilter(df.filter("key < 2"), ["key"]).possible(
        df, also=df.key.isin(1, 4)
    )
    assert collect_sorted_rows(filtered_df) == [(0, True), (1, True), (4, False)]
