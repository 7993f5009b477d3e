import itertools

import pytest
from pyspark.sql import functions as F

from studbook.operators.joins import (
    broadcast_if_small,
    join_lookup,
    find_unmatched_keys,
)
from studbook.operators.rows import (
    count_differing_rows,
    flatten_structs,
    repeat_rows,
    create_local_df,
    sort_with_tiebreaker,
)
from tests.comparing import executed_plan, collect_sorted_rows, shuffled_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_null_struct_flattens_to_null_columns(spark):
    flattened_df = flatten_structs(
        create_local_df(spark, [(None, 1)], "s struct<a: int, b: int>, c int")
    )
    assert flattened_df.first().asDict() == {"s_a": None, "s_b": None, "c": 1}


def test_repeat_rows_distributes_hot_key_across_partitions(spark):
    counts_df = create_local_df(
        spark, [("hot", 1001), ("one", 1), ("none", 0)], "key string, n long"
    )
    repeated_df = repeat_rows(counts_df, "n", chunk=10)
    assert collect_sorted_rows(repeated_df.groupBy("key").count()) == [
        ("hot", 1001),
        ("one", 1),
    ]
    assert (
        max_partition_size(repeated_df) < 1001
        or spark.sparkContext.defaultParallelism == 1
    )


def test_sort_distributes_ties_across_partitions(spark, configured):
    df = spark.range(8000).select((F.col("id") > 10).alias("key"))
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sorted_df = sort_with_tiebreaker(df, F.desc("key")).withColumn(
            "task", F.spark_partition_id()
        )
        result = sorted_df.collect()
    assert [row.key for row in result] == [True] * 7989 + [False] * 11
    assert len({row.task for row in result}) == 8


def test_row_diff_counts_duplicates_and_is_null_safe(spark):
    left_df = create_local_df(
        spark, [(1, None), (1, None), (2, 2), (None, 3)], "a int, b int"
    )
    right_df = create_local_df(spark, [(1, None), (2, 2), (3, None)], "a int, b int")
    assert collect_sorted_rows(count_differing_rows(left_df, right_df)) == [(3,)]
    assert collect_sorted_rows(count_differing_rows(left_df, left_df)) == [(0,)]


def test_equal_tables_are_compared_without_shuffling_rows(spark):
    df = spark.range(1000)
    diff_df = count_differing_rows(df, df.selectExpr("999 - id id"))
    assert shuffled_rows(diff_df) == 0
    assert (diff_df.dtypes, collect_sorted_rows(diff_df)) == (
        [("differing_rows", "bigint")],
        [(0,)],
    )


@pytest.mark.parametrize(
    "left, right, expected",
    [
        ([], [], 0),
        ([None], [], 1),
        ([None, 1, 1], [1, None, 1], 0),
        ([1, 1], [2, 2], 4),
        ([1, 4], [2, 3], 4),
        ([1, 1, 2], [1, 2, 2], 2),
    ],
)
def test_row_differences_do_not_cancel_out(spark, left, right, expected):
    input_dfs = (
        create_local_df(spark, [(value,) for value in side], "a int")
        for side in (left, right)
    )
    assert collect_sorted_rows(count_differing_rows(*input_dfs)) == [(expected,)]


def test_join_lookup_matches_null_keys(spark):
    df = create_local_df(spark, [(None,), (1,), (2,)], "key int")
    lookup_df = create_local_df(
        spark, [(None, "none"), (1, "one")], "key int, name string"
    )
    assert collect_sorted_rows(join_lookup(df, lookup_df, ["key"])) == [
        (1, "one"),
        (None, "none"),
    ]


def test_joining_counts_back_to_source_uses_skew_join_for_hot_key(spark, configured):
    key = F.when(F.col("id") % 3 > 0, F.col("id")).when(F.col("id") > 0, 0)
    df = spark.range(0, 90_000, numPartitions=8).select(
        key.alias("key"), F.md5(F.bin("id"))
    )
    skew_config = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with configured(NO_BROADCAST | skew_config):
        assert "skew=true" in executed_plan(
            join_lookup(df, df.groupBy("key").count(), ["key"])
        )


def test_lookup_is_broadcast_only_within_row_limit(spark, configured):
    def get_join_plan(max_rows: int) -> str:
        lookup_df = broadcast_if_small(spark.range(10), max_rows)
        return executed_plan(join_lookup(spark.range(100), lookup_df, ["id"]))

    with configured(NO_BROADCAST):
        assert "Broadcast" in get_join_plan(max_rows=10)
        assert "Broadcast" not in get_join_plan(max_rows=9)


def test_unmatched_keys_follow_sql_not_in_semantics(spark):
    key_lists = [[], [1], [1, 1, 2], [2, 3], [None, 1, 4]]
    cases = dict(enumerate(itertools.product(key_lists, key_lists)))
    rows, expected = [], set()
    for case, (left, right) in cases.items():
        for keys, other_keys, is_left in ((left, right, True), (right, left, False)):
            rows += [(case, key, is_left) for key in keys]
            if None not in other_keys:
                unmatched = set(keys) - set(other_keys) - {None}
                expected |= {(case, key, is_left, keys.count(key)) for key in unmatched}
    keys_df = create_local_df(spark, rows, "case int, key int, is_left boolean")
    assert collect_sorted_rows(find_unmatched_keys(keys_df, "key", ["case"])) == sorted(
        expected
    )
