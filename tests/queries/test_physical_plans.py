"""Check physical plans for performance problems that would not show up on small datasets."""

import re

import pytest
from pyspark.sql import functions as F
from studbook.plans import marts
from studbook.queries.registry import QUERIES
from studbook.queries.shared import breed_history, current_breeds
from studbook.sources.inputs import API_RESPONSES, BREED_RECORDS, RAW_FILES
from tests.comparing import executed_plan


@pytest.fixture
def plan_of(configured):
    def get_final_plan(df) -> str:
        no_truncation_config = {"spark.sql.maxMetadataStringLength": "9999"}
        with configured(
            no_truncation_config | {"spark.sql.debug.maxToStringFields": "999"}
        ):
            return executed_plan(df).split("== Initial Plan ==")[0]

    return get_final_plan


def test_weight_mart_prunes_columns_pushes_down_date_filter_and_parses_once(
    spark, odd_data, plan_of
):
    plan = plan_of(marts.weight_distribution(current_breeds(spark, str(odd_data))))
    assert (
        "struct<life_span:string,weight:struct<metric:string>,source_file:string>"
        in plan
    )
    assert "StringContains(source_file,run_date=2026-03-09)" in plan
    assert plan.count("regexp_extract_all") == 1
    assert "partial_count" in plan and "Python" not in plan


def test_staging_codegen_methods_stay_below_jit_size_limit(spark, odd_data, capsys):
    current_breeds(spark, str(odd_data)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_ranking_does_not_shuffle_breeds(spark, odd_data, plan_of):
    plan = plan_of(marts.longest_lived_ranking(current_breeds(spark, str(odd_data))))
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan


def test_filter_on_staged_history_is_pushed_down_to_scan(spark, odd_data, plan_of):
    filtered_df = breed_history(spark, str(odd_data)).filter(
        F.col("source_file") == "loose"
    )
    assert "EqualTo(source_file,loose)" in plan_of(filtered_df)


@pytest.mark.parametrize(
    "name", ["stage_breeds", "longest_lived_ranking", "reconcile_breed_keys"]
)
def test_history_is_scanned_at_most_twice(spark, data_root, name):
    records_df = BREED_RECORDS.read(spark, str(data_root / "sf0.001"))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    QUERIES[name](
        spark, {"breed_records": records_df.mapInArrow(count_rows, records_df.schema)}
    ).collect()
    assert rows_read.value <= 2 * records_df.count()
