import pyarrow.parquet as pq

from studbook.queries.streams import stream_quality_counters
from studbook.sources.inputs import BREED_RECORDS
from tests.comparing import collect_sorted_rows
from tests.samples import add_rows, breed, make_landing_records


def test_batch_aggregation_limits_rows_per_task(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("studbook.operators.grouping.ROWS_PER_TASK", 100)
    add_rows(
        tmp_path,
        BREED_RECORDS,
        make_landing_records("1", *map(breed, [*range(1500), *[0] * 500, None])),
    )
    failed_checks_df = stream_quality_counters(spark, str(tmp_path), warehouse).filter(
        "status = 'fail'"
    )
    expected = [("null_id", 2001, 1), ("repeated_id", 2001, 1)]
    assert (
        collect_sorted_rows(failed_checks_df, "check_name", "n_rows", "failures")
        == expected
    )
    part_files = tmp_path.glob("warehouse/**/live_id_tallies/**/*.parquet")
    assert max(pq.read_metadata(path).num_rows for path in part_files) <= 120
