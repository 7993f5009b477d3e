"""Helpers for comparing Spark results with each other and with SQL definitions."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from studbook.operators.rows import create_local_df
from studbook.queries.definitions import sql_definition

INPUT_TABLES = ["breed_records", "raw_files", "api_responses", "allowed_values"]

SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def _row_sort_key(row: tuple) -> list:
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_row_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_definition(
    name: str, data_dir: Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a SQL definition in DuckDB and return its schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = data_dir / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM '{files}'")
        result = connection.sql(sql_definition(name))
        types = [
            SQL_TYPES.get(str(sql_type), str(sql_type).lower())
            for sql_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_definition(result: DataFrame, name: str, data_dir: Path) -> None:
    expected_dtypes, expected_rows = run_definition(name, data_dir)
    assert result.dtypes == expected_dtypes
    assert_same_rows(collect_sorted_rows(result), expected_rows)


def apply_column_function(
    spark: SparkSession, function: Callable, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(df["value"])).collect()]


def assert_maps(
    spark: SparkSession, function: Callable, cases: dict, data_type: str = "string"
) -> None:
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def with_read_count(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator counting rows read from it by any plan."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_rows(df: DataFrame, column: str | None = None) -> int:
    """Count the rows the final plan shuffles, optionally only in shuffles containing ``column``."""

    def count_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        is_matching_exchange = (
            node.nodeName() == "Exchange"
            and (column or "") in node.schema().catalogString()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_matching_exchange
            else 0
        )
        return records_written + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return count_shuffle_records(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )
