"""Check each exact query's column names, types and rows against its SQL definition."""

import pytest

from studbook.queries.definitions import has_definition
from studbook.queries.registry import QUERIES
from tests.comparing import assert_matches_definition

QUERIES_WITH_SQL = [name for name in QUERIES if has_definition(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_catalogue_data(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    assert_matches_definition(QUERIES[name](spark, str(data_dir)), name, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases(spark, odd_data, name):
    assert_matches_definition(QUERIES[name](spark, str(odd_data)), name, odd_data)
