"""Tests that each query with a SQL definition returns the same result as that definition."""

import pytest

from tests.support import assert_matches_definition
from topicworks.catalog import QUERIES
from topicworks.definitions import sql_definition

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_definition(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, sample_data, name):
    assert assert_matches_definition(spark, QUERIES[name], sample_data) > 0


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_hot_keys(spark, awkward_data, name):
    assert assert_matches_definition(spark, QUERIES[name], awkward_data) > 0
