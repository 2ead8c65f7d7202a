"""Tests that each query expressible in SQL matches its reference SQL on typical and edge case data."""

import pytest

from homeworth.queries import (
    analysis,
    blending,
    features,
    ingestion,
    profiling,
    splits,
    streams,
)
from homeworth.queries.sql import load_sql_statements
from tests.helpers import assert_matches_sql

QUERIES = {
    name: getattr(module, name)
    for module in (ingestion, profiling, features, analysis, splits, blending, streams)
    for name in load_sql_statements()
    if hasattr(module, name)
}


def test_every_sql_statement_has_matching_query():
    assert QUERIES.keys() == load_sql_statements().keys()


@pytest.mark.slow
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_typical_data(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_large_table_code_paths_match_sql_on_edge_case_data(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)
