"""Tests comparing each deterministic query with its DuckDB SQL equivalent on edge-case data."""

import pytest

from jobsift.queries.catalog import QUERIES
from jobsift.queries.sql import list_queries_with_sql
from tests.comparison import connect


@pytest.fixture(scope="module")
def results(run_ahead, rough_dir):
    return run_ahead(rough_dir)


def test_every_sql_statement_has_a_query_and_every_query_has_a_docstring():
    assert set(list_queries_with_sql()) <= set(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())
