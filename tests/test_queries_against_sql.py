"""Every query with a SQL equivalent returns exactly the same rows as DuckDB."""

import pytest

from tests.support import assert_matches_sql
from tidewire.queries.index import QUERIES, sql_of

STATED_IN_SQL = [name for name in QUERIES if sql_of(name)]


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_matches_sql_on_realistic_feed(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), sql_of(name), data_dir)


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_matches_sql_on_edge_cases_with_hot_key_splitting_and_no_broadcast(
    strained, awkward_dir, name
):
    assert_matches_sql(QUERIES[name](strained, awkward_dir), sql_of(name), awkward_dir)
