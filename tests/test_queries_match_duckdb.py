"""Every named query with a DuckDB statement returns the same rows as that statement."""

import pytest

from lakeledger.plans import dataset, duckdb_sql

from compare import assert_same_rows

NAMES = duckdb_sql.query_names()


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_duckdb(spark, sf001, name):
    fn = getattr(dataset, name)
    assert_same_rows(fn(spark, sf001), sf001, duckdb_sql.statement(name))
