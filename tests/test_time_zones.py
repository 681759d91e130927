"""Dates of landing and modification times are UTC dates whatever the session time zone."""

import pytest

from lakeledger.plans import dataset, duckdb_sql

from compare import assert_same_rows


@pytest.mark.parametrize("name", ["late_arrival_summary", "assign_storage_tier", "late_revenue_restatement"])
def test_session_zone_does_not_move_dates(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(getattr(dataset, name)(spark, sf001), sf001, duckdb_sql.statement(name))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
