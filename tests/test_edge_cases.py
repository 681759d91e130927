"""Operators on the hand-built edge rows, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from lakeledger.operators import quality, reports
from lakeledger.operators.enrich import enrich_sales, invalid_rows, valid_rows

from fixtures import AS_OF, YEAR, edge_records

RUN_TS = dt.datetime(2024, 3, 31, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def enriched(spark):
    return enrich_sales(edge_records(spark), RUN_TS).cache()


@pytest.fixture(scope="module")
def valid(enriched):
    return valid_rows(enriched).cache()


def ids(df):
    return sorted((r["sale_id"] or "") + "/" + str(r["sale_date"]) for r in df.collect())


def test_split_is_exact(enriched, valid):
    assert valid.count() == 8
    bad = invalid_rows(enriched).collect()
    assert sorted(str(r["sale_id"]) for r in bad) == ["None", "X08", "X09", "X10"]
    assert enriched.filter("is_valid is null").count() == 0


def test_profit_and_segment(enriched, valid):
    profits = {(r["sale_id"], r["total_amount"]): r["profit_margin"] for r in enriched.collect()}
    assert profits[("X06", Decimal("50.30"))] == Decimal("7.55")
    assert profits[("X08", None)] == Decimal("0.00")
    assert profits[("X10", Decimal("-70.00"))] == Decimal("0.00")
    seg = {r["customer_segment"]: r["n"] for r in valid.groupBy("customer_segment").count().withColumnRenamed("count", "n").collect()}
    assert seg == {"Premium": 1, "Standard": 2, "Basic": 5}


def test_date_names(enriched):
    row = enriched.filter("sale_id = 'X03'").first()
    assert (row["month_name"], row["quarter"], row["day_of_week"]) == ("March", 1, "Sunday")
    row = enriched.filter("sale_id = 'X07'").first()
    assert (row["month_name"], row["quarter"], row["day_of_week"]) == (None, None, None)


def test_trailing_days(valid):
    got = sorted(r["sale_id"] for r in reports.trailing_days(valid, 30, AS_OF).collect())
    assert got == ["X02", "X03", "X05", "X06", "X06"]


def test_week_start(valid):
    weeks = {r["week_start"]: r["total_orders"] for r in reports.weekly_sales(valid, 90, AS_OF).collect()}
    assert weeks[dt.date(2024, 3, 25)] == 1


def test_completeness(enriched, valid):
    assert tuple(quality.completeness(valid).first()) == (8, 8, 8, 7)
    assert tuple(quality.completeness(enriched).first()) == (12, 11, 9, 11)


def test_duplicate_ids(enriched):
    assert [tuple(r) for r in quality.duplicate_ids(enriched).collect()] == [("X06", 2)]


def test_regional_growth(valid):
    rows = reports.regional_growth(valid).filter("region = 'US-East' and month = 3").collect()
    assert rows[0]["prev_month_revenue"] == Decimal("1000.00")
    assert rows[0]["growth_percentage"] == pytest.approx(49.999)


def test_regional_product_rank(valid):
    ranks = {
        r["product_name"]: r["regional_rank"]
        for r in reports.regional_product_rank(valid, YEAR).filter("region = 'US-West'").collect()
    }
    assert ranks == {"Phone": 1, "Tablet": 1, "Mouse": 3, "Speaker": 4}


def test_high_value_orders(valid):
    assert [r["sale_id"] for r in reports.high_value_orders(valid).collect()] == ["X01"]


def test_consistency_checks(valid):
    got = {r["check_type"]: r["issue_count"] for r in quality.consistency_checks(valid, AS_OF).collect()}
    assert got == {"Invalid amounts": 1, "Future dates": 1}


def test_data_quality_report(spark):
    got = {r["check_name"]: r["issue_count"] for r in quality.data_quality_report(edge_records(spark), AS_OF).collect()}
    assert got == {
        "missing_sale_id": 1,
        "bad_amount": 3,
        "missing_date": 1,
        "duplicate_id_rows": 2,
        "amount_mismatch": 3,
        "future_date": 1,
        "repeated_rows": 0,
    }


def test_quarantine_reasons(enriched):
    got = {r["reason"]: r["records"] for r in quality.quarantine_reasons(invalid_rows(enriched)).collect()}
    assert got == {"missing_id": 1, "missing_amount": 1, "non_positive_amount": 2}


def test_run_counts_on_empty_input(spark, enriched):
    assert tuple(quality.run_counts(enriched.limit(0)).first()) == (0, 0, 0)
