"""Queries whose result no SQL statement fixes, checked against exact counterparts at sf0.01."""

from collections import Counter

from pyspark.sql import functions as F

from lakeledger.operators import reports
from lakeledger.plans import dataset
from lakeledger.schema import SALE_FIELDS
from lakeledger.session import read_table
from lakeledger.sources import raw_zone


def test_approx_weekly_sales_within_five_percent(spark, sf001):
    valid = dataset.valid_sales(spark, sf001)
    exact = {r["week_start"]: r for r in reports.weekly_sales(valid, 100_000, "2100-01-01").collect()}
    approx = dataset.approx_weekly_sales(spark, sf001).collect()
    assert {r["week_start"] for r in approx} == set(exact)
    for r in approx:
        e = exact[r["week_start"]]
        assert (r["total_orders"], r["weekly_revenue"], r["avg_order_value"]) == (
            e["total_orders"], e["weekly_revenue"], e["avg_order_value"]
        )
        for col in ("unique_customers", "products_sold"):
            assert abs(r[col] - e[col]) <= 0.05 * e[col], (r["week_start"], col, r[col], e[col])


def test_preview_rows_are_valid_sales(spark, sf001):
    cols = ["sale_id", "product_name", "total_amount", "region", "sale_date"]
    rows = Counter(map(tuple, dataset.preview_sales(spark, sf001).collect()))
    assert sum(rows.values()) == 5
    valid = Counter(map(tuple, dataset.valid_sales(spark, sf001).select(*cols).collect()))
    assert all(valid[r] >= n for r, n in rows.items())


def test_csv_copies_agree_with_json_except_reported_pairs(spark, sf001):
    lines = read_table(spark, sf001, "raw_lines")
    stem = F.regexp_extract("source_path", r"([^/]*)\.[^./]*$", 1)
    js = raw_zone.read_raw_json(lines).filter(F.col("corrupt_record").isNull())
    cs = raw_zone.read_raw_csv(lines)
    js_rows = Counter(map(tuple, js.select(stem.alias("stem"), *SALE_FIELDS).collect()))
    cs_rows = Counter(map(tuple, cs.select(stem.alias("stem"), *SALE_FIELDS).collect()))
    report = raw_zone.json_csv_reconciliation(lines).collect()
    malformed = raw_zone.malformed_lines(lines).count()
    assert sum((cs_rows - js_rows).values()) == sum(r["csv_only"] for r in report)
    assert sum((js_rows - cs_rows).values()) + malformed == sum(r["json_only"] for r in report)
    assert sum(js_rows.values()) > 1000
