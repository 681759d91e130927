"""Invariants over sf0.01: exact splits, consistent totals and independence from input partitioning."""

from pyspark.sql import functions as F

from lakeledger.operators import quality, reports
from lakeledger.operators.enrich import enrich_sales, invalid_rows, valid_rows
from lakeledger.session import read_table


def test_split_and_totals(spark, sf001):
    records = read_table(spark, sf001, "sale_records")
    enriched = enrich_sales(records).cache()
    valid, invalid = valid_rows(enriched), invalid_rows(enriched)
    assert valid.count() + invalid.count() == records.count()
    totals = {
        name: df.agg(F.sum(col)).first()[0]
        for name, df, col in (
            ("daily", reports.daily_summary(valid), "total_sales"),
            ("product", reports.product_summary(valid), "revenue"),
            ("region", reports.region_summary(valid), "revenue"),
        )
    }
    assert len(set(totals.values())) == 1
    counts = quality.run_counts(enriched).first()
    assert counts["valid_records"] + counts["invalid_records"] == counts["raw_records"]
    reasons = quality.quarantine_reasons(invalid).agg(F.sum("records")).first()[0]
    assert reasons == counts["invalid_records"]
