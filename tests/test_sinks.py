"""Landing files, summaries and the warehouse table (records made up for the test)."""

import os
import tempfile
import uuid

from pyspark.sql import functions as F

from lakeledger.operators.enrich import enrich_sales, valid_rows
from lakeledger.schema import FACT_TABLE_COLUMNS, RAW_SALE_SCHEMA
from lakeledger.sources import warehouse

ODD_ROWS = [
    ("A1", " spaced ", 'quote "q", comma', 1, 2.5, 2.5, "Ünïcode", None, "2024-01-01", "2024-01-01T10:00:00.123456", 2024, 1, 5),
    ("A1", " spaced ", 'quote "q", comma', 1, 2.5, 2.5, "Ünïcode", None, "2024-01-01", "2024-01-01T10:00:00.123456", 2024, 1, 5),
    (None, None, None, None, None, None, None, None, None, None, 2024, 12, 31),
    ("A3", "x" * 60, "p", 3, 1.1, 3.3, "r", "Cash", "2024-13-01", "bad", 2025, 2, 1),
    ("", "two\nlines", 'a "b"\r\nc,', 1, 1.0, 1.0, "", None, "", "\\", 2025, 2, 2),
]


def test_fact_table_rejects_long_rows_whole(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    name = f"fact_{uuid.uuid4().hex[:8]}"
    warehouse.create_fact_table(spark, name, location=f"{root}/{name}", buckets=4)
    warehouse.create_fact_table(spark, name, location=f"{root}/{name}", buckets=4)
    valid = valid_rows(enrich_sales(spark.createDataFrame(ODD_ROWS, RAW_SALE_SCHEMA)))
    rejected = warehouse.load_fact_table(valid, name)
    assert [r["customer_id"] for r in rejected.collect()] == ["x" * 60]
    table = spark.table(name)
    assert table.columns == FACT_TABLE_COLUMNS
    # Empty text is an id like any other.
    assert sorted(r["sale_id"] for r in table.collect()) == sorted(r["sale_id"] for r in valid.collect() if r["customer_id"] != "x" * 60)
    detail = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert "sale_date" in detail.get("Bucket Columns", "") and "region" in detail.get("Sort Columns", "")


def test_a_large_date_is_written_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "ROWS_PER_BUCKET", 10)
    name = f"fact_{uuid.uuid4().hex[:8]}"
    row = spark.createDataFrame(ODD_ROWS, RAW_SALE_SCHEMA).filter("sale_date is not null and total_amount > 0 and length(customer_id) < 50").limit(1)
    many = row.crossJoin(spark.range(60)).withColumn("sale_id", F.col("id").cast("string")).drop("id")
    warehouse.create_fact_table(spark, name, location=f"{tempfile.mkdtemp(prefix='wh-')}/{name}", buckets=2)
    warehouse.load_fact_table(valid_rows(enrich_sales(many)), name, 2)
    assert spark.table(name).count() == 60 and len(spark.table(name).inputFiles()) > 2


def test_a_bucket_of_the_fact_table_stays_small():
    assert warehouse.buckets_for(20_000_000) >= 20
