"""Versions of sales over time; the sales are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from lakeledger.operators.enrich import deduplicate_sales
from lakeledger.operators.history import sale_version_history
from lakeledger.schema import RAW_SALE_SCHEMA, SALE_FIELDS

from fixtures import EDGE_ROWS

T0 = dt.datetime(2025, 1, 1)


def landed(spark, amounts):
    rows = [(*EDGE_ROWS[0][:5], amount, *EDGE_ROWS[0][6:], T0 + dt.timedelta(day)) for day, amount in amounts]
    return spark.createDataFrame(rows, StructType([*RAW_SALE_SCHEMA.fields, StructField("landed_at", TimestampType())]))


def test_versions_open_on_changes_only(spark):
    history = sale_version_history(landed(spark, [(0, 5.0), (0, 7.0), (1, 5.0), (2, None), (3, None), (4, 5.0), (4, 5.0)]))
    found = [(r.version, r.total_amount and float(r.total_amount), r.valid_from, r.valid_to) for r in history.orderBy("version").collect()]
    day = [T0 + dt.timedelta(n) for n in range(5)]
    assert found == [(1, 5.0, day[0], day[2]), (2, None, day[2], day[4]), (3, 5.0, day[4], None)]


def test_history_shows_what_was_current_at_any_time(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/sale_records.parquet")
    history = sale_version_history(records.union(records)).cache()
    for when in ("2024-09-01", "2025-06-15", "2027-12-31"):
        time = F.lit(when).cast("timestamp")
        then = history.filter((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))).select(*SALE_FIELDS)
        want = deduplicate_sales(records.filter(F.col("landed_at") <= time)).select(*SALE_FIELDS)
        assert then.exceptAll(want).isEmpty() and want.exceptAll(then).isEmpty()
