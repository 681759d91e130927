"""Incremental ingestion: restarts, re-deliveries and replayed batches (lines made up for the test)."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from lakeledger.operators.reports import daily_summary
from lakeledger.schema import RAW_LINE_SCHEMA
from lakeledger.streaming import ingest

T0 = dt.datetime(2025, 7, 2, 3, 0, 0)


def _json(sale_id, amount, day=1):
    return (
        f'{{"sale_id":"{sale_id}","customer_id":"C{sale_id}","product_name":"Mug","quantity":1,'
        f'"unit_price":{amount},"total_amount":{amount},"sale_date":"2025-07-{day:02d}"}}'
    )


def _drop(spark, landing, rows):
    spark.createDataFrame(rows, RAW_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _run(spark, landing, out, checkpoint, summary=True):
    stream = ingest.read_line_stream(spark, landing, max_files_per_trigger=1)
    ingest.ingest_incremental(stream, out, checkpoint, keep_daily_summary=summary).awaitTermination()


def test_restart_redelivery_and_summary(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, cp = f"{root}/landing", f"{root}/out", f"{root}/cp"
    p1 = "raw/year=2025/month=07/day=01/sales_data_1.json"
    p2 = "raw/year=2025/month=07/day=02/sales_data_2.json"
    def at(s):
        return T0 + dt.timedelta(seconds=s)

    # File 1 arrives in two pieces; its delivery straddles two micro-batches.
    _drop(spark, landing, [(p1, 1, _json("A", 10.0), at(1)), (p1, 2, _json("B", -1.0), at(2))])
    _drop(spark, landing, [(p1, 3, '{"sale_id":"C"', at(3)), (p1, 4, "", at(4))])
    _run(spark, landing, out, cp)
    assert sorted(r[0] for r in ingest.read_ingested(spark, out).select("sale_id").collect()) == ["A"]

    # After a restart: a new file, and a re-delivery of file 1 that must be ignored.
    _drop(spark, landing, [(p2, 1, _json("D", 20.0, 2), at(10)), (p1, 1, _json("A", 99.0), at(11))])
    _run(spark, landing, out, cp)
    got = {r["sale_id"]: r["total_amount"] for r in ingest.read_ingested(spark, out).collect()}
    assert {k: float(v) for k, v in got.items()} == {"A": 10.0, "D": 20.0}
    assert ingest.read_quarantined(spark, out).count() == 2

    counts = {tuple(r)[0]: tuple(r)[1:] for r in ingest.read_landing_day_counts(spark, out).collect()}
    assert counts == {dt.date(2025, 7, 2): (4, 2, 2)}

    # File 1 was opened twice; its first delivery has a valid record, an invalid and a malformed one.
    register = {r.file_path: tuple(r)[1:] for r in ingest.read_file_register(spark, out).collect()}
    assert register == {p1: (at(1), 2, 3, 1), p2: (at(10), 1, 1, 1)}

    summary = ingest.read_daily_summary(spark, out)
    expected = daily_summary(ingest.read_ingested(spark, out))
    assert sorted(map(tuple, summary.collect())) == sorted(map(tuple, expected.collect()))


def test_replayed_batch_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    out = f"{root}/out"
    writer = ingest.SalesBatchWriter(out, keep_daily_summary=True)
    writer.prepare(spark)
    path = "raw/year=2025/month=07/day=01/sales_data_1.json"
    batch = spark.createDataFrame(
        [(path, 1, _json("A", 10.0), T0), (path, 2, _json("B", 0.0), T0 + dt.timedelta(seconds=1))], RAW_LINE_SCHEMA
    )
    writer(batch, 0)
    writer(batch, 0)
    assert ingest.read_ingested(spark, out).count() == 1
    assert ingest.read_quarantined(spark, out).count() == 1
    assert ingest.read_landing_day_counts(spark, out).select(F.sum("raw_records")).first()[0] == 2
    assert [tuple(r)[2:] for r in ingest.read_file_register(spark, out).collect()] == [(1, 2, 1)]


def test_file_stream_reads_each_path_once(spark):
    import os
    import time

    root = tempfile.mkdtemp(prefix="stream-")
    raw, out, cp = f"{root}/raw", f"{root}/out", f"{root}/cp"
    day1 = os.path.join(raw, "year=2025", "month=07", "day=01")
    os.makedirs(day1)

    def land(path, lines):
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")

    land(os.path.join(day1, "a.json"), [_json("A", 10.0), '{"sale_id":"B"', _json("C", 0.0)])
    with open(os.path.join(day1, "a.csv"), "w") as fh:
        fh.write("sale_id\nA\n")

    def run():
        stream = ingest.read_json_file_stream(spark, raw, max_files_per_trigger=1)
        ingest.ingest_files(stream, out, cp, keep_daily_summary=True).awaitTermination()

    run()
    time.sleep(1.1)
    # A rewrite of a.json is not read again; a new file is.
    land(os.path.join(day1, "a.json"), [_json("A", 99.0)])
    day2 = os.path.join(raw, "year=2025", "month=07", "day=02")
    os.makedirs(day2)
    land(os.path.join(day2, "b.json"), [_json("D", 5.0, 2)])
    run()
    got = {r["sale_id"]: (float(r["total_amount"]), r["day"]) for r in ingest.read_ingested(spark, out).collect()}
    assert got == {"A": (10.0, 1), "D": (5.0, 2)}
    assert ingest.read_quarantined(spark, out).count() == 2
    assert ingest.read_daily_summary(spark, out).count() == 2


def test_a_day_folder_gets_few_files(spark, tmp_path):
    sales = spark.range(0, 80, 1, 8).selectExpr("id", "id % 2 as day", "0 as batch_id")
    ingest._overwrite_partitions(sales, str(tmp_path / "out"), ["day", "batch_id"])
    assert len(list((tmp_path / "out").rglob("*.parquet"))) == 2
    assert spark.read.parquet(str(tmp_path / "out")).count() == 80
