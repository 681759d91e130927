"""A table of current sales that corrections stream into (records made up for the test)."""

import datetime as dt
import random
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import types as T

from lakeledger.operators.enrich import deduplicate_sales
from lakeledger.schema import RAW_SALE_SCHEMA
from lakeledger.streaming.merge import CurrentSales, merge_sales_updates
from lakeledger.streaming.state import BatchLog

SCHEMA = T.StructType([*RAW_SALE_SCHEMA.fields, T.StructField("landed_at", T.TimestampType())])
T0 = dt.datetime(2025, 7, 1)


def record(sale, amount, day, landed, product="Mug"):
    return (sale, "C1", product, 1, amount, amount, "US-East", "Cash", f"2025-07-{day:02d}", None, 2025, 7, day, T0 + dt.timedelta(hours=landed))


@pytest.fixture(scope="module")
def records():
    """Sales that change amount and day, turn invalid and back, tie, and arrive late."""
    draw = random.Random(4)
    rows = [
        record(draw.choice([None, *"abcdefghijkl"]), draw.choice([None, 0.0, -5.0, 10.0, 20.0, 30.0]), draw.randint(1, 6), draw.randint(0, 30), draw.choice(["Mug", None]))
        for _ in range(160)
    ]
    return rows + rows[:20]


def current(spark, rows):
    return sorted(map(str, deduplicate_sales(spark.createDataFrame(rows, SCHEMA)).filter("total_amount > 0").collect()))


def test_merge_equals_newest_versions_after_every_batch(spark, records):
    table = CurrentSales(tempfile.mkdtemp(prefix="merge-"), merge_every=2)
    table.prepare(spark)
    for number in range(5):
        batch = spark.createDataFrame(records[number * 36 : number * 36 + 36], SCHEMA)
        table(batch, number)
        if number == 3:
            table(batch, number)  # runs again, as after a failure before the stream's commit
        assert sorted(map(str, table.read(spark).collect())) == current(spark, records[: number * 36 + 36])


def test_stop_before_the_switch_leaves_the_old_table(spark, records, monkeypatch):
    table = CurrentSales(tempfile.mkdtemp(prefix="merge-"))
    table.prepare(spark)
    table(spark.createDataFrame(records[:60], SCHEMA), 0)
    before = sorted(map(str, table.read(spark).collect()))
    batch = spark.createDataFrame(records[60:], SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(BatchLog, "add", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table(batch, 1)
    assert sorted(map(str, table.read(spark).collect())) == before
    table(batch, 1)
    assert sorted(map(str, table.read(spark).collect())) == current(spark, records)


def test_the_list_of_days_is_not_made_in_one_task(spark, records, monkeypatch):
    plans, add = [], BatchLog.add
    monkeypatch.setattr(BatchLog, "add", lambda log, rows, number: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or add(log, rows, number))
    table = CurrentSales(tempfile.mkdtemp(prefix="merge-"))
    table.prepare(spark)
    table(spark.createDataFrame(records, SCHEMA), 0)
    assert len(plans) == 2 and not any("Coalesce 1" in plan for plan in plans)


def test_untouched_days_stay_unwritten(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    table = CurrentSales(root)
    table.prepare(spark)
    table(spark.createDataFrame([record(s, 10.0, day, 0) for day, s in enumerate("abc", 1)], SCHEMA), 0)
    files = lambda day: {str(p) for p in Path(f"{root}/sales/year=2025/month=7/day={day}").rglob("*.parquet")}
    before = {day: files(day) for day in (1, 2, 3)}
    table(spark.createDataFrame([record("a", 15.0, 2, 1)], SCHEMA), 1)  # moves from day 1 to day 2
    assert files(3) == before[3] and files(2) != before[2]
    assert sorted((r.sale_id, r.day, int(r.total_amount)) for r in table.read(spark).collect()) == [("a", 2, 15), ("b", 2, 10), ("c", 3, 10)]


def test_merge_as_a_stream_with_restarts(spark, records):
    root = tempfile.mkdtemp(prefix="merge-")
    for low in (0, 90):
        spark.createDataFrame(records[low : low + 90], SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{root}/landing")
        merge_sales_updates(stream, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    assert sorted(map(str, CurrentSales(f"{root}/table").read(spark).collect())) == current(spark, records)


def test_log_stays_small_and_replays(spark):
    """Sums over many batches, each replayed now and then, also after the log was combined."""
    root = tempfile.mkdtemp(prefix="log-")
    log = BatchLog(root, "k string, n long", "k", lambda rows: rows.groupBy("k").agg({"n": "sum"}).toDF("k", "n"), buckets=4, merge_every=2)
    log.prepare(spark)
    total, sizes = {"a": 0, "b": 0}, []
    for number in range(11):
        rows = spark.createDataFrame([("a", number), ("b", 1)][: 1 + number % 2], "k string, n long")
        for _ in range(1 + (number % 4 == 0)):
            keys = spark.createDataFrame([("a",), ("b",)], "k string")
            assert {r.k: r.n for r in log.before(spark, number, keys).collect()} == {k: n for k, n in total.items() if n or (k == "a" and number)}
            log.add(rows, number)
        total = {"a": total["a"] + number, "b": total["b"] + number % 2}
        sizes.append(len(list(Path(root).rglob("*.parquet"))))
    assert {r.k: r.n for r in log.read(spark).collect()} == total
    assert max(sizes) == max(sizes[:7]) <= 2 * 2 + 2 * 4 + 4
