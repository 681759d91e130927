"""Catalog tables whose files gain a column (rows made up for the test)."""

import datetime as dt
import json
import os
import tempfile
import uuid

from lakeledger.schema import RAW_LINE_SCHEMA
from lakeledger.session import read_table
from lakeledger.sources import raw_zone, schema_history, warehouse


def _write_day(root, day, records):
    folder = os.path.join(root, "year=2025", "month=07", f"day={day:02d}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "sales_data.json"), "w") as fh:
        for r in records:
            fh.write(json.dumps(r) + "\n")


def test_catalog_and_evolve(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    _write_day(root, 1, [{"sale_id": "S1", "total_amount": 5.0}])
    table = f"raw_{uuid.uuid4().hex[:8]}"
    df = warehouse.catalog_dataset(spark, root, "json", table)
    assert set(df.columns) == {"sale_id", "total_amount", "year", "month", "day"}
    _write_day(root, 2, [{"sale_id": "S2", "total_amount": 7.0, "channel": "web"}])
    assert warehouse.evolve_table_schema(spark, table, "json") == ["channel"]
    rows = {r["sale_id"]: r for r in spark.table(table).collect()}
    assert rows["S1"]["channel"] is None and rows["S2"]["channel"] == "web"
    assert (rows["S2"]["year"], rows["S2"]["month"], rows["S2"]["day"]) == (2025, 7, 2)


def _landed(spark, records, name="a.json"):
    """Lines of records, one landing day each."""
    rows = [(f"raw/year=2025/month=07/day=01/{name}", n, r if isinstance(r, str) else json.dumps(r), dt.datetime(2025, 7, n)) for n, r in enumerate(records, 1)]
    return spark.createDataFrame(rows, RAW_LINE_SCHEMA)


def test_types_widen_and_vanished_columns_are_named(spark):
    records = [
        {"a": 1, "B": True, "c": None, "d": 1, "gone": [1]}, {"a": 12345678901234567890, "b": False, "d": "1"},
        {"A": 2, "b": 1, "c": 1.0}, '{"late": 1', '{"x": 1} {"x": 2}', "[1]", {"a": 1, "b": None, "c": 5, "d": None, "e": 1e3},
    ]
    found = {(r.field, r.column_type): (r.from_day.day, r.last_seen.day) for r in schema_history.raw_schema_history(_landed(spark, records)).collect()}
    assert found == {
        ("a", "bigint"): (1, 7), ("a", "double"): (2, 7), ("b", "boolean"): (1, 3), ("b", "string"): (3, 3), ("c", "double"): (3, 7),
        ("d", "bigint"): (1, 2), ("d", "string"): (2, 2), ("gone", "string"): (1, 1), ("e", "double"): (7, 7),
    }


def test_view_follows_the_schema(spark):
    root, view = tempfile.mkdtemp(prefix="raw-"), f"raw_{uuid.uuid4().hex[:8]}"
    days = [{"id": "S1", "n": 5, "old": "x"}, {"id": "S2", "n": 7.5, "new": True}]
    for day in (1, 2):
        _write_day(root, day, [days[day - 1]])
        vanished = schema_history.follow_schema(schema_history.raw_schema_history(_landed(spark, days[:day])), root, view)
    assert vanished == ["old"] and dict(spark.table(view).dtypes)["n"] == "double"
    assert sorted((r["id"], r["n"], r["old"], r["new"], r["day"]) for r in spark.table(view).collect()) == [("S1", 5.0, "x", None, 1), ("S2", 7.5, None, True, 2)]


def test_keys_that_differ_in_case_share_a_column(spark):
    records = [{"sale_id": "S1", "Coupon": "a", "coupon": "b"}, {"Sale_ID": "S2", "coupon": "c"}, {"sale_id": "S3"}]
    found = raw_zone.evolve_schema(_landed(spark, records))
    assert found.columns[13:] == ["Coupon"]
    assert sorted((r["sale_id"], r["Coupon"] or "") for r in found.collect()) == [("S1", "a"), ("S2", "c"), ("S3", "")]


def test_schema_history_of_the_tables(spark, sf0001):
    """Against a plain walk over the lines, day after day."""
    def kind(value):
        if isinstance(value, bool):
            return "boolean"
        if isinstance(value, int) and abs(value) < 1 << 63:
            return "bigint"
        return "double" if isinstance(value, (int, float)) else "string"

    lines = read_table(spark, sf0001, "raw_lines")
    held, last, want = {}, {}, {}
    rows = lines.filter("file_path like '%.json'").selectExpr("date(landed_at)", "line").collect()
    for day in sorted({d for d, _ in rows}):
        for text in (line for d, line in rows if d == day):
            try:
                record = json.loads(text)
            except ValueError:
                continue
            for key, value in record.items() if isinstance(record, dict) else ():
                if value is not None:
                    held.setdefault(key.lower(), set()).add(kind(value))
                    last[key.lower()] = day
        for field, kinds in held.items():
            widest = kinds.copy().pop() if len(kinds) == 1 else "double" if kinds == {"bigint", "double"} else "string"
            want.setdefault((field, widest), day)
    found = {(r.field, r.column_type): (r.from_day, r.last_seen) for r in schema_history.raw_schema_history(lines).collect()}
    assert found == {key: (day, last[key[0]]) for key, day in want.items()}
