"""Landing-zone readers over a small line table built by the test.

All file names, records and defects below are made up for the tests.
"""

import datetime as dt

import pytest

from lakeledger.schema import RAW_LINE_SCHEMA
from lakeledger.sources import raw_zone

T0 = dt.datetime(2025, 7, 2, 3, 0, 0)
HEADER = "sale_id,customer_id,product_name,quantity,unit_price,total_amount,region,payment_method,sale_date,sale_timestamp,year,month,day"
J1 = '{"sale_id":"S1","customer_id":"C1","product_name":"Caf\\u00e9 Mug","quantity":2,"unit_price":5.5,"total_amount":11.0,"region":"North","payment_method":"Card","sale_date":"2025-07-01","sale_timestamp":"2025-07-01T10:00:00","year":2025,"month":7,"day":1,"channel":"web"}'
J2 = '{"sale_id":"S2","customer_id":null,"product_name":"Lamp, Desk","quantity":1,"unit_price":9.99,"total_amount":"9.99","region":"South","sale_date":"2025-07-01","sale_timestamp":"2025-07-01T11:00:00.123456","coupon_code":"X1"}'
J3 = '{"sale_id":"S3","total_amount":"N/A","quantity":1'
J4 = '{"sale_id":"S4","total_amount":"N/A","quantity":1}'
C1 = 'S1,C1,Café Mug,2,5.5,11.0,North,Card,2025-07-01,2025-07-01T10:00:00,2025,7,1'
C2 = 'S2,,"Lamp, Desk",1,9.99,9.99,South,,2025-07-01,2025-07-01T11:00:00.123456,2025,7,1'
C3 = 'S4," padded ",x,1,abc,,,,,,2025,7,1'


def _lines(spark, rows):
    return spark.createDataFrame(rows, RAW_LINE_SCHEMA)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def lines(spark):
    base = "raw/year=2025/month=07/day=01/sales_data_aa"
    other = "raw/year=2025/month=07/day=02/sales_data_bb"
    rows = [
        # First delivery of the JSON file, later replaced by a corrected one.
        (f"{base}.json", 1, J1.replace("11.0", "99.0"), _at(0)),
        (f"{base}.json", 2, J2, _at(1)),
        # Current delivery: a good line, a blank line, a truncated line, an object with a text amount.
        (f"{base}.json", 1, J1, _at(100)),
        (f"{base}.json", 2, "   ", _at(101)),
        (f"{base}.json", 3, J2, _at(102)),
        (f"{base}.json", 4, J3, _at(103)),
        (f"{base}.json", 5, J4, _at(104)),
        (f"{base}.csv", 1, "\ufeff" + HEADER, _at(100)),
        (f"{base}.csv", 2, C1, _at(101)),
        (f"{base}.csv", 3, C2, _at(102)),
        (f"{base}.csv", 4, C3, _at(103)),
        (f"{base}.csv", 5, "", _at(104)),
        # A CSV with the later channel column and no JSON partner.
        (f"{other}.csv", 1, HEADER + ",channel", _at(200)),
        (f"{other}.csv", 2, C1.replace(",2025,7,1", ",2025,7,2,app"), _at(201)),
    ]
    return _lines(spark, rows)


def test_read_raw_json_uses_newest_delivery(lines):
    rows = {r["sale_id"]: r for r in raw_zone.read_raw_json(lines).collect()}
    assert len(raw_zone.read_raw_json(lines).collect()) == 4
    assert rows["S1"]["total_amount"] == 11.0
    assert rows["S1"]["product_name"] == "Café Mug"
    assert rows["S1"]["channel"] == "web"
    assert (rows["S1"]["year"], rows["S1"]["month"], rows["S1"]["day"]) == (2025, 7, 1)
    assert rows["S2"]["total_amount"] == 9.99 and rows["S2"]["customer_id"] is None
    assert rows["S4"]["total_amount"] is None and rows["S4"]["corrupt_record"] is None
    bad = rows[None]
    assert bad["corrupt_record"] == J3 and bad["quantity"] is None


def test_malformed_lines(lines):
    got = [(r["line_no"], r["line"]) for r in raw_zone.malformed_lines(lines).collect()]
    assert got == [(4, J3)]


def test_read_raw_csv(lines):
    rows = {(r["sale_id"], r["day"]): r for r in raw_zone.read_raw_csv(lines).collect()}
    assert len(rows) == 4
    s2 = rows[("S2", 1)]
    assert s2["product_name"] == "Lamp, Desk" and s2["customer_id"] is None and s2["payment_method"] is None
    s4 = rows[("S4", 1)]
    assert s4["customer_id"] == " padded " and s4["unit_price"] is None and s4["total_amount"] is None
    assert rows[("S1", 1)]["channel"] is None
    assert rows[("S1", 2)]["channel"] == "app"


def test_evolve_schema(lines):
    df = raw_zone.evolve_schema(lines)
    assert df.columns[-2:] == ["channel", "coupon_code"]
    rows = {r["sale_id"]: r for r in df.collect()}
    assert rows["S2"]["coupon_code"] == "X1" and rows["S1"]["coupon_code"] is None


def test_raw_zone_file_stats(lines):
    got = {r["folder"]: tuple(r)[1:] for r in raw_zone.raw_zone_file_stats(lines).collect()}
    assert got["raw/year=2025/month=07/day=01/"] == (1, 1, 3, 1, 10)
    assert got["raw/year=2025/month=07/day=02/"] == (0, 1, 1, 0, 2)


def test_json_csv_reconciliation(lines):
    got = {r["file_stem"]: tuple(r)[2:] for r in raw_zone.json_csv_reconciliation(lines).collect()}
    # S1 and S2 match; S4 differs between the copies and the truncated JSON line has no partner.
    assert got["sales_data_aa"] == (4, 3, 2, 2, 1)
    assert got["sales_data_bb"] == (0, 1, 0, 0, 1)


def test_file_readers_keep_formats_apart(spark):
    import os
    import tempfile

    from lakeledger.sources.raw_zone import JSON_LINE_SCHEMA, read_raw_csv_files, read_raw_json_files

    root = tempfile.mkdtemp(prefix="raw-")
    folder = os.path.join(root, "year=2025", "month=07", "day=01")
    os.makedirs(folder)
    with open(os.path.join(folder, "sales_data_aa.json"), "w") as fh:
        fh.write(J1 + "\n" + J2 + "\n")
    with open(os.path.join(folder, "sales_data_aa.csv"), "w") as fh:
        fh.write(HEADER + "\n" + C1 + "\n" + C2 + "\n")
    js = read_raw_json_files(spark, root, schema=JSON_LINE_SCHEMA)
    assert sorted(r["sale_id"] for r in js.collect()) == ["S1", "S2"]
    assert [r for r in js.collect() if r["corrupt_record"] is not None] == []
    assert {r["day"] for r in js.collect()} == {1}
    cs = read_raw_csv_files(spark, root)
    assert sorted(r["sale_id"] for r in cs.collect()) == ["S1", "S2"]
