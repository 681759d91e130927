"""Landing-zone lines as careless senders write them, and batches without a valid sale.  All rows are made up."""

import datetime as dt

import pytest

from lakeledger import session
from lakeledger.sources.raw_zone import evolve_schema, malformed_lines, read_raw_csv, read_raw_json

FOLDER = "raw/year=2025/month=01/day=02/sales_data_0123456789ab"
COLUMNS = "file_path string, line_no int, line string, landed_at timestamp"


def landed(spark, lines, kind="json", hour=1):
    at = dt.datetime(2025, 1, 2, hour)
    return spark.createDataFrame([(f"{FOLDER}.{kind}", i + 1, line, at) for i, line in enumerate(lines)], COLUMNS)


def test_numbers_may_be_quoted_or_have_decimals(spark):
    lines = ['{"sale_id":"a","quantity":"3","unit_price":"9.99"}', '{"sale_id":"b","quantity":3.0,"unit_price":2}', '{"sale_id":"c","quantity":2.5}']
    rows = read_raw_json(landed(spark, lines)).orderBy("sale_id").collect()
    assert [(r.sale_id, r.quantity, r.unit_price, r.corrupt_record) for r in rows] == [("a", 3, 9.99, None), ("b", 3, 2.0, None), ("c", None, None, None)]


def test_a_line_is_one_whole_object(spark):
    bad = ['{"sale_id":"a"}{"sale_id":"b"}', '{"sale_id":"a"} junk}', '{"sale_id":"a"},{"sale_id":"b"}', '{"sale_id":"a"', "7", "[]", "null"]
    good = [' {"sale_id":"a"} ', '{"sale_id":"x","more":{"deep":[1,2]}}', "{}"]
    assert {r.line for r in malformed_lines(landed(spark, bad + good)).collect()} == set(bad)


def test_wide_csv_lines_keep_their_last_column(spark):
    header = ",".join(["sale_id", "product_name", *[f"extra_{i}" for i in range(27)], "channel"])
    line = 'a,"Mug, ""big"" ",' + "," * 27 + "web"
    row = read_raw_csv(landed(spark, ["﻿" + header, line], "csv")).first()
    assert (row.sale_id, row.product_name, row.quantity, row.channel) == ("a", 'Mug, "big" ', None, "web")


def test_keys_of_replaced_deliveries_stay_columns(spark):
    lines = landed(spark, ['{"sale_id":"a","coupon_code":"x"}'], hour=1).union(landed(spark, ['{"sale_id":"a"}'], hour=2))
    rows = evolve_schema(lines).select("sale_id", "coupon_code").collect()
    assert [tuple(r) for r in rows] == [("a", None)]


def test_work_folders_are_shared_or_refused(spark, monkeypatch):
    with pytest.raises(ValueError):
        session.remove_work_dir(spark, "/elsewhere")

    class Cluster:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)
        getConf = staticmethod(lambda: type("Conf", (), {"get": staticmethod(lambda key, default: default)}))

    with pytest.raises(RuntimeError):
        session.checkpoint_root(type("Session", (), {"sparkContext": Cluster}))
