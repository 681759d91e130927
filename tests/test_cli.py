"""The command line over a dataset folder and over landed files (files made up for the test)."""

import os
import tempfile

from lakeledger import cli


def test_report_to_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "regional")
    assert cli.main(["report", "regional_sales", sf0001, "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0
    assert "regional_sales" in cli.report_names() and "_valid" not in cli.report_names()


def test_etl_over_files(spark, capsys):
    raw = tempfile.mkdtemp(prefix="raw-")
    folder = os.path.join(raw, "year=2025", "month=07", "day=01")
    os.makedirs(folder)
    with open(os.path.join(folder, "sales_data.json"), "w") as fh:
        fh.write('{"sale_id":"S1","total_amount":12.5,"sale_date":"2025-07-01"}\n')
    out = tempfile.mkdtemp(prefix="etl-")
    assert cli.main(["etl-files", raw, out, "--run-ts", "2025-07-02 00:00:00"], spark=spark) == 0
    assert spark.read.parquet(f"{out}/processed").count() == 1
    assert "raw_records" in capsys.readouterr().out


def test_etl_over_a_line_table(spark, capsys):
    import datetime as dt

    from lakeledger.schema import RAW_LINE_SCHEMA

    # A made-up one-line delivery.
    path = "raw/year=2025/month=07/day=01/sales_data_1.json"
    lines = spark.createDataFrame(
        [(path, 1, '{"sale_id":"S1","total_amount":3.5}', dt.datetime(2025, 7, 2))], RAW_LINE_SCHEMA
    )
    table = os.path.join(tempfile.mkdtemp(prefix="lines-"), "raw_lines.parquet")
    lines.write.parquet(table)
    out = tempfile.mkdtemp(prefix="etl-")
    assert cli.main(["etl-lines", table, out], spark=spark) == 0
    assert spark.read.parquet(f"{out}/processed").count() == 1
    assert "raw_records" in capsys.readouterr().out
