"""A line's text is parsed once, whatever is asked of the object in it."""

from pyspark.sql import functions as F

from lakeledger.sources.raw_zone import json_object


def test_a_line_is_parsed_once(spark, capsys):
    lines = spark.range(1).selectExpr("string(id) AS line")
    lines.select(json_object(F.col("line"), ["sale_id", "region"]).alias("record")).explain()
    assert capsys.readouterr().out.count("from_json") == 1


def test_only_one_whole_object_counts(spark):
    texts = ['{"a": 1}', ' {"a": "x", "b": null} ', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1} x', "[]", "{", "{}", "", None]
    lines = spark.createDataFrame([(text,) for text in texts], "line string")
    found = [row["record"] for row in lines.select(json_object(F.col("line"), ["a"]).alias("record")).collect()]
    assert [record and record["a"] for record in found] == ["1", "x", None, None, None, None, None, None, None, None]
    assert [record is not None for record in found] == [True, True, False, False, False, False, False, True, False, False]
