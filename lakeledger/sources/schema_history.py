"""Follow how the fields and types of landed JSON records change, and keep a catalog view in step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.functions import utc_date
from lakeledger.schema import PARTITION_COLUMNS


def _field_values(line: Column) -> Column:
    """The top-level fields of a line that is one complete JSON object, as a map of variants; else NULL."""
    # Read as an array, a line with more than one object shows itself.
    parsed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    alone = F.regexp_like(line, F.lit(r"(?s)^\s*\{.*\}\s*$")) & F.try_variant_get(parsed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(parsed, "$[0]", "map<string,variant>"))


def raw_schema_history(lines: DataFrame) -> DataFrame:
    """One row per field and column type that it has had: since when, and when the field was last seen.

    All deliveries of ``.json`` paths count, by landing day.  Fields go by
    lower-case names; null values say nothing.  A column's type is the
    narrowest that holds all values so far: ``bigint``, ``double`` for any
    number, ``boolean``, or ``string``, which holds everything.
    """
    landed = lines.filter(F.col("file_path").endswith(".json")).select(utc_date("landed_at").alias("day"), F.explode(_field_values(F.col("line"))))
    kind = F.schema_of_variant("value")
    number = F.when(kind == "BIGINT", "bigint").when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), "double")
    value = F.coalesce(number, F.when(kind == "BOOLEAN", "boolean"), F.lit("string"))
    seen = landed.filter(F.col("value").isNotNull() & (kind != "VOID")).groupBy(F.lower("key").alias("field"), "day")
    # One row per field and landing day from here on.
    kinds = seen.agg(*[F.max(value == name).alias(name) for name in ("bigint", "double", "boolean", "string")])
    so_far = Window.partitionBy("field").orderBy("day")
    had = {name: F.max(name).over(so_far) for name in ("bigint", "double", "boolean", "string")}
    column = (
        F.when(had["string"] | (had["boolean"] & (had["bigint"] | had["double"])), "string")
        .when(had["boolean"], "boolean").when(had["double"], "double").otherwise("bigint")
    )
    typed = kinds.select("field", "day", column.alias("column_type"), F.max("day").over(Window.partitionBy("field")).alias("last_seen"))
    return typed.groupBy("field", "column_type").agg(F.min("day").alias("from_day"), F.first("last_seen").alias("last_seen"))


def follow_schema(history: DataFrame, path: str, view: str) -> list[str]:
    """Point the catalog ``view`` over the JSON files under ``path`` at the newest columns and types of ``history``.

    Each set of columns gets a table of its own over the same files, so new
    columns appear, wider types replace narrower ones, and readers of the view
    move over at once.  Older files read under the new types.  Columns that
    have vanished stay; their names, those not seen on the last landing day,
    are returned for the log.
    """
    spark = history.sparkSession
    newest = history.groupBy("field").agg(F.max_by("column_type", "from_day").alias("kind"), F.max("last_seen").alias("last_seen")).orderBy("field").collect()
    dated = [f"{part} INT" for part in PARTITION_COLUMNS]
    columns = ", ".join([*(f"`{row['field']}` {row['kind']}" for row in newest if row["field"] not in PARTITION_COLUMNS), *dated])
    table = f"{view}_{spark.range(1).select(F.hex(F.xxhash64(F.lit(columns)))).first()[0].lower()}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING json OPTIONS (path '{path}') PARTITIONED BY ({', '.join(PARTITION_COLUMNS)})")
    spark.catalog.recoverPartitions(table)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {table}")
    last = max((row["last_seen"] for row in newest), default=None)
    return [row["field"] for row in newest if row["last_seen"] < last]
