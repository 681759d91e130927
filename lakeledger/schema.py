"""Column layouts of the raw, processed and warehouse sales tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen fields of a raw sale record, as a reader with a declared
# schema yields them from the landing zone's JSON Lines or CSV files.
RAW_SALE_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("sale_date", T.StringType()),
        T.StructField("sale_timestamp", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)
SALE_FIELDS = [f.name for f in RAW_SALE_SCHEMA.fields]

# One text line of a delivered landing-zone file.
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Columns of the processed zone, in order: the typed sale fields followed by
# the columns the enrichment step derives.
PROCESSED_COLUMNS = [
    "sale_id",
    "customer_id",
    "product_name",
    "quantity",
    "unit_price",
    "total_amount",
    "region",
    "payment_method",
    "sale_date",
    "sale_timestamp",
    "year",
    "month",
    "day",
    "processing_timestamp",
    "is_valid",
    "profit_margin",
    "customer_segment",
    "month_name",
    "quarter",
    "day_of_week",
]

# Warehouse fact table: the processed columns without is_valid, with the
# partition columns last.
FACT_TABLE_DDL_COLUMNS = [
    ("sale_id", "VARCHAR(50)"),
    ("customer_id", "VARCHAR(50)"),
    ("product_name", "VARCHAR(100)"),
    ("quantity", "INT"),
    ("unit_price", "DECIMAL(10,2)"),
    ("total_amount", "DECIMAL(12,2)"),
    ("region", "VARCHAR(50)"),
    ("payment_method", "VARCHAR(50)"),
    ("sale_date", "DATE"),
    ("sale_timestamp", "TIMESTAMP_NTZ"),
    ("processing_timestamp", "TIMESTAMP"),
    ("profit_margin", "DECIMAL(10,2)"),
    ("customer_segment", "VARCHAR(20)"),
    ("month_name", "VARCHAR(20)"),
    ("quarter", "INT"),
    ("day_of_week", "VARCHAR(20)"),
    ("year", "INT"),
    ("month", "INT"),
    ("day", "INT"),
]
FACT_TABLE_COLUMNS = [name for name, _ in FACT_TABLE_DDL_COLUMNS]

# Declared text limits of the warehouse table, in characters.
FACT_TEXT_LIMITS = {
    name: int(ddl[ddl.index("(") + 1 : -1])
    for name, ddl in FACT_TABLE_DDL_COLUMNS
    if ddl.startswith("VARCHAR")
}

PARTITION_COLUMNS = ["year", "month", "day"]
