"""Data-quality checks and run accounting.

Checks that only count rows run as one scan with several ``count_if``
aggregates; checks about repeated keys aggregate per key first (partial
aggregation), then sum, so no group's rows are ever gathered in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.functions import folder_date, utc_date
from lakeledger.operators.enrich import conform_types
from lakeledger.operators.reports import as_date


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _long_form(df: DataFrame, name_col: str, value_col: str, items: list[tuple[str, Column]]) -> DataFrame:
    """One row per (label, value) from a single aggregate row, via ``stack``."""
    args = ", ".join(f"'{label}', `{label}`" for label, _ in items)
    wide = df.agg(*[F.coalesce(expr, F.lit(0)).cast("bigint").alias(label) for label, expr in items])
    return wide.select(F.expr(f"stack({len(items)}, {args}) as ({name_col}, {value_col})"))


# The checks of the data-quality report, in report order.
DATA_QUALITY_CHECKS = [
    "missing_sale_id",
    "bad_amount",
    "missing_date",
    "duplicate_id_rows",
    "amount_mismatch",
    "future_date",
    "repeated_rows",
]


def amount_mismatch() -> Column:
    """The amount differs from quantity x unit price, compared exactly in cents."""
    q, p, a = F.col("quantity"), F.col("unit_price"), F.col("total_amount")
    return q.isNotNull() & p.isNotNull() & a.isNotNull() & (a != q * p)


def run_counts(enriched: DataFrame) -> DataFrame:
    """One row of raw, valid and invalid record counts (0, 0, 0 on empty input)."""
    return enriched.agg(
        F.count(F.lit(1)).alias("raw_records"),
        _count_if(F.col("is_valid")).alias("valid_records"),
        _count_if(~F.col("is_valid")).alias("invalid_records"),
    )


def completeness(typed: DataFrame) -> DataFrame:
    """Counts of all rows and of rows with an id, a positive amount and a readable date."""
    return typed.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count("sale_id").alias("records_with_sale_id"),
        _count_if(F.col("total_amount") > 0).alias("records_with_positive_amount"),
        F.count("sale_date").alias("records_with_date"),
    )


def duplicate_ids(df: DataFrame, key: str = "sale_id") -> DataFrame:
    """Key values seen more than once, with their counts; NULL keys form one group."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
        .orderBy(F.desc("duplicate_count"), F.asc_nulls_last(key))
    )


def consistency_checks(valid: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Two rows: amounts that differ from quantity x price, and dates after ``as_of``."""
    return _long_form(
        valid,
        "check_type",
        "issue_count",
        [
            ("Invalid amounts", _count_if(amount_mismatch())),
            ("Future dates", _count_if(F.col("sale_date") > as_date(as_of))),
        ],
    )


def data_quality_report(records: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Seven checks over all raw records, one row each (``check_name, issue_count``).

    The repeated-row check compares records as they are stored, in every
    column; all others look at the typed values.  Rows are told apart by
    their id and a 128-bit fingerprint of all columns.  Counts
    per such row add up to counts per id and then to the report, so the input
    is scanned once and only a few numbers per row are shuffled.
    """
    checks = {
        "bad_amount": F.col("total_amount").isNull() | (F.col("total_amount") <= 0),
        "missing_date": F.col("sale_date").isNull(),
        "amount_mismatch": amount_mismatch(),
        "future_date": F.col("sale_date") > as_date(as_of),
    }
    # A hash passes over NULLs, so it also takes in where they are.
    parts = [*[F.col(c) for c in records.columns], *[F.col(c).isNull() for c in records.columns]]
    prints = {"print1": F.xxhash64(*parts), "print2": F.xxhash64(F.lit(1), *reversed(parts))}
    per_row = conform_types(records.withColumns(prints), keep=tuple(prints)).groupBy("sale_id", *prints).agg(
        F.count(F.lit(1)).alias("n"), *[_count_if(cond).alias(name) for name, cond in checks.items()]
    )
    per_id = per_row.groupBy("sale_id").agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeated_rows"), *[F.sum(name).alias(name) for name in checks]
    )
    no_id, rows = F.col("sale_id").isNull(), F.col("rows")
    report = _long_form(
        per_id,
        "check_name",
        "issue_count",
        [
            ("missing_sale_id", F.sum(F.when(no_id, rows))),
            ("duplicate_id_rows", F.sum(F.when(~no_id & (rows > 1), rows))),
            *[(name, F.sum(name)) for name in (*checks, "repeated_rows")],
        ],
    )
    order = F.array_position(
        F.array(*[F.lit(c) for c in DATA_QUALITY_CHECKS]), F.col("check_name")
    )
    return report.orderBy(order)


def quarantine_reasons(invalid: DataFrame) -> DataFrame:
    """Quarantined rows per day folder and first failing rule."""
    reason = (
        F.when(F.col("sale_id").isNull(), "missing_id")
        .when(F.col("total_amount").isNull(), "missing_amount")
        .otherwise("non_positive_amount")
    )
    return (
        invalid.groupBy("year", "month", "day", reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy("year", "month", "day", "reason")
    )


def late_arrival_summary(records: DataFrame) -> DataFrame:
    """Per UTC landing day: records, records more than a day late, worst delay, oldest sale day."""
    landed = utc_date("landed_at")
    folder = folder_date("year", "month", "day")
    delay = F.datediff(landed, folder)
    return (
        records.select(landed.alias("landed_date"), folder.alias("sale_day"), delay.alias("delay_days"))
        .groupBy("landed_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            _count_if(F.col("delay_days") > 1).alias("late_records"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
            F.min("sale_day").alias("oldest_sale_day"),
        )
        .orderBy("landed_date")
    )


def refund_summary(typed: DataFrame) -> DataFrame:
    """Refunds per product and year/month folder: count, value and distinct customers.

    A refund is a record with a negative amount.  Validation sends such
    records to quarantine; this report keeps them visible.  ``refund_value``
    is the refunded money as a positive amount.
    """
    refunds = typed.filter(F.col("total_amount") < 0)
    return (
        refunds.groupBy("year", "month", "product_name")
        .agg(
            F.count(F.lit(1)).alias("refunds"),
            (-F.sum("total_amount")).cast("decimal(22,2)").alias("refund_value"),
            F.countDistinct("customer_id").alias("refund_customers"),
        )
        .orderBy("year", "month", F.desc("refund_value"))
    )
