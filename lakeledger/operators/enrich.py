"""Validate, type and enrich raw sale records.

Every function here is a narrow projection or filter: no shuffle, and the
whole chain collapses into one whole-stage-codegen span that Spark applies
while scanning.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.functions import iso_local_timestamp, money, strict_date
from lakeledger.schema import PROCESSED_COLUMNS, SALE_FIELDS

# Profit is estimated as a fixed share of the sale amount.
PROFIT_RATE = Decimal("0.15")
# A sale of at least PREMIUM_FROM is Premium, at least STANDARD_FROM Standard,
# anything else (a NULL amount included) Basic.
PREMIUM_FROM = 1000
STANDARD_FROM = 500


def _as_timestamp(run_ts: dt.datetime | str | None) -> Column:
    """A timestamp literal for the run, or the query's current time when None."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")


def conform_types(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast raw fields to their warehouse types.

    Money becomes exact ``decimal`` (cents), ``sale_date`` is parsed strictly
    as yyyy-MM-dd and ``sale_timestamp`` as an ISO local date-time; anything
    unparseable becomes NULL instead of failing the job.  Text is kept
    exactly as delivered.  Columns named in ``keep`` pass through unchanged.
    """
    return df.select(
        F.col("sale_id").cast("string"),
        F.col("customer_id").cast("string"),
        F.col("product_name").cast("string"),
        F.col("quantity").cast("int"),
        money("unit_price", 10).alias("unit_price"),
        money("total_amount", 12).alias("total_amount"),
        F.col("region").cast("string"),
        F.col("payment_method").cast("string"),
        strict_date("sale_date").alias("sale_date"),
        iso_local_timestamp("sale_timestamp").alias("sale_timestamp"),
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("day").cast("int"),
        *[F.col(c) for c in keep],
    )


def add_processing_timestamp(df: DataFrame, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Stamp each row with the run time: one literal for the whole run."""
    return df.withColumn("processing_timestamp", _as_timestamp(run_ts))


def is_valid_sale() -> Column:
    """A sale is valid with an id and a positive amount; never NULL."""
    return F.coalesce(F.col("sale_id").isNotNull() & (F.col("total_amount") > 0), F.lit(False))


def flag_valid(df: DataFrame) -> DataFrame:
    return df.withColumn("is_valid", is_valid_sale())


def add_profit(df: DataFrame, rate: Decimal = PROFIT_RATE) -> DataFrame:
    """``profit_margin``: the amount times ``rate``, rounded half up to cents, else 0.

    Despite its name the column is a money amount, computed in decimal.
    """
    amount = F.col("total_amount")
    profit = F.round(amount * F.lit(rate), 2)
    return df.withColumn(
        "profit_margin",
        F.when(amount > 0, profit).otherwise(F.lit(0)).try_cast("decimal(10,2)"),
    )


def segment_of(amount: Column, premium: int = PREMIUM_FROM, standard: int = STANDARD_FROM) -> Column:
    return F.when(amount >= premium, "Premium").when(amount >= standard, "Standard").otherwise("Basic")


def add_segment(df: DataFrame, premium: int = PREMIUM_FROM, standard: int = STANDARD_FROM) -> DataFrame:
    """``customer_segment`` describes the sale's size, not the customer."""
    return df.withColumn("customer_segment", segment_of(F.col("total_amount"), premium, standard))


def add_month_name(df: DataFrame) -> DataFrame:
    return df.withColumn("month_name", F.date_format("sale_date", "MMMM"))


def add_quarter(df: DataFrame) -> DataFrame:
    return df.withColumn("quarter", F.quarter("sale_date"))


def add_day_of_week(df: DataFrame) -> DataFrame:
    return df.withColumn("day_of_week", F.date_format("sale_date", "EEEE"))


def enrich_sales(
    records: DataFrame, run_ts: dt.datetime | str | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Conform raw sale records and add every derived column of the processed zone.

    One output row per input row, repeats kept.  ``run_ts`` is the run's
    processing timestamp; ``None`` takes the current time once per query.
    Columns named in ``keep`` are carried after the processed columns.
    """
    return _derived(conform_types(records, keep=keep), run_ts, keep)


def _derived(df: DataFrame, run_ts: dt.datetime | str | None, keep: tuple[str, ...]) -> DataFrame:
    """Typed records with every derived column."""
    df = add_processing_timestamp(df, run_ts)
    df = flag_valid(df)
    df = add_profit(df)
    df = add_segment(df)
    df = add_month_name(df)
    df = add_quarter(df)
    df = add_day_of_week(df)
    return df.select(*PROCESSED_COLUMNS, *keep)


def recover_sales(records: DataFrame, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Sales that lack an amount or a date which their other fields give, repaired and enriched.

    A missing amount becomes quantity times unit price, a missing or
    unreadable date the day of the timestamp, with its year, month and day.
    What is present never changes.  ``amount_recovered`` and
    ``date_recovered`` say what a row gained; rows that gain nothing are left
    out, rows that stay invalid are not.
    """
    amount = (F.col("quantity") * F.col("unit_price")).try_cast("decimal(12,2)")
    date = F.to_date("sale_timestamp")
    gains_date = F.col("sale_date").isNull() & date.isNotNull()
    parts = {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}
    repaired = conform_types(records).withColumns(
        {
            "amount_recovered": F.col("total_amount").isNull() & amount.isNotNull(),
            "date_recovered": gains_date,
            "total_amount": F.coalesce("total_amount", amount),
            "sale_date": F.coalesce("sale_date", date),
            **{name: F.when(gains_date, part).otherwise(F.col(name)) for name, part in parts.items()},
        }
    )
    flags = ("amount_recovered", "date_recovered")
    return _derived(repaired.filter(F.col(flags[0]) | F.col(flags[1])), run_ts, flags)


def valid_rows(enriched: DataFrame) -> DataFrame:
    """The rows the processed zone keeps."""
    return enriched.filter(F.col("is_valid"))


def valid_sales(
    records: DataFrame, run_ts: dt.datetime | str | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Enrich and keep only the valid sales, filtering as early as the scan allows.

    A valid sale has an id and an amount above zero, so the raw records are
    first filtered on ``sale_id IS NOT NULL AND total_amount > 0``.  Every
    valid row passes that test, so the result equals
    ``valid_rows(enrich_sales(records))``, but the test is a plain column
    predicate that the Parquet scan applies (``PushedFilters``) and that
    skips row groups whose statistics rule it out.
    """
    candidates = records.filter(F.col("sale_id").isNotNull() & (F.col("total_amount") > 0))
    return valid_rows(enrich_sales(candidates, run_ts, keep=keep))


def invalid_rows(enriched: DataFrame) -> DataFrame:
    """Exactly the rows ``valid_rows`` drops: those sent to quarantine."""
    return enriched.filter(~F.col("is_valid"))


def deduplicate_sales(records: DataFrame) -> DataFrame:
    """One current version per ``sale_id``: the most recently landed record.

    Ids compare exactly as stored.  Ties on ``landed_at`` go to the smallest
    row in the order of the remaining columns, NULLs last.  Implemented as the
    grouped minimum of a struct that holds the whole row, so partial
    aggregation runs before the shuffle and a heavily repeated id never
    gathers its rows in one task.
    """
    return newest_versions(conform_types(records, keep=("landed_at",)))


def nulls_last(columns: list[str]) -> list[Column]:
    """Struct fields that order rows by ``columns`` ascending, NULLs last: whether each is NULL, then its value ``<column>__v``."""
    return [item for c in columns for item in (F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(f"{c}__v"))]


def newest_versions(typed: DataFrame) -> DataFrame:
    """What :func:`deduplicate_sales` keeps of records that are typed already."""
    rest = [c for c in SALE_FIELDS if c != "sale_id"]
    # Rank key: latest landed_at first, then the remaining columns ascending
    # with NULLs last.
    key = F.struct(
        (-F.unix_micros(F.col("landed_at"))).alias("neg_landed"),
        *nulls_last(rest),
    )
    picked = (
        typed.filter(F.col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(F.min(key).alias("r"))
    )
    landed_at = F.timestamp_micros(-F.col("r.neg_landed"))
    return picked.select("sale_id", *[F.col(f"r.{c}__v").alias(c) for c in rest], landed_at.alias("landed_at"))
