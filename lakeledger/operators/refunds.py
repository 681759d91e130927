"""Refunds and the sales that they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEY = ["customer_id", "product_name"]


def match_refunds(current: DataFrame) -> DataFrame:
    """Link each refund to the latest earlier sale of the same customer and product.

    ``current`` holds one typed row per ``sale_id``; a refund has a negative
    amount, a sale a positive one.  Of sales at the same time the greatest id
    wins.  Refunds without a customer, product or time match nothing and keep
    NULLs in the ``original_`` columns.  ``original_net`` is what is left of
    the sale after all refunds linked to it.

    The last sale before a refund is looked up within the refund's own day
    first.  Earlier days are one row each per customer and product, so even
    the walk-in account's history is never sorted in one task.
    """
    moves = current.filter(F.col("total_amount") != 0).withColumn("day_of", F.to_date("sale_timestamp"))
    complete = F.col("customer_id").isNotNull() & F.col("product_name").isNotNull() & F.col("sale_timestamp").isNotNull()
    is_sale = F.col("total_amount") > 0
    keyed = moves.filter(complete)

    # A refund sorts before the sales of the same moment, so these don't count as earlier.
    earlier = (
        Window.partitionBy(*_KEY, "day_of")
        .orderBy("sale_timestamp", is_sale, "sale_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sale = F.when(is_sale, F.struct("sale_timestamp", "sale_id", "total_amount"))
    refunds = keyed.withColumn("same_day", F.last(sale, ignorenulls=True).over(earlier)).filter(~is_sale)

    days = keyed.groupBy(*_KEY, "day_of").agg(F.max(sale).alias("last_sale"))
    before = Window.partitionBy(*_KEY).orderBy("day_of").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*_KEY, "day_of", F.last("last_sale", ignorenulls=True).over(before).alias("other_day"))

    columns = [F.col("sale_id").alias("refund_id"), *_KEY, (-F.col("total_amount")).cast("decimal(12,2)").alias("refunded_amount")]
    original = F.coalesce("same_day", "other_day")
    linked = refunds.join(days, [*_KEY, "day_of"]).select(
        *columns, original["sale_id"].alias("original_sale_id"), original["total_amount"].alias("original_amount")
    )
    alone = moves.filter(~complete & ~is_sale).select(
        *columns, F.lit(None).cast("string").alias("original_sale_id"), F.lit(None).cast("decimal(12,2)").alias("original_amount")
    )
    return linked.unionByName(alone)


def _refunded(links: DataFrame) -> DataFrame:
    return (
        links.filter(F.col("original_sale_id").isNotNull())
        .groupBy("original_sale_id")
        .agg(F.sum("refunded_amount").cast("decimal(22,2)").alias("refunded"))
    )


def with_original_net(links: DataFrame) -> DataFrame:
    """``links`` from :func:`match_refunds` with ``original_net``: the original's amount less all its refunds."""
    net = (F.col("original_amount") - F.col("refunded")).cast("decimal(22,2)")
    return links.join(_refunded(links), "original_sale_id", "left").select(*links.columns, net.alias("original_net"))


def net_revenue_per_sale(current: DataFrame, links: DataFrame) -> DataFrame:
    """Every sale with its amount, what was refunded of it (0 if nothing) and the rest."""
    refunded = F.coalesce("refunded", F.lit(0)).cast("decimal(22,2)")
    sales = current.filter(F.col("total_amount") > 0).select("sale_id", "total_amount")
    return sales.join(_refunded(links), F.col("sale_id") == F.col("original_sale_id"), "left").select(
        "sale_id",
        "total_amount",
        refunded.alias("refunded_amount"),
        (F.col("total_amount") - refunded).cast("decimal(22,2)").alias("net_amount"),
    )
