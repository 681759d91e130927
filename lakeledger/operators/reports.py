"""Revenue reports over valid sales.

Every report is one ``groupBy().agg()``: Spark adds a partial (map-side)
aggregation before the shuffle, so hot groups such as a popular day or
region combine inside each task and only one row per group and task
crosses the network.  Money is summed as exact decimals; averages are the
exact sum divided by the non-NULL count, as double.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions import folder_date, utc_date

# Rough on-disk size of one processed row, used by the storage estimate.
KB_PER_ROW = 100


def as_date(value: dt.date | str | None) -> Column:
    """A date literal, or today's date when ``value`` is None."""
    if value is None:
        return F.current_date()
    return F.lit(str(value)).cast("date")


def revenue(alias: str, column: str = "total_amount") -> Column:
    return F.sum(column).alias(alias)


def mean_amount(alias: str, column: str = "total_amount") -> Column:
    """Exact decimal sum over the non-NULL count, as double (NULL when there is none)."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column).cast("double")).alias(alias)


def orders(alias: str) -> Column:
    return F.count(F.lit(1)).alias(alias)


def trailing_days(df: DataFrame, days: int, as_of: dt.date | str | None = None, prune_folders: bool = False) -> DataFrame:
    """Keep rows with ``sale_date >= as_of - days``.

    The lower bound is included and there is no upper bound, so ``days + 1``
    dates up to ``as_of`` stay, plus any later ones; NULL dates drop out.
    With ``prune_folders`` the same bound is also applied to the year/month
    partition columns, letting a partitioned scan skip older folders; use it
    only where folder dates never run ahead of ``sale_date``.
    """
    lower = F.date_sub(as_date(as_of), days)
    out = df.filter(F.col("sale_date") >= lower)
    if prune_folders:
        out = out.filter(
            (F.col("year") > F.year(lower))
            | ((F.col("year") == F.year(lower)) & (F.col("month") >= F.month(lower)))
        )
    return out


def in_year(df: DataFrame, year: int) -> DataFrame:
    """Equality on the year partition value: prunes folders in a partitioned scan."""
    return df.filter(F.col("year") == F.lit(year))


def in_folder_days(df: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows whose folder date (year, month, day) lies in ``[start, end]``.

    The bound is written on the partition columns themselves (year, then
    month, then day), which Spark turns into partition filters so folders
    outside the range are never listed or read.
    """
    s = dt.date.fromisoformat(str(start))
    e = dt.date.fromisoformat(str(end))
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    after_start = (y > s.year) | ((y == s.year) & ((m > s.month) | ((m == s.month) & (d >= s.day))))
    before_end = (y < e.year) | ((y == e.year) & ((m < e.month) | ((m == e.month) & (d <= e.day))))
    folder = folder_date(y, m, d)
    return df.filter(after_start & before_end & folder.between(F.lit(s), F.lit(e)))


def daily_summary(valid: DataFrame) -> DataFrame:
    """Per day folder and sale date: orders, revenue, average, distinct customers and products."""
    return (
        valid.groupBy("year", "month", "day", "sale_date")
        .agg(
            orders("total_orders"),
            revenue("total_sales"),
            mean_amount("avg_order_value"),
            F.countDistinct("customer_id").alias("unique_customers"),
            F.countDistinct("product_name").alias("products_sold"),
        )
        .orderBy("sale_date", "year", "month", "day")
    )


def product_summary(valid: DataFrame) -> DataFrame:
    """Per product: ``units_sold`` counts rows (not quantity), revenue, mean unit price."""
    return (
        valid.groupBy("product_name")
        .agg(orders("units_sold"), revenue("revenue"), mean_amount("avg_unit_price", "unit_price"))
        .orderBy(F.desc("revenue"), F.asc_nulls_last("product_name"))
    )


def region_summary(valid: DataFrame) -> DataFrame:
    return (
        valid.groupBy("region")
        .agg(orders("orders"), revenue("revenue"), mean_amount("avg_order_value"))
        .orderBy(F.desc("revenue"), F.asc_nulls_last("region"))
    )


def recent_daily_sales(valid: DataFrame, days: int = 30, as_of: dt.date | str | None = None) -> DataFrame:
    return (
        trailing_days(valid, days, as_of)
        .groupBy("sale_date")
        .agg(orders("total_orders"), revenue("total_sales"), mean_amount("avg_order_value"))
        .orderBy(F.desc("sale_date"))
    )


def product_performance(valid: DataFrame) -> DataFrame:
    """Per product: rows sold, revenue, mean unit price and total estimated profit."""
    return (
        valid.groupBy("product_name")
        .agg(
            orders("units_sold"),
            revenue("revenue"),
            mean_amount("avg_unit_price", "unit_price"),
            F.sum("profit_margin").cast("decimal(22,2)").alias("total_profit"),
        )
        .orderBy(F.desc("revenue"), F.asc_nulls_last("product_name"))
    )


def regional_sales(valid: DataFrame) -> DataFrame:
    return (
        valid.groupBy("region")
        .agg(
            orders("orders"),
            revenue("revenue"),
            mean_amount("avg_order_value"),
            F.countDistinct("customer_id").alias("unique_customers"),
        )
        .orderBy(F.desc("revenue"), F.asc_nulls_last("region"))
    )


def segment_sales(valid: DataFrame) -> DataFrame:
    """Per sale-size segment; one customer can count in several segments."""
    return (
        valid.groupBy("customer_segment")
        .agg(
            orders("orders"),
            revenue("total_revenue"),
            mean_amount("avg_order_value"),
            F.countDistinct("customer_id").alias("customer_count"),
        )
        .orderBy(F.desc("total_revenue"))
    )


def monthly_sales(valid: DataFrame, year: int) -> DataFrame:
    return (
        in_year(valid, year)
        .groupBy("year", "month", "month_name")
        .agg(orders("orders"), revenue("revenue"), mean_amount("avg_order_value"))
        .orderBy("year", "month", F.asc_nulls_last("month_name"))
    )


def payment_method_sales(valid: DataFrame) -> DataFrame:
    return (
        valid.groupBy("payment_method")
        .agg(orders("orders"), revenue("total_revenue"), mean_amount("avg_order_value"))
        .orderBy(F.desc("total_revenue"))
    )


def daily_trend(valid: DataFrame, days: int = 7, as_of: dt.date | str | None = None) -> DataFrame:
    return (
        trailing_days(valid, days, as_of)
        .groupBy("sale_date", "day_of_week")
        .agg(orders("orders"), revenue("daily_revenue"), mean_amount("avg_order_value"))
        .orderBy(F.desc("sale_date"))
    )


def recent_regional_sales(valid: DataFrame, days: int = 30, as_of: dt.date | str | None = None) -> DataFrame:
    return (
        trailing_days(valid, days, as_of)
        .groupBy("region")
        .agg(orders("orders"), revenue("revenue"))
        .orderBy(F.desc("revenue"))
    )


def week_start(c: Column | str = "sale_date") -> Column:
    """The Monday on or before the date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "week")


def weekly_sales(valid: DataFrame, days: int = 90, as_of: dt.date | str | None = None) -> DataFrame:
    """Weekly totals with exact distinct counts; the oldest week can be partial."""
    return (
        trailing_days(valid, days, as_of)
        .groupBy(week_start().alias("week_start"))
        .agg(
            orders("total_orders"),
            revenue("weekly_revenue"),
            mean_amount("avg_order_value"),
            F.countDistinct("customer_id").alias("unique_customers"),
            F.countDistinct("product_name").alias("products_sold"),
        )
        .orderBy(F.desc("week_start"))
    )


def approx_weekly_sales(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Weekly totals over all history with HyperLogLog++ distinct counts.

    Orders, revenue and the average stay exact.  ``rsd`` is the sketch's
    relative standard deviation; 0.01 keeps the error far below 5%.  The
    sketches merge map-side, so no distinct values are shuffled.
    """
    return (
        valid.filter(F.col("sale_date").isNotNull())
        .groupBy(week_start().alias("week_start"))
        .agg(
            orders("total_orders"),
            revenue("weekly_revenue"),
            mean_amount("avg_order_value"),
            F.approx_count_distinct("customer_id", rsd).alias("unique_customers"),
            F.approx_count_distinct("product_name", rsd).alias("products_sold"),
        )
        .orderBy(F.desc("week_start"))
    )


def partition_storage_estimate(valid: DataFrame, kb_per_row: int = KB_PER_ROW) -> DataFrame:
    """Rows, revenue and ``rows x kb_per_row`` per year/month folder; reads no file sizes."""
    return (
        valid.groupBy("year", "month")
        .agg(orders("records"), revenue("revenue"))
        .withColumn("estimated_storage_kb", F.col("records") * F.lit(kb_per_row).cast("bigint"))
        .orderBy(F.desc("year"), F.desc("month"))
    )


def regional_growth(valid: DataFrame) -> DataFrame:
    """Monthly revenue per region with the previous month that has sales and the growth in %.

    The window runs over the aggregated (region, month) rows only, so its
    partitions hold one row per month, never raw sales.
    """
    monthly = valid.groupBy("region", "year", "month").agg(orders("orders"), revenue("revenue"))
    w = Window.partitionBy("region").orderBy("year", "month")
    prev = F.lag("revenue").over(w)
    return (
        monthly.withColumn("prev_month_revenue", prev)
        .withColumn(
            "growth_percentage",
            F.try_divide(
                (F.col("revenue") - F.col("prev_month_revenue")).cast("double"),
                F.col("prev_month_revenue").cast("double"),
            )
            * F.lit(100.0),
        )
        .orderBy(F.asc_nulls_last("region"), "year", "month")
    )


def regional_product_rank(valid: DataFrame, year: int) -> DataFrame:
    """Products ranked by revenue within each region; ties share a rank and leave a gap."""
    per_product = in_year(valid, year).groupBy("product_name", "region").agg(orders("orders"), revenue("revenue"))
    w = Window.partitionBy("region").orderBy(F.desc("revenue"))
    return per_product.withColumn("regional_rank", F.rank().over(w).cast("int")).orderBy(
        F.asc_nulls_last("region"), "regional_rank", F.asc_nulls_last("product_name")
    )


def high_value_orders(valid: DataFrame, min_amount: int | float = 1000, k: int = 20) -> DataFrame:
    """The ``k`` largest sales of at least ``min_amount``; ties broken on the other columns.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task
    keeps only its best ``k`` rows, so nothing is fully sorted.
    """
    cols = ["sale_id", "customer_id", "product_name", "total_amount", "region", "sale_date"]
    return (
        valid.filter(F.col("total_amount") >= F.lit(min_amount))
        .select(*cols)
        .orderBy(F.desc("total_amount"), *[F.asc_nulls_last(c) for c in cols if c != "total_amount"])
        .limit(k)
    )


def preview(valid: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` sales with their main columns, for a quick look after a run."""
    return valid.select("sale_id", "product_name", "total_amount", "region", "sale_date").limit(n)


def dataset_profile(valid: DataFrame) -> DataFrame:
    """One row: count, date range, revenue, average order value, distinct products and regions."""
    return valid.agg(
        orders("records"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        revenue("total_sales"),
        mean_amount("avg_order_value"),
        F.countDistinct("product_name").alias("products"),
        F.countDistinct("region").alias("regions"),
    )


def channel_sales(valid: DataFrame) -> DataFrame:
    """Per sales channel: orders, revenue, average order value and the first sale date.

    Records landed before the channel field existed carry a NULL channel and
    form their own group.  ``valid`` must keep the ``channel`` column.
    """
    return (
        valid.groupBy("channel")
        .agg(orders("orders"), revenue("revenue"), mean_amount("avg_order_value"), F.min("sale_date").alias("first_sale_date"))
        .orderBy(F.desc("revenue"))
    )


def late_revenue_restatement(valid: DataFrame, grace_days: int = 1) -> DataFrame:
    """Per year/month folder: revenue as reported at month close versus after late records arrived.

    A month closes ``grace_days`` after its last day; rows landed (UTC date
    of ``landed_at``) by then make the first report, later ones restate it.
    ``valid`` must keep ``landed_at``.  ``restatement_pct`` is the restated
    revenue as a share of the first report, NULL when nothing was reported.
    """
    month_start = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    close = F.date_add(F.last_day(month_start), grace_days)
    on_time = utc_date("landed_at") <= close
    amount = F.col("total_amount")
    monthly = valid.groupBy("year", "month").agg(
        F.count_if(on_time).alias("reported_records"),
        F.coalesce(F.sum(F.when(on_time, amount)), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("reported_revenue"),
        F.count_if(~on_time).alias("late_records"),
        revenue("final_revenue"),
    )
    restated = (F.col("final_revenue") - F.col("reported_revenue")).cast("decimal(22,2)")
    return (
        monthly.withColumn("restated_revenue", restated)
        .withColumn(
            "restatement_pct",
            F.try_divide(F.col("restated_revenue").cast("double"), F.col("reported_revenue").cast("double")) * F.lit(100.0),
        )
        .orderBy("year", "month")
    )


def current_daily_revenue(latest: DataFrame) -> DataFrame:
    """Daily orders and revenue over the current version of each sale.

    ``latest`` holds one row per sale id (see ``deduplicate_sales``), so a
    re-delivered correction replaces the earlier amount instead of adding
    to it.  Sales without a positive amount are left out; NULL dates form
    their own day.
    """
    return (
        latest.filter(F.col("total_amount") > 0)
        .groupBy("sale_date")
        .agg(orders("orders"), revenue("revenue"), mean_amount("avg_order_value"))
        .orderBy(F.desc_nulls_last("sale_date"))
    )


def duplicate_revenue_impact(valid: DataFrame, latest: DataFrame) -> DataFrame:
    """Per year/month folder: revenue as the reports count it versus over current versions only.

    ``valid`` holds every valid row (repeats and superseded versions
    included); ``latest`` holds one current version per sale id (see
    ``deduplicate_sales``), of which those with a positive amount count.
    The difference is what repeated deliveries and superseded versions add.
    Both sides aggregate to one row per month before the full outer join.
    """
    counted = valid.groupBy("year", "month").agg(orders("valid_records"), revenue("valid_revenue"))
    current = (
        latest.filter(F.col("total_amount") > 0)
        .groupBy("year", "month")
        .agg(orders("current_records"), revenue("current_revenue"))
    )
    zero = F.lit(0).cast("decimal(22,2)")
    joined = counted.join(current, ["year", "month"], "full_outer")
    valid_records = F.coalesce("valid_records", F.lit(0)).cast("bigint")
    current_records = F.coalesce("current_records", F.lit(0)).cast("bigint")
    valid_revenue = F.coalesce("valid_revenue", zero)
    current_revenue = F.coalesce("current_revenue", zero)
    return joined.select(
        "year",
        "month",
        valid_records.alias("valid_records"),
        valid_revenue.alias("valid_revenue"),
        current_records.alias("current_records"),
        current_revenue.alias("current_revenue"),
        (valid_records - current_records).alias("duplicate_records"),
        (valid_revenue - current_revenue).cast("decimal(22,2)").alias("duplicate_revenue"),
    ).orderBy("year", "month")
