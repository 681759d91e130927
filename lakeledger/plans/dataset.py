"""Named queries over a dataset folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns a DataFrame with the report's
default parameters.  Jobs that write (the ETL run, landing, summaries,
the warehouse load) write under a fresh folder in the session's shared
checkpoint folder and return what they wrote, read back.

Tables: ``sale_records`` (raw sales as delivered), ``raw_lines`` (the
landing zone as text lines), ``object_inventory`` (stored object versions),
``object_storage_classes`` (the class each version is stored in) and
``tier_prices`` (storage list prices).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators import activity, baskets, customers, forecast, history, quality, recommend, refunds, reports, scores, storage, storage_history
from lakeledger.operators import enrich as enrichment
from lakeledger.operators.enrich import conform_types, invalid_rows
from lakeledger.operators.enrich import deduplicate_sales as dedupe
from lakeledger.operators.enrich import valid_sales as valid_only
from lakeledger.plans import pipeline
from lakeledger.schema import PROCESSED_COLUMNS
from lakeledger.session import new_work_dir, read_table, reliable_checkpoint
from lakeledger.sources import clustering, compaction, erasure, publish, raw_zone, sinks, warehouse

# The sales tables describe activity up to this date: the reference date of
# the period reports, and the processing time of a run over them.
REPORT_DATE = dt.date(2025, 12, 15)
RUN_TS = dt.datetime(2025, 12, 15, tzinfo=dt.timezone.utc)
REPORT_YEAR = 2024
DAY_RANGE = (dt.date(2025, 11, 1), dt.date(2025, 11, 30))
FIRST_PUBLICATION = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.enrich_sales(read_table(spark, data_dir, "sale_records"), RUN_TS)


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_only(read_table(spark, data_dir, "sale_records"), RUN_TS)


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_types(read_table(spark, data_dir, "sale_records"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")


def _inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_inventory")


# Enrichment and validation.
def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid(spark, data_dir)


def invalid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_rows(_enriched(spark, data_dir))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.run_counts(_enriched(spark, data_dir))


def deduplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe(read_table(spark, data_dir, "sale_records"))


def sale_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.sale_version_history(read_table(spark, data_dir, "sale_records"))


def recover_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.recover_sales(read_table(spark, data_dir, "sale_records"), RUN_TS)


def trailing_days_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trailing_days(_valid(spark, data_dir), 30, REPORT_DATE)


def sales_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.in_year(_valid(spark, data_dir), REPORT_YEAR)


def preview_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(_valid(spark, data_dir))


# Reports.
def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = reports.daily_summary(_valid(spark, data_dir))
    root = new_work_dir(spark, "daily-summary")
    summary.write.partitionBy("year", "month").parquet(root)
    return spark.read.schema(summary.schema).parquet(root).select(*summary.columns)


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_summary(_valid(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_summary(_valid(spark, data_dir))


def recent_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_daily_sales(_valid(spark, data_dir), 30, REPORT_DATE)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_performance(_valid(spark, data_dir))


def regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.regional_sales(_valid(spark, data_dir))


def segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_sales(_valid(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_sales(_valid(spark, data_dir), REPORT_YEAR)


def payment_method_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_method_sales(_valid(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_trend(_valid(spark, data_dir), 7, REPORT_DATE)


def recent_regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_regional_sales(_valid(spark, data_dir), 30, REPORT_DATE)


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_sales(_valid(spark, data_dir), 90, REPORT_DATE)


def channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_sales(valid_only(read_table(spark, data_dir, "sale_records"), RUN_TS, keep=("channel",)))


def late_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_only(read_table(spark, data_dir, "sale_records"), RUN_TS, keep=("landed_at",))
    return reports.late_revenue_restatement(valid)


def current_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.current_daily_revenue(dedupe(read_table(spark, data_dir, "sale_records")))


def duplicate_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "sale_records")
    return reports.duplicate_revenue_impact(valid_only(records, RUN_TS), dedupe(records))


def approx_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_weekly_sales(_valid(spark, data_dir))


def partition_storage_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.partition_storage_estimate(_valid(spark, data_dir))


def regional_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.regional_growth(_valid(spark, data_dir))


def regional_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.regional_product_rank(_valid(spark, data_dir), REPORT_YEAR)


def high_value_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_value_orders(_valid(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dataset_profile(_valid(spark, data_dir))


# Customers.
def repeat_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_customer_value(_valid(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_lifetime_value(_valid(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_activity(_valid(spark, data_dir))


def frequent_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.frequent_customer_segments(_valid(spark, data_dir), 3, 60, REPORT_DATE)


def month_start_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.month_start_customer_sales(_valid(spark, data_dir))


def frequent_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.frequent_customer_sales(_valid(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_retention(_valid(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.customer_rfm_scores(_valid(spark, data_dir), REPORT_DATE)


def forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    current = dedupe(read_table(spark, data_dir, "sale_records")).filter("total_amount > 0")
    return forecast.forecast_revenue(current, REPORT_DATE)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_products(_valid(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each refund with the sale it reverses; also writes the net revenue of every sale."""
    columns = ("sale_id", "customer_id", "product_name", "total_amount", "sale_timestamp")
    current = reliable_checkpoint(dedupe(read_table(spark, data_dir, "sale_records")).select(*columns))
    links = reliable_checkpoint(refunds.match_refunds(current))
    refunds.net_revenue_per_sale(current, links).write.parquet(new_work_dir(spark, "net-revenue"))
    return refunds.with_original_net(links)


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers active in the week, month and quarter up to each day, from one stored sketch per day."""
    path = new_work_dir(spark, "customer-sketches")
    activity.daily_customer_sketches(_valid(spark, data_dir)).write.parquet(path)
    return activity.active_customers(spark.read.parquet(path), REPORT_DATE)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_product_sets(_valid(spark, data_dir))


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cross_sell_pairs(_valid(spark, data_dir))


def purchase_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.purchase_pair_counts(_valid(spark, data_dir))


# Data quality.
def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.completeness(_typed(spark, data_dir))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_ids(read_table(spark, data_dir, "sale_records"))


def consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.consistency_checks(_valid(spark, data_dir), REPORT_DATE)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_report(read_table(spark, data_dir, "sale_records"), REPORT_DATE)


def refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.refund_summary(_typed(spark, data_dir))


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_reasons(invalid_rows(_enriched(spark, data_dir)))


def late_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_summary(read_table(spark, data_dir, "sale_records"))


# Landing zone.
def read_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_zone.read_raw_json(_lines(spark, data_dir))


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_zone.read_raw_csv(_lines(spark, data_dir))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_zone.malformed_lines(_lines(spark, data_dir))


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_zone.evolve_schema(_lines(spark, data_dir))


def raw_zone_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_zone.raw_zone_file_stats(_lines(spark, data_dir))


def json_csv_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_zone.json_csv_reconciliation(_lines(spark, data_dir))


# Storage.
def assign_storage_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.assign_storage_tier(_inventory(spark, data_dir), REPORT_DATE)


def storage_cost_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    tiered = storage.assign_storage_tier(_inventory(spark, data_dir), REPORT_DATE)
    return storage.storage_cost_by_tier(tiered, read_table(spark, data_dir, "tier_prices"))


def storage_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage_history.storage_cost_history(_inventory(spark, data_dir), read_table(spark, data_dir, "tier_prices"), REPORT_DATE)


def storage_tier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    stored, prices = (read_table(spark, data_dir, t) for t in ("object_storage_classes", "tier_prices"))
    return storage.storage_tier_audit(_inventory(spark, data_dir), stored, prices, REPORT_DATE)


def version_bytes_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.version_bytes_by_zone(_inventory(spark, data_dir))


def partition_storage_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.partition_storage_actual(_valid(spark, data_dir), _inventory(spark, data_dir))


# Jobs that write.
def run_sales_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.run_sales_etl(_lines(spark, data_dir), new_work_dir(spark, "sales-etl"), RUN_TS)


def write_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.write_summaries(_valid(spark, data_dir), new_work_dir(spark, "summaries"))


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "landing")
    records = read_table(spark, data_dir, "sale_records")
    return sinks.land_raw_files(records, f"{root}/json", f"{root}/csv")


def load_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "warehouse")
    name = f"sales_fact_{uuid.uuid4().hex[:12]}"
    valid = _valid(spark, data_dir)
    buckets = warehouse.buckets_for(valid.count())
    warehouse.create_fact_table(spark, name, location=f"{root}/{name}", buckets=buckets)
    rejected = warehouse.load_fact_table(valid, name, buckets)
    rejected.write.mode("overwrite").parquet(f"{root}/rejected_rows")
    return spark.table(name).select(*[c for c in PROCESSED_COLUMNS if c != "is_valid"])


def processed_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "processed")
    start, end = DAY_RANGE
    sinks.write_processed(reports.in_folder_days(_valid(spark, data_dir), start, end), root)
    return reports.in_folder_days(raw_zone.read_processed(spark, root), start, end)


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return compaction.compact_raw_zone(_lines(spark, data_dir), new_work_dir(spark, "compacted"))


def erase_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines taken from each landed file; processed sales, quarantine and summaries are rebuilt from the cleaned files."""
    root = new_work_dir(spark, "erasure")
    erased = erasure.erase_inactive_customers(_lines(spark, data_dir), f"{root}/raw", REPORT_DATE)
    pipeline.run_sales_etl(erasure.read_cleaned(spark, f"{root}/raw", "*.json"), root, RUN_TS)
    return erased


def publish_sales_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """What readers find after a publication, after one that stopped half-way, and after the next."""
    records = read_table(spark, data_dir, "sale_records")
    zone = publish.SalesZone(spark, new_work_dir(spark, "sales-zone"))
    zone.prepare()
    zone.publish(valid_only(records.filter(F.col("landed_at") < F.lit(FIRST_PUBLICATION)), RUN_TS))
    found = [(1, *row) for row in zone.row_counts()]
    zone.write_sales(valid_only(records, RUN_TS))
    found += [(2, *row) for row in zone.row_counts()]
    zone.publish(valid_only(records, RUN_TS))
    found += [(3, *row) for row in zone.row_counts()]
    return spark.createDataFrame(found, "publication int, dataset string, rows long")


def cluster_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["sale_date", "region", "customer_id"]
    return clustering.write_clustered(_valid(spark, data_dir), new_work_dir(spark, "clustered-sales"), columns)
