"""Physical plans: pruning reaches the scan, top-k stays top-k, nothing runs as a Python UDF or a Cartesian product."""

import contextlib
import io
import tempfile

import pytest
from lakeledger.operators.enrich import enrich_sales
from lakeledger.plans import dataset

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
WRITE_JOBS = {"run_sales_etl", "write_summaries", "land_raw_files", "load_fact_table", "processed_day_range"}
PLAIN_QUERIES = [
    name
    for name, fn in vars(dataset).items()
    if callable(fn)
    and getattr(fn, "__module__", None) == dataset.__name__
    and not name.startswith("_")
    and name not in WRITE_JOBS
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_report_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(dataset.recent_regional_sales(spark, sf0001))
    read_schema = plan.split("ReadSchema: ")[1].splitlines()[0]
    assert "customer_id" not in read_schema and "product_name" not in read_schema


def test_top_k_is_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_of(dataset.high_value_orders(spark, sf0001))
    assert "TakeOrderedAndProject" in plan_of(dataset.customer_lifetime_value(spark, sf0001))


@pytest.mark.parametrize("name", PLAIN_QUERIES)
def test_no_python_or_cartesian_nodes(spark, sf0001, name):
    plan = plan_of(getattr(dataset, name)(spark, sf0001))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_valid_sales_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(dataset.regional_sales(spark, sf0001))
    pushed = plan.split("PushedFilters: ")[1].splitlines()[0]
    assert "IsNotNull(sale_id)" in pushed and "GreaterThan(total_amount,0.0)" in pushed
