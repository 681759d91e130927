"""How the work on customers is dealt out to tasks."""

import re
from lakeledger.operators.recommend import recommend_products

SALES = "sale_id string, customer_id string, product_name string"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scores_stay_with_their_customer(spark):
    rows = [(f"s{i}", f"c{i % 5}", "abcd"[i % 4]) for i in range(10)]
    found = recommend_products(spark.createDataFrame(rows, SALES))
    assert not re.search(r"hashpartitioning\(customer_id#\d+, \w+#", plan(found))
    bought = {(customer, product) for _, customer, product in rows}
    got = {(r["customer_id"], r["product_name"]) for r in found.collect()}
    assert got and not got & bought
