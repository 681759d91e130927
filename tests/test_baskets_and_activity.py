"""Product sets and active customers against exact counts, on the tables and on made-up sales."""

import datetime as dt
import itertools
from collections import defaultdict

import pytest

from lakeledger.operators import baskets
from lakeledger.plans import dataset


def rules_by_hand(baskets_, share, least):
    """Count every set of products that is in a basket at all, level by level."""
    buyers = lambda products: sum(set(products) <= b for b in baskets_)
    enough = lambda n: n >= least and n >= share * len(baskets_)
    frequent = [(p,) for p in sorted(set().union(*baskets_)) if enough(buyers([p]))]
    rules = {}
    while frequent:
        larger = {tuple(sorted({*a, *b})) for a, b in itertools.combinations(frequent, 2)}
        frequent = [s for s in larger if len(s) == len(frequent[0]) + 1 and enough(buyers(s))]
        for products, p in ((s, p) for s in frequent for p in s):
            rest = tuple(q for q in products if q != p)
            n, confidence = buyers(products), buyers(products) / buyers(rest)
            rules[rest, p] = (n, n / len(baskets_), confidence, confidence / (buyers([p]) / len(baskets_)))
    return rules


def found_rules(df):
    return {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in df.collect()}


def test_product_sets_of_the_tables(spark, sf0001):
    sales = dataset.valid_sales(spark, sf0001).select("customer_id", "product_name").dropna().collect()
    bought = defaultdict(set)
    for customer, product in sales:
        bought[customer].add(product.strip(" ").lower())
    want, found = rules_by_hand(list(bought.values()), 0.01, 5), found_rules(dataset.frequent_product_sets(spark, sf0001))
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def test_product_sets_with_a_customer_who_bought_everything(spark):
    many = [f"p{i:02d}" for i in range(30)]
    rows = [("walk-in", p) for p in many] + [(f"c{i}", p) for i in range(7) for p in (" A", "b ", "C")] + [(f"d{i}", "a") for i in range(5)]
    rows += [(None, "a"), ("e", None), ("c1", "a")]
    found = found_rules(baskets.frequent_product_sets(spark.createDataFrame(rows, "customer_id string, product_name string")))
    want = rules_by_hand([set(many), *[{"a", "b", "c"}] * 7, *[{"a"}] * 5], 0.01, 5)
    assert found.keys() == want.keys() and len(want) == 9
    assert all(found[k] == pytest.approx(want[k]) for k in want)
    assert baskets.frequent_product_sets(spark.createDataFrame([], "customer_id string, product_name string")).isEmpty()


def test_active_customers_within_five_percent(spark, sf001):
    customers = defaultdict(set)
    for day, customer in dataset.valid_sales(spark, sf001).select("sale_date", "customer_id").dropna().collect():
        customers[day].add(customer)
    found = dataset.active_customers(spark, sf001).collect()
    assert sorted(r.sale_date for r in found) == sorted(d for d in customers if d <= dataset.REPORT_DATE)
    for row in found:
        for days, estimate in zip((7, 30, 90), tuple(row)[1:]):
            period = [row.sale_date - dt.timedelta(n) for n in range(days + 1)]
            exact = len(set().union(*(customers.get(d, set()) for d in period)))
            assert abs(estimate - exact) <= 0.05 * exact
