"""Refunds linked to sales, worked out by hand on made-up rows."""

import datetime as dt
from decimal import Decimal

from lakeledger.operators import refunds

SCHEMA = "sale_id string, customer_id string, product_name string, total_amount decimal(12,2), sale_timestamp timestamp_ntz"


def at(day, hour):
    return dt.datetime(2025, 3, day, hour)


def test_refunds_find_the_latest_earlier_sale(spark):
    rows = [
        ("s1", "c", "p", 100, at(1, 9)), ("s2", "c", "p", 80, at(3, 9)), ("s3", "c", "p", 70, at(3, 9)), ("s4", "c", "q", 60, at(3, 9)),
        ("r-same-day", "c", "p", -10, at(3, 10)), ("r-later-day", "c", "p", -20, at(9, 1)), ("r-older", "c", "p", -30, at(2, 1)),
        ("r-same-moment", "c", "p", -5, at(3, 9)), ("r-first", "c", "q", -5, at(1, 1)), ("r-nobody", None, "p", -5, at(9, 1)),
        ("r-no-time", "c", "p", -5, None), ("zero", "c", "p", 0, at(4, 1)),
    ]
    current = spark.createDataFrame([(*r[:3], Decimal(r[3]), r[4]) for r in rows], SCHEMA)
    links = refunds.match_refunds(current)
    found = {r.refund_id: (r.original_sale_id, r.original_net) for r in refunds.with_original_net(links).collect()}
    assert found == {
        "r-same-day": ("s3", 40), "r-later-day": ("s3", 40), "r-older": ("s1", 65), "r-same-moment": ("s1", 65),
        "r-first": (None, None), "r-nobody": (None, None), "r-no-time": (None, None),
    }
    net = {r.sale_id: (r.refunded_amount, r.net_amount) for r in refunds.net_revenue_per_sale(current, links).collect()}
    assert net == {"s1": (35, 65), "s2": (0, 80), "s3": (30, 40), "s4": (0, 60)}
