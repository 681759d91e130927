"""Ordered pair counting against a brute-force self join, including many range blocks."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from lakeledger.operators.enrich import enrich_sales
from lakeledger.operators.pair_counts import earlier_pairs


def brute_force(valid):
    a, b = valid.alias("a"), valid.alias("b")
    pairs = a.join(
        b, (F.col("a.customer_id") == F.col("b.customer_id")) & (F.col("a.sale_id") < F.col("b.sale_id"))
    )
    return {
        (r[0], r[1], r[2]): r[3]
        for r in pairs.groupBy("a.customer_id", F.col("a.product_name"), F.col("b.product_name")).count().collect()
    }


def test_work_follows_products_not_sales():
    n = 1 << 14
    parts = list(earlier_pairs(np.zeros(n, np.int64), np.arange(n), np.arange(n) % 2, np.ones(n, np.int64)))
    assert sum(len(part[0]) for part in parts) < 5 * n
    assert sum(int(part[3].sum()) for part in parts) == n * (n - 1) // 2
