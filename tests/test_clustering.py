"""How much of the clustered sales a filter on one column reads."""

from collections import Counter

from pyspark.sql import functions as F

from lakeledger.plans import dataset


def test_each_column_alone_prunes_files(spark, sf001):
    valid = dataset.valid_sales(spark, sf001)
    files = dataset.cluster_sales(spark, sf001).collect()
    total = valid.count()
    assert len(files) == 64 and sum(f["rows"] for f in files) == total and max(f["rows"] for f in files) <= 2 * total / 64
    for column in ("sale_date", "region", "customer_id"):
        counts = Counter(dict(valid.filter(F.col(column).isNotNull()).groupBy(column).count().collect()))
        ends = [(f[f"min_{column}"], f[f"max_{column}"]) for f in files if f[f"min_{column}"] is not None]
        excess = [sum(low <= value <= high for low, high in ends) / len(files) - n / total for value, n in counts.items()]
        assert sum(excess) / len(excess) < 0.5
