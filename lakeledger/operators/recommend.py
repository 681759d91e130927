"""Products that fit what a customer has bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.session import reliable_checkpoint


#: Rows of customers and products that a task scores, and pairs of similar products that every task may hold.
ROWS_PER_TASK, PAIRS_IN_MEMORY = 100_000, 500_000


def recommend_products(valid: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` products per customer that they have not bought, best first.

    Two products are as similar as their buyers overlap: buyers of both over
    the root of the product of their buyers.  A product's score is the sum of
    its similarities to all that the customer has bought.  Names are compared
    without case and outer blanks.  Sales first collapse to one row per
    customer and product, so the work follows the catalog and the number of
    customers, not how often a walk-in account buys.  These rows are dealt out
    by customer once; with a catalog whose similar pairs fit in memory, the
    scores, many times as many, are made and ranked where their customer is.
    """
    product = F.lower(F.trim("product_name"))
    bought = reliable_checkpoint(
        valid.filter(F.col("customer_id").isNotNull() & F.col("product_name").isNotNull())
        .select("customer_id", product.alias("product_name"))
        .distinct()
    )
    bought = bought.repartition(bought.count() // ROWS_PER_TASK + bought.sparkSession.sparkContext.defaultParallelism, "customer_id")
    other = bought.select("customer_id", F.col("product_name").alias("other"))
    both = bought.join(other, "customer_id").groupBy("product_name", "other").agg(F.count(F.lit(1)).alias("both"))
    both = reliable_checkpoint(both)
    # A product shares all its buyers with itself.
    own = F.col("product_name") == F.col("other")
    buyers = both.filter(own).select("product_name", F.col("both").alias("buyers"))
    similar = (
        both.join(buyers, "product_name")
        .join(buyers.select(F.col("product_name").alias("other"), F.col("buyers").alias("other_buyers")), "other")
        .select("product_name", "other", own.alias("own"), (F.col("both") / F.sqrt(F.col("buyers") * F.col("other_buyers"))).alias("similarity"))
    )
    similar = F.broadcast(similar) if both.count() <= PAIRS_IN_MEMORY else similar
    scored = (
        bought.join(similar, "product_name")
        .groupBy("customer_id", F.col("other").alias("product_name"))
        .agg(F.round(F.sum("similarity"), 6).alias("score"), F.max("own").alias("has"))
        .filter(~F.col("has") & (F.col("score") > 0))
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_name")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("customer_id", "rank", "product_name", "score")
