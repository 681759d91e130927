"""Products that many customers have bought together, in sets of any size."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.session import reliable_checkpoint


def frequent_product_sets(valid: DataFrame, share: float = 0.01, least: int = 5) -> DataFrame:
    """Rules between the products of every frequent set, one per set and product in it.

    A customer's basket is the set of products in their whole history, without
    regard to case and outer spaces.  A set is frequent if ``share`` of all
    customers with a basket, and at least ``least`` of them, have bought all of
    it.  Sets grow from smaller frequent ones only, so a customer who has
    bought everything costs no more than others.  ``customers`` have bought the
    whole set; ``support`` is their share of all, ``confidence`` their share of
    those who bought the ``antecedent``, and ``lift`` that over the share of
    all who bought the ``consequent``.
    """
    products = valid.select("customer_id", F.lower(F.trim("product_name")).alias("product")).dropna().distinct()
    baskets = reliable_checkpoint(products.groupBy("customer_id").agg(F.collect_list("product").alias("items")).select("items"))
    customers = max(baskets.count(), 1)
    enough = max(least, -int(-customers * share * (1 - 1e-12) // 1))
    # Half a customer less keeps rounding from moving the bound.
    model = FPGrowth(minSupport=min((enough - 0.5) / customers, 1.0), minConfidence=0.0).fit(baskets)
    rules = model.associationRules.filter(F.size("antecedent") > 0)
    together = F.round(F.col("support") * customers).cast("long")
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"), together.alias("customers"), "support", "confidence", "lift"
    )
