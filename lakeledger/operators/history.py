"""Every version that a sale has had, with the time in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.operators.enrich import conform_types, nulls_last
from lakeledger.schema import SALE_FIELDS


def sale_version_history(records: DataFrame) -> DataFrame:
    """One row per version of each sale: its fields, its number and the period ``valid_from`` to ``valid_to``.

    A record landed with the same fields as the one before it continues that
    version; a return to older content opens a new one.  Of several records
    landed at once, the one that ``deduplicate_sales`` prefers counts.  The
    current version has no ``valid_to``.  Records without an id or a landing
    time have no place in a history and are left out.

    Records landed at once are reduced before the shuffle, so an id that is
    delivered over and over brings one row per landing time to its task.
    """
    rest = [c for c in SALE_FIELDS if c != "sale_id"]
    typed = conform_types(records, keep=("landed_at",)).filter("sale_id is not null and landed_at is not null")
    landed = typed.groupBy("sale_id", "landed_at").agg(F.min(F.struct(*nulls_last(rest))).alias("fields"))
    in_order = Window.partitionBy("sale_id").orderBy("landed_at")
    changed = landed.withColumn("before", F.lag("fields").over(in_order)).filter(~F.col("fields").eqNullSafe(F.col("before")))
    return changed.select(
        "sale_id",
        *[F.col(f"fields.{c}__v").alias(c) for c in rest],
        F.row_number().over(in_order).alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_order).alias("valid_to"),
    )
