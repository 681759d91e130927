"""Customer scores from 1 to 5 on recency, frequency and spending."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.operators.reports import as_date
from lakeledger.session import reliable_checkpoint

#: Scores go from 1 to this.
LEVELS = 5


def _score_floors(values: DataFrame) -> dict[str, list[tuple[int, object]]]:
    """For each measure of ``values(measure, value)``, the smallest value of every score that occurs.

    Distinct values are sorted by range over all tasks; running sums within a
    range and over the ranges give how many customers are worse.  At most
    ``LEVELS`` rows per measure come back.
    """
    counted = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    # Checkpointed, so that a retried task cannot move a value to another range.
    ranged = reliable_checkpoint(counted.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()))
    before = Window.unboundedPreceding, -1
    parts = ranged.groupBy("measure", "part").agg(F.sum("n").alias("in_part"))
    parts = parts.select(
        "measure",
        "part",
        F.coalesce(F.sum("in_part").over(Window.partitionBy("measure").orderBy("part").rowsBetween(*before)), F.lit(0)).alias("below"),
        F.sum("in_part").over(Window.partitionBy("measure")).alias("customers"),
    )
    inside = F.sum("n").over(Window.partitionBy("measure", "part").orderBy("value").rowsBetween(*before))
    worse = F.col("below") + F.coalesce("inside", F.lit(0))
    floors = (
        ranged.withColumn("inside", inside)
        .join(F.broadcast(parts), ["measure", "part"])  # one row per measure and task
        .groupBy("measure", (1 + F.floor(LEVELS * worse / F.col("customers"))).cast("int").alias("score"))
        .agg(F.min("value").alias("floor"))
    )
    found: dict[str, list[tuple[int, object]]] = {}
    for row in floors.orderBy("measure", "score").collect():
        found.setdefault(row["measure"], []).append((row["score"], row["floor"]))
    return found


def customer_rfm_scores(valid: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Recency, frequency and spending of every customer up to ``as_of``, each scored from 1 to 5.

    A score is 1 plus the number of whole fifths of all customers that do
    strictly worse, so equal values get equal scores.  Sales without a
    customer or date are left out; repeated rows count.
    """
    dated = valid.filter(F.col("customer_id").isNotNull() & (F.col("sale_date") <= as_date(as_of)))
    customers = reliable_checkpoint(
        dated.groupBy("customer_id").agg(
            F.datediff(as_date(as_of), F.max("sale_date")).cast("int").alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("total_amount").cast("decimal(22,2)").alias("monetary"),
        )
    )
    measures = {"recency": -F.col("recency_days"), "frequency": F.col("frequency"), "monetary": F.col("monetary")}
    entries = [F.struct(F.lit(name).alias("measure"), value.cast("decimal(22,2)").alias("value")) for name, value in measures.items()]
    floors = _score_floors(customers.select(F.inline(F.array(*entries))))

    def score(name: str) -> Column:
        reached = [F.when(measures[name] >= F.lit(floor), F.lit(level)) for level, floor in reversed(floors.get(name, []))]
        return reduce(lambda a, b: F.coalesce(a, b), reached, F.lit(None).cast("int")).alias(f"{name}_score")

    return customers.select("*", *[score(name) for name in measures])
