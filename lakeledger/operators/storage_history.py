"""What stored objects have cost day by day, replaced versions included.

Nothing is counted per day and object.  Each version adds its bytes on the day
that it enters a storage class and takes them away on the day that it leaves;
running sums over these changes give every day in between.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions import utc_date
from lakeledger.operators.reports import as_date
from lakeledger.operators.storage import DEFAULT_POLICY, TIB, distinct_versions


def _class_ages(policy: dict[str, dict[str, int]]) -> Column:
    """For the row's zone, each storage class with the first age in days that it holds for and the next class's."""

    def ages(classes: dict[str, int]) -> Column:
        steps = sorted([*((days, name) for name, days in classes.items()), *([] if 0 in classes.values() else [(0, "STANDARD")])])
        ends = [*(days for days, _ in steps[1:]), None]
        return F.array(*[
            F.struct(F.lit(name).alias("storage_class"), F.lit(days).alias("first"), F.lit(end).cast("int").alias("end"))
            for (days, name), end in zip(steps, ends)
        ])

    found = ages({})
    for zone, classes in policy.items():
        found = F.when(F.col("zone") == zone, ages(classes)).otherwise(found)
    return found


def storage_cost_history(
    inventory: DataFrame, prices: DataFrame, as_of: dt.date | str | None = None, policy: dict[str, dict[str, int]] | None = None
) -> DataFrame:
    """Bytes and monthly cost per day, zone and storage class, up to ``as_of``.

    An object's newest version by a day is its current one, whose class
    follows from its age on that day.  Older versions stay stored in the class
    they had when the next one came.  Delete markers replace versions but hold
    nothing.  Repeated listings count once.  A class without a price costs NULL.
    """
    end = F.date_add(as_date(as_of), 1)  # the first day that isn't reported
    newest = Window.partitionBy("zone", "object_key").orderBy("last_modified", "is_latest", "version_id")
    born = utc_date("last_modified")
    versions = distinct_versions(inventory).select(
        "zone", "is_delete_marker", F.coalesce("size_bytes", F.lit(0)).alias("size"), born.alias("born"), F.lead(born).over(newest).alias("replaced")
    )
    gone = F.least(F.coalesce("replaced", end), end)
    age = F.datediff("replaced", "born")

    def spell(step: Column, start: Column, stop: Column, current: bool) -> Column:
        size, none = F.col("size"), F.lit(0).cast("long")
        return F.struct(
            step["storage_class"].alias("storage_class"), start.alias("start"), stop.alias("stop"),
            (size if current else none).alias("current"), (none if current else size).alias("old"),
        )

    steps = _class_ages(DEFAULT_POLICY if policy is None else policy)
    while_current = F.transform("steps", lambda s: spell(
        s, F.date_add("born", s["first"]), F.least(F.coalesce(F.date_add("born", s["end"]), gone), gone), True))
    held_then = F.filter("steps", lambda s: (age >= s["first"]) & (s["end"].isNull() | (age < s["end"])))
    once_replaced = F.when(F.col("replaced").isNotNull(), F.transform(held_then, lambda s: spell(s, F.col("replaced"), end, False)))
    spells = versions.filter("not is_delete_marker").withColumn("steps", steps).select(
        "zone", F.explode(F.concat(while_current, F.coalesce(once_replaced, F.array()))).alias("spell")
    )
    change = lambda day, sign: F.struct(F.col(f"spell.{day}").alias("day"), F.lit(sign).alias("sign"))
    changes = spells.filter("spell.start < spell.stop").select("zone", "spell.*", F.explode(F.array(change("start", 1), change("stop", -1))).alias("change"))
    sign = F.col("change.sign")
    per_day = changes.groupBy("zone", "storage_class", F.col("change.day").alias("day")).agg(
        F.sum(sign).alias("versions"), F.sum(sign * F.col("current")).alias("current"), F.sum(sign * F.col("old")).alias("old")
    )
    # One row per day at most: these windows grow with the calendar, not with the objects.
    days = Window.partitionBy("zone", "storage_class").orderBy("day")
    held = per_day.select(
        "zone", "storage_class", "day", F.lead("day").over(days).alias("until"), *[F.sum(c).over(days).alias(c) for c in ("versions", "current", "old")]
    )
    every = held.filter("versions > 0 and day < until").withColumn("day", F.explode(F.sequence("day", F.date_sub("until", 1))))
    stored = (F.col("current") + F.col("old")).cast("double")
    return every.join(prices.select("storage_class", "usd_per_tb_month"), "storage_class", "left").select(
        "day", "zone", "storage_class",
        F.col("current").alias("current_bytes"), F.col("old").alias("replaced_bytes"),
        (stored / F.lit(float(TIB)) * F.col("usd_per_tb_month")).alias("monthly_usd"),
    )
