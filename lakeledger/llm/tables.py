"""Small helpers that the corpus operators share: staging tables and naming kept rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.session import new_work_dir

#: White space between words: the ASCII characters 0x09-0x0D and the blank.
WORD = r"[^\x20\x09-\x0D]+"
#: Spark's setting that deletes a query's shuffle files when it ends, not when the driver next collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, purpose: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and return it read back, so that nothing recomputes it.

    ``free_shuffles`` gives the disk space of its shuffles back at once.
    """
    path = new_work_dir(df.sparkSession, purpose)
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, "false")
    if free_shuffles:
        conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A staged table of a few numbers per row, sent to every executor if it has no more than ``most_rows`` rows.

    A larger one is joined by a shuffle.
    """
    return F.broadcast(table) if table.count() <= most_rows else table


def keep_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``dropped``; an id that fills several rows keeps one of them.

    Rows without an id stay.
    """
    left = docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def hash_bucket(buckets, *columns) -> F.Column:
    """A number from 0 to ``buckets`` - 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets))
