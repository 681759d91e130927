"""Exact duplicates by sorting the texts themselves.

Spark samples splitters from the data and deals the texts out by range; each
partition is then sorted on disk, so that equal texts lie side by side, and
comparing neighbours finds the copies.  A row sorts by the first bytes of its
normalised text, the text's digest and its id.  That key is short, and it lets
a text with very many copies span partitions; only such texts, one per
partition at most, are looked at once more afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.llm.tables import staged
from lakeledger.llm.wordhash import freeing

#: Bytes of a text that sort it before its digest does.
SORT_PREFIX = 64
_GAP = re.compile(r"[\x09-\x0D\x20]+")


def _by_content(docs: DataFrame) -> DataFrame:
    body = F.regexp_replace(F.coalesce("text", F.lit("")), _GAP.pattern, " ")
    keyed = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
        F.encode(F.substring(body, 1, SORT_PREFIX), "utf-8").alias("head"),
        F.unhex(F.sha2(F.encode(body, "utf-8"), 256)).alias("digest"),
    )
    order = ["head", "digest", F.col("row.doc_id").asc_nulls_last()]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order)


def _same(a: str | None, b: str | None) -> bool:
    return a == b or _GAP.sub(" ", a or "") == _GAP.sub(" ", b or "")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with the number of its rows' run: equal texts in a row within the partition."""
    run, digest, text = -1, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        digests, texts = batch.column("digest"), batch.column("row").field("text")
        new = np.ones(batch.num_rows, bool)
        new[1:] = pc.not_equal(digests[1:], digests[:-1]).to_numpy(zero_copy_only=False)
        new[0] = digests[0].as_py() != digest
        for i in np.flatnonzero(~new):
            new[i] = not _same(texts[i - 1].as_py() if i else text, texts[i].as_py())
        runs = run + np.cumsum(new)
        run, digest, text = int(runs[-1]), digests[-1].as_py(), texts[-1].as_py()
        yield batch, runs


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row its id, digest and run, and the id and size of the run as far as this partition has it."""
    part, ids, digests, runs = TaskContext.get().partitionId(), [], [], []
    for batch, numbers in _runs(batches):
        ids.append(batch.column("row").field("doc_id"))
        digests.append(batch.column("digest"))
        runs.append(numbers)
    if not runs:
        return
    run, doc_id = np.concatenate(runs), pa.concat_arrays(ids)
    leads = np.flatnonzero(np.diff(run, prepend=-1))
    yield from pa.table(
        {
            "doc_id": doc_id,
            "digest": pa.concat_arrays(digests),
            "keep_id": doc_id.take(pa.array(leads[run])),
            "group_size": np.bincount(run)[run],
            "leads": np.diff(run, prepend=-1) > 0,
            "part": np.full(len(run), part),
            "opens": run == 0,
        }
    ).to_batches(20_000)


def _leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of every run."""
    part, before = TaskContext.get().partitionId(), -1
    for batch, runs in _runs(batches):
        leads = np.diff(runs, prepend=before) > 0
        before = runs[-1]
        rows = batch.filter(pa.array(leads))
        yield pa.RecordBatch.from_arrays(
            [rows.column("row"), rows.column("digest"), pa.array(np.full(rows.num_rows, part)), pa.array(runs[leads] == 0)],
            ["row", "digest", "part", "opens"],
        )


def _spanning(rows: DataFrame) -> DataFrame:
    """Texts that open a partition, with what all partitions hold of them: at most one row per partition."""
    opening = F.broadcast(rows.filter("opens").select("digest").distinct())
    return F.broadcast(
        rows.join(opening, "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("part").alias("first_part"), F.count("*").alias("all_size"), F.min_by("all_keep", "part").alias("all_keep"))
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``, with the copy of its text that stays.

    Texts are equal when they are after every run of ASCII white space became
    one blank; null counts as empty.  Returns ``doc_id``, ``keep_id`` (the
    smallest id of the group), ``group_size``, ``kept`` (one row of each
    group, also where rows repeat an id) and ``text_sha256`` (of the
    normalised text).  Rows without an id come after all others.  Other
    columns are ignored; no rows give no rows.
    """
    found = staged(
        _by_content(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
            freeing(_groups),
            "doc_id long, digest binary, keep_id long, group_size long, leads boolean, part long, opens boolean",
        ),
        "content-order",
    )
    return found.join(_spanning(found.withColumn("all_keep", F.col("keep_id"))), "digest", "left").select(
        "doc_id",
        F.when(F.col("first_part").isNull(), F.col("keep_id")).otherwise(F.col("all_keep")).alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        (F.col("leads") & (F.coalesce("first_part", "part") == F.col("part"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    kind = T.StructType(
        [
            T.StructField("row", docs.schema),
            T.StructField("digest", T.BinaryType()),
            T.StructField("part", T.LongType()),
            T.StructField("opens", T.BooleanType()),
        ]
    )
    found = staged(_by_content(docs).mapInArrow(freeing(_leaders), kind), "content-leaders")
    spanning = _spanning(found.withColumn("all_keep", F.lit(None)))
    return (
        found.join(spanning, "digest", "left")
        .filter("first_part is null or first_part = part")
        .select(*[F.col(f"row.`{name}`") for name in docs.columns])
    )
