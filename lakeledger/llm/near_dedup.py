"""Near duplicates by MinHash signatures and a multi-index Hamming join.

A document is its set of distinct word shingles.  Its signature holds ``b``
bits of each of many minimum hashes and is cut into chunks.  By the pigeonhole
principle, two signatures that differ in fewer than twice as many places as
there are chunks agree in some chunk but for one place; so each chunk is a key
once for every place left out, and such pairs meet under a key.  The number of
chunks follows from the wanted similarity, so that a pair just at the threshold
stays apart with a chance of at most ``MISS``.

What meets under keys forms families, whose full shingle sets are then compared
in blocks.  A large family is shared out among tasks: each of its blocks is
compared with itself and with the first one, which joins most of a family of
near copies.  Two documents joined already need no comparison; only those that
are still outside the family's largest part meet all others once more.  So no
link that matters is lost, and no pairs are written.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.llm.graph import connected_components, local_components
from lakeledger.llm.tables import broadcast_if_small, hash_bucket, keep_documents, staged
from lakeledger.llm.wordhash import freeing, hash_words, mix, slices, text_bytes

#: Minimum hashes in a chunk, bits kept of each, and the chance to miss a pair just at the threshold.
CHUNK, BITS, MISS = 6, 16, 1e-4
#: Documents of a family that one task compares with as many others; long ones count once more per so many shingles.
BLOCK, LONG = 512, 4096

_ODD = mix(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)


def chunks_for(similarity: float) -> int:
    """Chunks so that pairs of this similarity agree in one of them, but for one place, with a chance of 1 - ``MISS``."""
    agree = similarity**CHUNK + CHUNK * (1 - similarity) * similarity ** (CHUNK - 1)
    return max(1, math.ceil(math.log(MISS) / math.log(max(1 - agree, 1e-12))))


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without any has none."""
    data, ends = text_bytes(texts)
    for first, last in slices(ends):
        part = ends[first : last + 1] - ends[first]
        hashes, starts = hash_words(data[ends[first] : ends[last]], part)
        full = len(hashes) - words + 1
        rolled = mix(sum(hashes[i : i + full] * _ODD[i] for i in range(words))) if full > 0 else hashes[:0]
        for a, b in zip(starts[:-1], starts[1:]):
            if b - a >= words:
                yield np.unique(rolled[a : b - words + 1])
            elif b > a:
                yield mix(np.sum(hashes[a:b] * _ODD[: b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield hashes[:0]


def _signature(shingles: np.ndarray, length: int) -> np.ndarray:
    least = np.full(length, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 8192):
        least = np.minimum(least, (shingles[i : i + 8192, None] * _ODD[None, 64 : 64 + length]).min(axis=0))
    return least & np.uint64((1 << BITS) - 1)


def _keys(signature: np.ndarray) -> np.ndarray:
    """For each chunk and each of its places left out, a hash of the other places."""
    terms = (signature + np.uint64(1)).reshape(-1, CHUNK) * _ODD[2048 : 2048 + CHUNK]
    names = _ODD[3000 : 3000 + terms.size].reshape(terms.shape)
    return mix((terms.sum(axis=1, keepdims=True) - terms) ^ names).ravel()


def _sign(words: int, chunks: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for shingles in _shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                keys.append(_keys(_signature(shingles, chunks * CHUNK)).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "keys"],
            )

    return signed


def _with_sets(words: int):
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in _shingle_sets(batch.column("text"), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], sets], [*batch.schema.names[1:], "shingles"])

    return shingled


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = count > 1  # what only one set has is shared with none
    place = np.cumsum(several) - 1
    owner, column = owner[several[column]], place[column[several[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    step = 4096
    for low in range(0, int(several.sum()), step):
        a, b = np.searchsorted(column, [low, low + step])
        has = np.zeros((len(sets), step), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        shared += has @ has.T
    return shared


def _verify(percent: int):
    def verified(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, family in rows.groupby("family", sort=False):
            ids = family["rep"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in family["shingles"]]
            size = np.array([len(s) for s in sets], np.float64)
            shared = _shared(sets).astype(np.float64)
            a, b = np.nonzero(np.triu(100 * shared >= percent * (size[:, None] + size[None, :] - shared), 1))
            root = local_components(len(ids), a, b)
            linked = root != np.arange(len(ids))
            found.append(pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]}))
        return pd.concat(found)

    return verified


def _blocks(weight: F.Column) -> F.Column:
    return F.ceil(weight / BLOCK)


def _shingles_of(docs: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """``members(rep, ...)`` with the ``shingles`` of the document that ``rep`` names."""
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), "text").join(members, "rep").select("text", *members.columns)
    return texts.mapInArrow(freeing(_with_sets(words)), T.StructType([*members.schema, T.StructField("shingles", T.BinaryType())]))


def _links_outside(docs: DataFrame, members: DataFrame, joined: DataFrame, words: int, percent: int) -> DataFrame:
    """Links of those ``members(rep, family, weight, blocks)`` that are not in their family's largest component."""
    found = members.join(joined, F.col("rep") == F.col("node"), "left").select(*members.columns, F.coalesce("component", "rep").alias("part"))
    found = staged(found, "family-parts")
    parts = found.groupBy("family", "part").count()
    largest = parts.groupBy("family").agg(F.max_by("part", F.struct("count", "part")).alias("largest"))
    outside = found.join(largest, "family").withColumn("outside", F.col("part") != F.col("largest")).drop("part", "largest")
    turns = outside.filter("outside").groupBy("family").agg(_blocks(F.sum("weight")).alias("turns"))
    sets = _shingles_of(docs, broadcast_if_small(staged(outside.join(turns, "family"), "family-rest")), words)
    every = lambda many: F.explode(F.sequence(F.lit(0).cast("long"), F.col(many) - 1))
    columns = ["family", "block", "turn", "rep", "shingles"]
    held = sets.withColumn("block", hash_bucket(F.col("blocks"), "rep")).withColumn("turn", every("turns")).select(columns)
    asking = sets.filter("outside").withColumn("turn", hash_bucket(F.col("turns"), "rep")).withColumn("block", every("blocks")).select(columns)
    return held.union(asking).groupBy("family", "block", "turn").applyInPandas(_verify(percent), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The component of near duplicates that each row of ``docs(doc_id, text)`` is in.

    Documents are linked when their sets of ``words``-word shingles share
    ``percent`` hundredths of their union; A-Z count as a-z.  A text of fewer
    words is one shingle; one without words, or null, is linked with nothing.
    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable) and ``kept`` (whether that is
    the row's own).  Rows that repeat an id share its component.  A row without
    an id is in no component and kept.  Other columns are ignored.
    """
    signed = staged(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            freeing(_sign(words, chunks_for(percent / 100))), "doc_id long, n_shingles long, digest binary, keys array<long>"
        ),
        "signatures",
    )
    # Equal sets are one class from here on, whatever their number.
    weight = 1 + F.floor(F.col("n_shingles") / LONG)
    named = signed.filter("doc_id is not null and digest is not null")
    classes = staged(named.groupBy("digest").agg(F.min("doc_id").alias("rep"), F.first("keys").alias("keys"), F.first(weight).alias("weight")), "classes")
    keyed = classes.select("rep", F.explode("keys").alias("key"))
    meeting = keyed.groupBy("key").agg(F.min("rep").alias("least"), F.max("rep").alias("most")).filter("least < most")
    meeting = broadcast_if_small(staged(meeting.select("key", "least"), "meeting-keys"))
    families = connected_components(
        keyed.join(meeting, "key").filter("rep <> least").select(F.col("rep").alias("a"), F.col("least").alias("b"))
    )
    member = families.select(F.col("node").alias("rep"), F.col("component").alias("family"))
    member = staged(member.join(classes.select("rep", "weight"), "rep"), "families")
    sizes = member.groupBy("family").agg(_blocks(F.sum("weight")).alias("blocks"))
    tasks = member.agg(_blocks(F.coalesce(F.sum("weight"), F.lit(0)))).first()[0] + 1
    member = broadcast_if_small(staged(member.join(sizes, "family"), "family-members"))
    sets = _shingles_of(docs, member, words).withColumn("own", hash_bucket(F.col("blocks"), "rep"))
    # Families of one block share tasks.
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    links = (
        sets.withColumn("block", F.explode(F.when(F.col("own") == 0, every).otherwise(F.array("own"))))
        .withColumn("group", F.when(F.col("blocks") == 1, hash_bucket(tasks, "family")).otherwise(F.col("family")))
        .groupBy("group", F.when(F.col("blocks") == 1, -1).otherwise(F.col("block")))
        .applyInPandas(_verify(percent), "a long, b long")
    )
    links = staged(links, "near-links")
    joined = connected_components(links)
    large = member.filter("blocks > 1")
    if not large.isEmpty():
        joined = connected_components(links.union(_links_outside(docs, large, joined, words, percent)))
    placed = classes.select("digest", "rep").join(joined, F.col("rep") == F.col("node"), "left")
    placed = placed.select("digest", F.coalesce("component", "rep").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles", "digest").join(placed, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def _drop(docs: DataFrame, words: int, percent: int) -> DataFrame:
    return keep_documents(docs, near_duplicates(docs, words, percent).filter("not kept").select("doc_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that a smaller id of their component stands for.

    Rows that share an id but not their text are judged each by its own text,
    in the order of their digests.
    """
    ids = docs.select(F.col("doc_id").cast("long")).filter("doc_id is not null")
    if ids.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return _drop(docs, words, percent)
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
        F.col("doc_id").cast("long"),
        "text",
        F.sha2(F.encode(F.coalesce("text", F.lit("")), "utf-8"), 256).alias("digest"),
    )
    texts = rows.filter("doc_id is not null").select("doc_id", "digest").distinct().orderBy("doc_id", "digest")
    numbers = staged(texts.withColumn("number", F.monotonically_increasing_id()), "text-numbers")
    named = rows.join(numbers, ["doc_id", "digest"], "left").select("row", F.col("number").alias("doc_id"), "text")
    return _drop(staged(named, "texts-by-id"), words, percent).select(*[F.col(f"row.`{name}`") for name in docs.columns])
