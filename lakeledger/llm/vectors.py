"""Near duplicates among embeddings by product quantisation.

Vectors are dealt into inverted lists by their nearest centre; what is left
after subtracting the centre is coded subspace by subspace.  A query visits its
own list and all others that a near duplicate of it could be in, reads its
distance to every code there from small tables, and compares the candidates
exactly.  The tables' error is known for every vector, so the codes never rule
out a true link; only a list not visited could.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.graph import connected_components, local_components
from lakeledger.llm.tables import hash_bucket, staged

#: Vectors that the centres and codes are fitted to, at most.
SAMPLE = 20_000
#: Subspaces of a code and code words in each.
SUBSPACES, CODES = 16, 64
#: Most centres; they go to every task.
MOST_LISTS = 16_384
#: A near duplicate lies off in a direction of its own: how many standard deviations of that direction's share
#: along the line between two centres a query allows for when it picks its lists.
REACH = 4.0
#: Vectors or queries of a list that one task takes.
BLOCK = 2048


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * x @ centres.T, axis=1)


def _centres(x: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means from a spread of the rows; a centre that loses its rows stays."""
    count = min(count, len(x))
    centres = x[np.linspace(0, len(x) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(x, centres)
        size = np.bincount(own, minlength=count)
        order = np.argsort(own, kind="stable")
        held = np.flatnonzero(size)
        sums = np.add.reduceat(x[order], (np.cumsum(size) - size)[held], axis=0)
        centres[held] = sums / size[held, None]
    return centres


@dataclass(frozen=True)
class VectorIndex:
    """Centres of the lists and, per subspace, the code words for what is left of a vector."""

    centres: np.ndarray
    codes: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> VectorIndex:
        """``sample`` holds unit vectors, in a random order."""
        centres = _centres(sample, lists)
        rest = sample - centres[_nearest(sample, centres)]
        return cls(centres, [_centres(part, CODES) for part in np.array_split(rest, min(SUBSPACES, rest.shape[1]), axis=1)])

    def encode(self, x: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code of each vector and how far it is from what the code stands for."""
        rest = np.array_split(x - self.centres[home], len(self.codes), axis=1)
        code = np.stack([_nearest(part, words) for part, words in zip(rest, self.codes)], axis=1)
        error = sum(((part - words[c]) ** 2).sum(axis=1) for part, words, c in zip(rest, self.codes, code.T))
        return code.astype(np.uint8), np.sqrt(error)

    def visits(self, x: np.ndarray, distance: float) -> list[np.ndarray]:
        """For each vector, the lists that hold what is within ``distance`` of it: those whose border is near enough."""
        away = (self.centres**2).sum(axis=1) - 2 * x @ self.centres.T
        own = np.argmin(away, axis=1)
        norm = (self.centres**2).sum(axis=1)
        apart = np.sqrt(np.maximum(norm[own, None] + norm[None, :] - 2 * self.centres[own] @ self.centres.T, 1e-12))
        border = (away - away[np.arange(len(x)), own][:, None]) / (2 * apart)
        reach = distance * min(1.0, REACH / np.sqrt(x.shape[1]))
        return [np.flatnonzero(row) for row in border <= reach]

    def table_distances(self, queries: np.ndarray, home: int, code: np.ndarray) -> np.ndarray:
        """The distance of each query to what each code in list ``home`` stands for."""
        total = np.zeros((len(queries), len(code)))
        for part, words, c in zip(np.array_split(queries - self.centres[home], len(self.codes), axis=1), self.codes, code.T):
            table = ((part[:, None, :] - words[None, :, :]) ** 2).sum(axis=2)
            total += table[:, c]
        return np.sqrt(total)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.sqrt((x**2).sum(axis=1, keepdims=True))


def _search(index: VectorIndex, cosine: float):
    distance = np.sqrt(2 - 2 * cosine)

    def searched(rows: pd.DataFrame) -> pd.DataFrame:
        home = int(rows["list"].iloc[0])
        held, asking = rows[rows["held"]], rows[~rows["held"]]
        if not len(held) or not len(asking):
            return pd.DataFrame({"rep": [], "links": [], "root": []})
        x, q = _unit(held["embedding"]), _unit(asking["embedding"])
        ids, names, copies = held["rep"].to_numpy(), asking["rep"].to_numpy(), held["copies"].to_numpy()
        code, error = index.encode(x, np.full(len(x), home))
        links, a, b = np.zeros(len(q), np.int64), [], []
        for low in range(0, len(q), 256):
            near = index.table_distances(q[low : low + 256], home, code) - error <= distance + 1e-9
            i, j = np.nonzero(near & (names[low : low + 256, None] != ids))
            true = np.einsum("ij,ij->i", q[low + i], x[j]) >= cosine
            i, j = low + i[true], j[true]
            links += np.bincount(i, weights=copies[j], minlength=len(q)).astype(np.int64)
            a.append(i), b.append(j)
        every, where = np.unique(np.concatenate([names, ids]), return_inverse=True)
        root = every[local_components(len(every), where[np.concatenate(a)], where[len(names) + np.concatenate(b)])]
        found = pd.DataFrame({"rep": names, "links": links, "root": root[where[: len(names)]]})
        other = pd.DataFrame({"rep": ids, "links": 0, "root": root[where[len(names) :]]})
        return pd.concat([found[found["links"] > 0], other[other["rep"] != other["root"]]])

    return searched


def similar_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """How many others each row of ``vectors(vec_id, embedding)`` is linked with, and its component.

    Rows are linked whose cosine, in double precision, is at least ``cosine``.
    Vectors that are null, zero, empty or hold null or non-finite components
    are linked with nothing, and none is linked with one of another length.
    Returns one row per input row: ``vec_id``, ``n_links``, ``component_id``
    (the smallest id reachable) and ``kept`` (whether that is the row's own).
    Rows that repeat an id count as links of each other.  Other columns are
    ignored; no rows give no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("embedding"))
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    fit = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = rows.withColumn("usable", fit)
    # Equal vectors are one from here on, whatever their number.
    same = rows.filter("usable").groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    classes = staged(same, "vector-classes")
    found = None
    for (length,) in classes.select(F.size("embedding")).distinct().collect():
        part = _links(classes.filter(F.size("embedding") == length), cosine)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = staged(found, "vector-links")
    joined = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    known = classes.join(counts, "rep", "left").join(joined, F.col("rep") == F.col("node"), "left").select(
        "embedding", F.lit(True).alias("usable"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component")
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(known, ["embedding", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )


def _links(classes: DataFrame, cosine: float) -> DataFrame:
    """``rep, links, root``: links that a task found for a vector, and a vector that they join it to."""
    count = classes.count()
    sample = classes.orderBy(F.xxhash64("rep"), "rep").limit(SAMPLE).select("embedding").toPandas()
    index = VectorIndex.fit(_unit(sample["embedding"]), min(MOST_LISTS, int(count**0.5) + 1))
    distance = float(np.sqrt(2 - 2 * cosine))

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 1024):
                rows = batch.iloc[low : low + 1024]
                x = _unit(rows["embedding"])
                yield rows.assign(home=_nearest(x, index.centres), visits=index.visits(x, distance))

    schema = "rep long, copies long, embedding array<float>, home long, visits array<long>"
    placed = staged(classes.select("rep", "copies", "embedding").mapInPandas(dealt, schema), "vector-lists")
    # A list with many vectors or queries is split, and each part of the one meets each part of the other.
    held = placed.groupBy(F.col("home").alias("list")).agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    asking = placed.select(F.explode("visits").alias("list")).groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("turns"))
    lists = F.broadcast(held.join(asking, "list"))  # at most MOST_LISTS rows
    every = lambda many: F.explode(F.sequence(F.lit(0).cast("long"), F.col(many) - 1))
    as_held = placed.withColumnRenamed("home", "list").drop("visits").join(lists, "list")
    as_held = as_held.withColumn("part", hash_bucket(F.col("parts"), "rep")).withColumn("turn", every("turns"))
    as_query = placed.withColumn("list", F.explode("visits")).drop("visits", "home").join(lists, "list")
    as_query = as_query.withColumn("turn", hash_bucket(F.col("turns"), "rep")).withColumn("part", every("parts"))
    columns = ["list", "part", "turn", "rep", "copies", "embedding"]
    meeting = as_held.select(*columns, F.lit(True).alias("held")).union(as_query.select(*columns, F.lit(False)))
    return meeting.groupBy("list", "part", "turn").applyInPandas(_search(index, cosine), "rep long, links long, root long")
