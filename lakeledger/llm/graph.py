"""Connected components of a graph whose links are rows, and of small graphs inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node of ``links(a, b)``; the component is its smallest node.

    Each round points every node's larger neighbours, and then its smaller
    ones, to the smallest (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014).  Rounds grow with the logarithm of the graph and none
    gathers the neighbours of a node.  Self-links and links with a null end
    say nothing; an empty graph gives no rows.
    """
    edges = reliable_checkpoint(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = reliable_checkpoint(down.filter("a <> b").distinct())


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size`` - 1 linked by pairs ``(a, b)``, the smallest node that each reaches."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = np.minimum(new, new[new])
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
