"""Connected components of a large link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.frames import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b: long) with the smallest node it can reach.

    Returns (node, component), one row per node that has a link.  Alternating
    star contraction: each node hands its larger neighbours, then its smaller
    ones, to its smallest neighbour, until every component is a star.  The
    number of rounds grows with the logarithm of the longest chain.  A node's
    neighbours never meet in one task: only their minimum is aggregated, and
    the joins on the node can be split."""
    edges = checkpointed(_oriented(links.select(F.col("a").cast("long"), F.col("b").cast("long"))))
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = checkpointed(_small_star(_large_star(edges)))
    roots = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return roots.union(edges.select("a", F.col("a").alias("root")).distinct())


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges with a < b."""
    a, b = edges.columns
    return edges.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the edge set; equal before and after a round means that it has settled."""
    h = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(h.cast("decimal(20,0)")), F.bit_xor(h)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b"), F.col("a"))).toDF("u", "v")
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _oriented(both.where("v > u").join(lowest, "u").select("m", "v"))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("b").agg(F.min("a").alias("m"))
    moved = edges.join(lowest, "b").select("m", "a")
    return _oriented(moved.union(lowest.select("m", "b")))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of positions ``a[i]`` and ``b[i]`` in ``labels``, where each position holds its set's smallest one."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != (up := labels[labels])).any():
            labels = up
