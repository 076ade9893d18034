"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``edges`` (columns ``a``, ``b``).

    Every round, each node takes the smallest label among its neighbours and
    then the label of that label, so the rounds follow the logarithm of the
    longest path. Each round's labels are written to the checkpoint folder.

    Both directions of an edge come from one reading of ``edges``: which edges
    stand for a group may depend on the order of its rows, and two readings
    could leave a node with edges in one direction only.
    """
    checkpoint_root(edges.sparkSession)
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("way")
    both = edges.select(ways).select("way.*").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")).checkpoint()
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("_near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("_old"), F.least("component", "_near").alias("_new")
        )
        jump = labels.select(F.col("node").alias("_via"), F.col("component").alias("_far"))
        moved = lower.join(jump, F.col("_new") == F.col("_via")).select("node", "_old", F.least("_new", "_far").alias("component"))
        moved = moved.checkpoint()
        labels = moved.drop("_old")
        if moved.filter("component < _old").isEmpty():
            return labels


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for edges in memory: all nodes and the smallest node each is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new
