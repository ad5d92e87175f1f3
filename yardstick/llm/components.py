"""Connected components of a large graph, and of the links found within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (columns ``a``, ``b``); the root is the least
    node that can be reached.

    Each step links all larger neighbours of a node to its least neighbour, then all smaller ones,
    until nothing changes, which takes about as many steps as the logarithm of the longest chain.
    No node's links are gathered in one task: minima are aggregated before the shuffle, and both
    sides of each join are stored tables, so that adaptive execution splits a node with very many links."""
    edges = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    if not edges.head(1):
        return edges.toDF("node", "root")
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "least")
        large = edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        edges = store(large, "links")
        least = store(edges.groupBy("a").agg(F.min("b").alias("low")), "least")
        small = edges.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = store(small.unionAll(least.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == state:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
        state = now


def least_keys(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(``node``, ``first``): the least value of ``low`` among all nodes in reach of each node.

    ``nodes`` is a stored table of all nodes, once each, with their value ``low``; nodes without
    links keep their own."""
    roots = connected_components(links)
    linked = store(roots.join(nodes, "node").select("node", "root", "low"), "linked")
    groups = store(linked.groupBy("root").agg(F.min("low").alias("first")), "groups")
    moved = linked.join(groups, "root").select("node", "first")
    return store(nodes.select("node", "low").join(moved, "node", "left").select("node", F.coalesce("first", "low").alias("first")),
                 "components")


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size - 1`` with links between ``a`` and ``b``: the least node of each one's component."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        while not np.array_equal(jumped := new[new], new):
            new = jumped
        if np.array_equal(new, root):
            return root
        root = new
