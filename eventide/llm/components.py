"""Connected components of a large, sparse link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import keep_rows


def forest(n: int, i: np.ndarray, j: np.ndarray, branches: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same of ``n`` nodes as the links ``i``-``j``, fewer than nodes.

    Each group becomes a tree in which no node has more than ``branches`` + 1 links.
    """
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            break
    order = np.argsort(root, kind="stable")
    places = np.arange(n)
    first = np.maximum.accumulate(np.where(np.append(True, np.diff(root[order]) > 0)[:n], places, 0))
    child = places > first
    return order[child], order[(first + (places - first - 1) // branches)[child]]


def _rank(node: Column, turn: int) -> Column:
    """An order of the nodes that differs in each turn and is the same in every run."""
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("draw"), node.alias("node"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every node that has a link: ``(node, component_id)``.

    ``component_id`` is the smallest node reachable.  Each turn merges every node into the first, in
    a random order, of the nodes within two links (itself included), which leaves about a third of the
    nodes of a chain and one node of a star; links between merged nodes carry over.  Turns grow with the
    logarithm of the longest chain.  Links with a null end, and from a node to itself, count as none.
    """
    pairs = links.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x != y")
    edges = keep_rows(pairs.union(pairs.select("y", "x")).distinct())
    merges = []
    while not edges.isEmpty():
        turn = len(merges)
        first = F.least(F.min(_rank(F.col("y"), turn)), F.min(_rank(F.col("x"), turn))).alias("first")
        near = edges.groupBy("x").agg(first).withColumnRenamed("x", "y")
        merged = keep_rows(edges.join(near, "y").groupBy("x").agg(F.min("first").getField("node").alias("into")))
        merges.append(merged)
        edges = keep_rows(
            edges.join(merged.withColumnRenamed("into", "p"), "x")
            .join(merged.select(F.col("x").alias("y"), F.col("into").alias("q")), "y")
            .where("p != q").select(F.col("p").alias("x"), F.col("q").alias("y")).distinct()
        )
    if not merges:
        return pairs.select(F.col("x").alias("node"), F.col("x").alias("component_id")).limit(0)
    roots = merges[-1].select("x", F.col("into").alias("root"))
    for merged in reversed(merges[:-1]):
        later = roots.select(F.col("x").alias("into"), "root")
        roots = merged.join(later, "into", "left").select("x", F.coalesce("root", "into").alias("root"))
    roots = keep_rows(roots)
    smallest = roots.groupBy("root").agg(F.min("x").alias("component_id"))
    return roots.join(smallest, "root").select(F.col("x").alias("node"), "component_id")
