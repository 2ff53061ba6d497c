"""Connected components of a graph held as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrisk.config import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (bigint columns ``a`` and ``b``) to its component.

    Returns ``node`` and ``root``, the smallest node reachable from it; nodes that occur in
    no edge, or only in an edge to themselves, are absent. Alternates large-star and
    small-star steps, which hang ever more nodes directly under the smallest one they know
    of, until nothing changes. Each step is a grouped minimum and a join, so a node with
    very many edges is never gathered in one task, and each round's edges are written to
    the shared folder, so that a lost executor repeats one round at most.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    current = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b")
    before = None
    for step in range(1_000):
        _large_then_small_star(current).write.parquet(f"{folder}/{step}")
        current = spark.read.schema("a bigint, b bigint").parquet(f"{folder}/{step}")
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        now = tuple(current.agg(F.count("*"), digest).first())
        if now == before or not now[0]:
            return current.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
                current.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
            )
        before = now
    raise RuntimeError("components did not settle")


def _large_then_small_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select("b", "a")).toDF("u", "v")
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.where("v > u").join(lowest, "u").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()
    parent = large.groupBy("b").agg(F.min("a").alias("m"))
    moved = large.join(parent, "b").where("a > m").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return moved.union(parent.select("m", "b")).distinct()


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Components of a small in-memory graph, as edges from each component's smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while not np.array_equal(shorter := label[label], label):
            label = shorter
        if np.array_equal(before, label):
            break
    member = label != np.arange(len(nodes))
    return nodes[label[member]], nodes[member]
