"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerflow.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (two columns of ids).

    The component is the smallest id reachable. Each step hangs every node's
    larger neighbours, then its smaller ones, on the smallest neighbour it
    knows, until every component is one star. Steps are grouped minima and
    joins over the links, so no component meets in one task; a node with very
    many links is a skewed join key, which adaptive execution splits. Each
    step is written to the shared checkpoint folder, which cuts the lineage.
    Links with a null end, and of a node with itself, add nothing.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(a.isNotNull() & b.isNotNull()).where("u != v").distinct())
    edges, seen, step = *_written(edges, f"{folder}/0"), 0
    while seen[0]:
        step += 1
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hung = hung.where("u != v").distinct()
        lowest = hung.groupBy("u").agg(F.min("v").alias("m"))
        hung = hung.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest)
        edges, now = _written(hung.where("u != v").distinct(), f"{folder}/{step}")
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _written(edges: DataFrame, path: str) -> tuple[DataFrame, tuple]:
    """The links read back from ``path``, and their number and hash."""
    seen = Observation()
    edges.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).write.parquet(path)
    return edges.sparkSession.read.parquet(path), (seen.get["n"], seen.get["h"])


def group_of_each(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` items of one task, the first item that it is connected
    to, from the ends ``i`` and ``j`` of their links."""
    group = np.arange(n)
    while True:
        low = np.minimum(group[i], group[j])
        after = group.copy()
        np.minimum.at(after, i, low)
        np.minimum.at(after, j, low)
        after = after[after]
        if (after == group).all():
            return group
        group = after
