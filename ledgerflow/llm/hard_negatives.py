"""Hard negatives: vectors of another label that score nearly as high as the
best of an anchor's own label.

All vectors are in R-trees, packed by sorting and tiling along the label and
then one coordinate after the other. The box around some vectors bounds their
inner products with an anchor: each coordinate adds an interval. The search
takes the box with the highest bound first. It leaves out boxes that lie outside
the wanted scores or strictly below the worst of the best found so far.

Each shard of vectors has its own tree; tiles of anchors search every shard, and
what they find is merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import scores
from ledgerflow.session import stage_table

TILE_VALUES = 1 << 20  # of the anchors in a tile
SHARD_VALUES = 1 << 20
LEAF = 128  # vectors in a box of the lowest level
FAN_OUT = 8  # boxes in a box
TREE = "size int, shard long, ids array<long>, rows array<long>, labels array<string>, point array<long>"


def packed_order(columns: list[np.ndarray], leaf: int = LEAF) -> np.ndarray:
    """An order in which each ``leaf`` consecutive items lie close together:
    sorted by the first column and cut into slabs, each of which is sorted and
    cut by the next one."""
    def tile(order: np.ndarray, k: int) -> list[np.ndarray]:
        leaves = -(-len(order) // leaf)
        if leaves <= 1 or k == len(columns):
            return [order]
        order = order[np.argsort(columns[k][order], kind="stable")]
        slabs = int(np.ceil(leaves ** (1 / (len(columns) - k))))
        size = -(-leaves // slabs) * leaf
        return [part for first in range(0, len(order), size) for part in tile(order[first:first + size], k + 1)]

    return np.concatenate(tile(np.arange(len(columns[0])), 0))


def _pack(shard: pa.Table) -> pa.Table:
    """The vectors of a shard in the order of their tree, as one row."""
    points = scores.points(shard["point"])
    labels = np.unique(np.array(shard["label"].to_pylist(), object), return_inverse=True)[1]
    order = packed_order([labels, *points.T])
    its = shard.take(pa.array(order))
    whole = [pa.array([np.asarray(its[c])]) for c in ("id", "row")] + [pa.array([its["label"].to_pylist()], pa.list_(pa.string()))]
    return pa.table([shard["size"].slice(0, 1), shard["shard"].slice(0, 1), *whole, pa.array([points[order].ravel()])],
                    ["size", "shard", "ids", "rows", "labels", "point"])


class Wanted(NamedTuple):
    """How many of the best scores are wanted, and between which limits."""

    k: int
    least: float
    most: float


class Tree:
    """Boxes around the points of a shard, level by level."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray, points: np.ndarray, leaf: int = LEAF):
        self.ids, self.rows, self.labels, self.points, self.leaf = ids, rows, labels, points, leaf
        low = high = points
        first = last = labels
        self.levels, step = [], leaf
        while not self.levels or len(low) > 1:
            starts = np.arange(0, len(low), step)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            first, last = np.minimum.reduceat(first, starts), np.maximum.reduceat(last, starts)
            self.levels.append((low, high, first, last))
            step = FAN_OUT

    def search(self, row: int, point: np.ndarray, label: int, same: bool, wanted: list[Wanted]) -> list[list[tuple]]:
        """For each of ``wanted`` the best ``(-score, id, row)``, other than
        ``row`` itself, of the same label or of all others."""
        up, down = np.maximum(point, 0), np.minimum(point, 0)
        best: list[list[tuple]] = [[] for _ in wanted]
        floors = [w.least for w in wanted]  # the lowest score that can still count
        queue: list[tuple] = []

        def add(level: int, a: int, b: int) -> None:
            low, high, first, last = (x[a:b] for x in self.levels[level])
            fits = (first <= label) & (last >= label) if same else (first != label) | (last != label)
            for k, least, most in zip(np.flatnonzero(fits), (low @ up + high @ down)[fits], (high @ up + low @ down)[fits]):
                heapq.heappush(queue, (-most, level, a + int(k), least))

        add(len(self.levels) - 1, 0, 1)
        while queue:
            most, level, box, least = heapq.heappop(queue)
            if -most < min(floors):
                break
            use = [k for k, w in enumerate(wanted) if -most >= floors[k] and least <= w.most]
            if use and level:
                add(level - 1, box * FAN_OUT, (box + 1) * FAN_OUT)
            elif use:
                at = slice(box * self.leaf, (box + 1) * self.leaf)
                found = self.points[at] @ point
                fits = ((self.labels[at] == label) == same) & (self.rows[at] != row)
                for k in use:
                    own = np.flatnonzero(fits & (found >= floors[k]) & (found <= wanted[k].most))
                    if len(own):
                        more = zip(-found[own], self.ids[at][own], self.rows[at][own])
                        best[k] = heapq.nsmallest(wanted[k].k, [*best[k], *more])
                        if len(best[k]) == wanted[k].k:
                            floors[k] = -best[k][-1][0]
        return best


def _search(same: bool, k: int, least: int, most: int) -> Callable:
    """Search a shard for the best ``k`` of an anchor's own label, or of other
    labels for each of its positives: with ``least`` to ``most`` percent of
    that one's score."""
    def search(anchors: pa.Table, trees: pa.Table) -> pa.Table:
        columns = {c: [] for c in ("row", "id", "place", "shard")}
        found = []
        if len(anchors) and len(trees):
            ids, rows, labels = (x.combine_chunks().flatten() for x in (trees["ids"], trees["rows"], trees["labels"]))
            names = sorted(set(labels.to_pylist()))
            codes = {name: code for code, name in enumerate(names)}
            asked, points = scores.exact(scores.points(anchors["point"]),
                                         np.asarray(trees["point"].combine_chunks().flatten()).reshape(len(ids), -1))
            tree = Tree(np.asarray(ids), np.asarray(rows), np.array([codes[x] for x in labels.to_pylist()]), points)
            for point, own in zip(asked, anchors.drop_columns("point").to_pylist()):
                if same:
                    wanted = [Wanted(k, -np.inf, np.inf)]
                else:
                    best = [~p["below"] for p in own["positives"]]
                    wanted = [Wanted(k, -(-least * s // 100), most * s // 100) for s in best]
                for place, its in enumerate(tree.search(own["row"], point, codes.get(own["label"], -1), same, wanted)):
                    for name, value in zip(columns, (own["row"], own["id"], place, own["shard"])):
                        columns[name].append(value)
                    found.append(its)
        flat = [entry for its in found for entry in its]
        score, its_ids, its_rows = (np.array([entry[c] for entry in flat], object) for c in range(3))
        return pa.table([*[pa.array(c, pa.int64()) for c in columns.values()],
                         scores.lists(np.array([len(x) for x in found], np.int64), scores.as_long(-score), its_ids.astype(np.int64),
                                      its_rows.astype(np.int64))], [*columns, "found"])

    return search


def hard_negatives(vectors: DataFrame, anchors: Column, label: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are the ``positives`` other rows of its label with
    the highest inner products. For each of them, the negatives are the
    ``negatives`` best rows of other labels that score ``least`` to ``most``
    percent of it. There may be fewer of both. A positive that scores below
    zero has no negatives.

    Components are multiplied by ``scale`` and rounded down first, so scores are
    exact whole numbers. Ties go to the smaller id. Rows without an id or label
    take no part, nor do vectors that are null or empty, or hold null or
    non-finite components; vectors of different lengths don't meet. Repeated
    rows count each by itself. Other columns are ignored; an empty table gives
    an empty result.
    """
    rows = scores.whole_coordinates(vectors.where(label.isNotNull()), id_col, vector_col, scale, label=label.cast("string"),
                                    asks=F.coalesce(anchors, F.lit(False)))
    rows = stage_table(rows, "points")
    cut, shards = scores.tiles(rows, "asks", TILE_VALUES, SHARD_VALUES)
    placed = rows.join(cut, "size").withColumns({"tile": F.pmod(F.xxhash64("row"), "tiles"), "shard": F.pmod(F.xxhash64("row"), "shards")})
    trees = stage_table(placed.select("size", "shard", "id", "row", "label", "point").groupBy("size", "shard").applyInArrow(_pack, TREE), "trees")
    trees = trees.join(cut, "size").select(*trees.columns, F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile"))
    keys = ["size", "tile", "shard"]
    asked = placed.where("asks").select("row", "id", "label", "size", "tile", "shards", "point")

    def searched(who: DataFrame, *how: int) -> DataFrame:
        everywhere = who.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))).drop("shards")
        found = everywhere.groupBy(*keys).cogroup(trees.groupBy(*keys)).applyInArrow(
            _search(*how), f"row long, id long, place long, shard long, found {scores.FOUND}")
        return scores.merged(found, ["row", "id", "place"], how[1], shards)

    best = stage_table(searched(asked, True, positives, 0, 0).select("row", F.col("found").alias("positives")), "positives")
    found = searched(asked.join(best, "row"), False, negatives, least, most)
    pairs = found.select("row", "id", "place", F.posexplode("found").alias("rank", "negative")).join(best, "row")
    positive = F.get("positives", F.col("place").cast("int"))
    return pairs.select(F.col("id").alias("anchor_id"), positive["id"].alias("positive_id"), (F.col("rank") + 1).alias("rank"),
                        F.col("negative.id").alias("negative_id"), F.bitwise_not(positive["below"]).alias("positive_score"),
                        F.bitwise_not("negative.below").alias("negative_score"))
