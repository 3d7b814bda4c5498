"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors of a label again and again along random
directions, at quartiles, until its leaves are small. Vectors close to a split
go to both sides (spill), so that a pair of near-duplicates is hardly ever
parted; three trees miss fewer than one pair in 10,000. All pairs within a
leaf are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components, group_of_each
from ledgerflow.session import stage_table

COSINE = 0.98
TREES = 3
LEVELS = 16  # of four-way splits
LEAF_ROWS = 1000
BLOCK_ROWS = 2000  # a leaf that can't be split is compared in blocks of so many


def _directions(size: int) -> np.ndarray:
    """One random unit vector for each tree and level."""
    drawn = np.random.default_rng(11).normal(size=(size, TREES * LEVELS))
    return drawn / np.linalg.norm(drawn, axis=0)


def _project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors and their projections, as multiples of what two vectors at
    the threshold usually differ by. Vectors without a direction are left out."""
    for batch in batches:
        for first in range(0, len(batch), 1000):
            part = batch.slice(first, 1000)
            rows: dict[int, list[tuple[int, np.ndarray]]] = {}
            for k, values in enumerate(part.column("vector").to_pylist()):
                vector = np.array(values, np.float64)
                if len(vector) and np.isfinite(vector).all() and (top := np.abs(vector).max()) > 0:
                    vector /= top  # so that the squares neither overflow nor vanish
                    rows.setdefault(len(vector), []).append((k, vector / np.linalg.norm(vector)))
            for size, found in rows.items():
                units = np.stack([v for _, v in found])
                places = units @ _directions(size) / np.sqrt((2 - 2 * COSINE) / size)
                keep = part.select(["id", "label"]).take(pa.array([k for k, _ in found]))
                yield pa.RecordBatch.from_arrays(
                    [*keep.columns, pa.array([size] * len(found), pa.int32()), pa.array(list(units)), pa.array(list(places))],
                    ["id", "label", "size", "unit", "places"])


def _leaves(vectors: DataFrame) -> DataFrame:
    """``(leaf, id, n)``: the leaves of all trees, with their numbers of rows."""
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    open_rows = vectors.select("id", "label", "size", "places", trees.alias("tree")).select(
        "id", F.xxhash64("label", "size", "tree").alias("node"),
        F.slice("places", F.col("tree") * LEVELS + 1, LEVELS).alias("places"))
    done = []
    for level in range(LEVELS):
        open_rows = stage_table(open_rows, f"level-{level}")
        at = F.get("places", F.lit(level))
        nodes = open_rows.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(
            at, [0.25, 0.5, 0.75], 1000).alias("cuts"))
        # A dense group, narrower than the spill on both sides of a cut, would only be copied.
        whole = (F.col("n") <= LEAF_ROWS) | (F.get("cuts", F.lit(2)) - F.get("cuts", F.lit(0)) < 4) | F.lit(level == LEVELS - 1)
        nodes = stage_table(nodes.withColumn("whole", whole), f"nodes-{level}")
        placed = open_rows.join(nodes, "node")
        done.append(placed.where("whole").select(F.col("node").alias("leaf"), "id", "n"))
        if not nodes.where("not whole").limit(1).count():
            break
        cuts = F.concat(F.array(F.lit(float("-inf"))), "cuts", F.array(F.lit(float("inf"))))
        sides = F.filter(F.sequence(F.lit(0), F.lit(3)), lambda k: (at > F.get(cuts, k) - 1) & (at < F.get(cuts, k + 1) + 1))
        open_rows = placed.where("not whole").select("id", "places", F.explode(sides).alias("side"), "node").select(
            "id", F.xxhash64("node", "side").alias("node"), "places")
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def _compare(table: pa.Table) -> pa.Table:
    """Links within a leaf, or between two blocks of one: for each vector how
    many others it is linked with, and a vector that it is connected to.

    Vectors meet in several leaves. A pair counts in the first one it shares.
    """
    ids, copies = np.asarray(table["id"]), np.asarray(table["copies"])
    block = np.asarray(table["block"])
    units = np.asarray(table["unit"].combine_chunks().flatten()).reshape(len(ids), -1)
    first, second = (np.flatnonzero(block == b) for b in (block.min(), block.max()))
    within = table["a"][0].as_py() == table["b"][0].as_py()
    left, right = [], []
    for k in range(0, len(first), 1000):
        i, j = np.nonzero(units[first[k:k + 1000]] @ units[second].T >= COSINE)
        left.append(first[k:k + 1000][i])
        right.append(second[j])
    i, j = np.concatenate(left), np.concatenate(right)
    if not within and block.min() == block.max():
        i = j = i[:0]  # the other block is empty
    i, j = (x[i < j] for x in (i, j)) if within else (i, j)
    if len(i):
        used, places = np.unique(np.concatenate([i, j]), return_inverse=True)
        before = table["before"].combine_chunks().take(pa.array(used))
        keys = np.unique(np.asarray(before.flatten()), return_inverse=True)[1]
        marks = np.zeros((len(used), int(keys.max(initial=-1)) + 1), np.float32)
        marks[np.repeat(np.arange(len(used)), np.asarray(before.value_lengths())), keys] = 1
        fresh = np.ones(len(i), bool)
        a, b = places[:len(i)], places[len(i):]
        for k in range(0, len(i), 20_000):
            fresh[k:k + 20_000] = ~(marks[a[k:k + 20_000]] * marks[b[k:k + 20_000]]).any(1)
        i, j = i[fresh], j[fresh]
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    group = group_of_each(i, j, len(ids))
    linked = np.flatnonzero(links)
    return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "with": ids[group[linked]]})


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """``(id_col, n_links, component_id, kept)``, one row per row of ``vectors``.

    Vectors of equal labels are linked if their cosine is at least ``COSINE``.
    ``n_links`` counts the others a vector is linked with, ``component_id`` is
    the smallest id it is connected to, its own included, and ``kept`` marks
    that vector. Vectors that are null, empty or zero, or hold null or
    non-finite components, and those without a label, are linked with nothing;
    so are vectors of different lengths. Copies of a vector are compared once.
    Repeated rows count as vectors of their own under one id. Other columns
    are ignored; an empty table gives an empty result.
    """
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                            F.col(label_col).cast("string").alias("label"))
    usable = source.where("id is not null and label is not null and vector is not null").where(
        ~F.exists("vector", lambda x: x.isNull() | F.isnan(x)))
    keys = [F.xxhash64("vector").alias("h1"), F.xxhash64("vector", F.lit(1)).alias("h2")]
    usable = usable.select("id", "label", "vector", *keys)
    copies = stage_table(usable.groupBy("label", "h1", "h2").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")),
                         "copies")
    firsts = usable.join(copies.withColumnRenamed("first", "id"), ["label", "h1", "h2", "id"])
    firsts = firsts.groupBy("id", "label", "h1", "h2").agg(F.first("vector").alias("vector"), F.first("copies").alias("copies"))
    firsts = stage_table(firsts, "firsts")
    units = stage_table(firsts.select("id", "label", "vector").mapInArrow(
        _project, "id long, label string, size int, unit array<double>, places array<double>"), "units")
    leaves = stage_table(_leaves(units).distinct(), "leaves")
    all_leaves = leaves.groupBy("id").agg(F.collect_set("leaf").alias("leaves"))  # a few for each tree
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    own = F.pmod(F.xxhash64("id"), blocks)
    rows = (leaves.join(all_leaves, "id")
            .select("leaf", "id", F.filter("leaves", lambda x: x < F.col("leaf")).alias("before"), own.alias("block"),
                    F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
            .select("leaf", "id", "before", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")))
    rows = rows.join(units.select("id", "unit"), "id").join(firsts.select("id", "copies"), "id")
    found = stage_table(rows.groupBy("leaf", "a", "b").applyInArrow(_compare, "id long, links long, with long"), "links")
    links = found.select("id", "with").where("id != with")
    members = usable.select("id", "label", "h1", "h2").join(copies, ["label", "h1", "h2"])
    members = members.join(units.select(F.col("id").alias("first")), "first", "left_semi")
    components = connected_components(links.union(members.select("id", "first").where("id != first")))
    counts = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    counted = members.join(counts, "first", "left").groupBy("id").agg(
        F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component", "id")
    return (source.select("id").join(counted, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))
