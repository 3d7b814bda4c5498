"""Exact search for the vectors with the highest inner products.

Queries are cut into tiles and all vectors into shards. Each pair of a tile and
a shard is one matrix product, from which only the best of each query remain;
these lists are then merged in a tree. So no task holds more than one tile and
one shard, whatever the size of the tables.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import scores
from ledgerflow.session import stage_table

TILE_VALUES = 1 << 22  # of the queries in a tile
SHARD_VALUES = 1 << 20
PRODUCT_CELLS = 1 << 21  # scores that are held at a time


def best_of_tile(products: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest whole numbers of each row, the
    first columns where they are equal. Rows are in order."""
    columns = np.arange(products.shape[1])
    if len(columns) > k:
        least = np.partition(products, -k, axis=1)[:, -k]
        row, column = np.nonzero(products >= least[:, None])
    else:
        row, column = (x.ravel() for x in np.meshgrid(np.arange(len(products)), columns, indexing="ij"))
    order = np.lexsort((column, ~products[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _search(k: int) -> Callable:
    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(shard):
            shard = shard.sort_by([("id", "ascending"), ("row", "ascending")])
            ids, rows, own = (np.asarray(t[c]) for t, c in ((shard, "id"), (shard, "row"), (queries, "row")))
            wanted, given = scores.exact(scores.points(queries["point"]), scores.points(shard["point"]))
            step = max(PRODUCT_CELLS // len(ids), 1)
            for first in range(0, len(own), step):
                products = scores.as_long(wanted[first:first + step] @ given.T)
                # One more than k, as a query may find itself.
                row, column = best_of_tile(products, k + 1)
                other = own[first + row] != rows[column]
                row, column = row[other], column[other]
                kept = np.arange(len(row)) - np.searchsorted(row, row) < k
                row, column = row[kept], column[kept]
                part = queries.slice(first, step)
                sizes = np.bincount(row, minlength=len(part))
                out.append(part.select(["row", "id", "shard"]).append_column(
                    "found", pa.chunked_array([scores.lists(sizes, products[row, column], ids[column], rows[column])])))
        return pa.concat_tables(out) if out else pa.table({"row": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
                                                           "shard": pa.array([], pa.int64()), "found": scores.lists(*[np.zeros(0, np.int64)] * 4)})

    return search


def top_matches(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id_col, score)``: for each row where ``queries`` holds,
    the ``k`` other rows with the highest inner products, or all if fewer.

    Components are multiplied by ``scale`` and rounded down first, so scores are
    exact whole numbers. Ties go to the smaller id. Vectors that are null or
    empty, or hold null or non-finite components, take no part, nor do rows
    without an id; vectors of different lengths don't meet. Repeated rows count
    each by itself, as queries and as matches. Other columns are ignored; an
    empty table gives an empty result.
    """
    rows = stage_table(scores.whole_coordinates(vectors, id_col, vector_col, scale, asks=F.coalesce(queries, F.lit(False))), "points")
    cut, shards = scores.tiles(rows, "asks", TILE_VALUES, SHARD_VALUES)
    placed = rows.join(cut, "size").select("row", "id", "size", "point", "asks", "tiles", "shards",
                                           F.pmod(F.xxhash64("row"), "tiles").alias("tile"), F.pmod(F.xxhash64("row"), "shards").alias("shard"))

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    asked = placed.where("asks").drop("shard").select("row", "id", "size", "point", "tile", each("shards").alias("shard"))
    # New names for the same columns, so that Spark tells the two sides apart.
    given = placed.drop("tile").select(*[F.col(c).alias(c) for c in ("row", "id", "size", "point", "shard")], each("tiles").alias("tile"))
    keys = ["size", "tile", "shard"]
    found = asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInArrow(_search(k), f"row long, id long, shard long, found {scores.FOUND}")
    best = scores.merged(found, ["row", "id"], k, shards)
    return best.select(F.col("id").alias("query_id"), F.posexplode("found").alias("place", "match")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("match.id").alias(id_col), F.bitwise_not("match.below").alias("score"))
