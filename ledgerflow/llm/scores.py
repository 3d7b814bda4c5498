"""Exact inner products of vectors with whole-numbered coordinates, and lists
of the best of them.

A list holds structs ``(below, id, row)``. ``below`` is the score with all bits
flipped, which falls as the score grows and never overflows; so the ascending
order of structs is that of falling scores, and of ids where scores are equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOUND = "array<struct<below: long, id: long, row: long>>"
FAN_IN = 64  # lists that are merged at a time
_EXACT = 2**53  # whole numbers up to here are exact as doubles


def whole_coordinates(vectors: DataFrame, id_col: str, vector_col: str, scale: int, **more: Column) -> DataFrame:
    """``(row, id, size, point)`` and ``more`` for each usable vector: a number
    for its row, and its components times ``scale``, rounded down.

    Left out are rows without an id, and vectors that are null or empty, or
    hold null or non-finite components. Coordinates and scores that don't fit
    64 bits are taken as the closest number that does.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          *[c.alias(name) for name, c in more.items()])
    rows = rows.where("id is not null and size(vector) > 0").where(
        ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    return rows.select(F.monotonically_increasing_id().alias("row"), "id", F.size("vector").alias("size"),
                       F.transform("vector", lambda x: F.floor(x * scale)).alias("point"), *more)


def points(column: pa.ChunkedArray) -> np.ndarray:
    """The points of a column, all of one size, as rows of a matrix."""
    return np.asarray(column.combine_chunks().flatten()).reshape(len(column), -1)


def exact(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices in a type in which all inner products are exact."""
    largest = [max(abs(int(m.min(initial=0))), int(m.max(initial=0))) for m in matrices]
    fits = max(largest) ** 2 * matrices[0].shape[1] < _EXACT
    return [m.astype(np.float64 if fits else object) for m in matrices]


def as_long(scores: np.ndarray) -> np.ndarray:
    return scores.astype(np.int64) if scores.dtype != object else np.clip(scores, -2**63, 2**63 - 1).astype(np.int64)


def lists(sizes: np.ndarray, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> pa.Array:
    """A column of lists with so many entries each."""
    entries = pa.StructArray.from_arrays([pa.array(~scores), pa.array(ids), pa.array(rows)], ["below", "id", "row"])
    return pa.ListArray.from_arrays(pa.array(np.insert(np.cumsum(sizes), 0, 0).astype(np.int32)), entries)


def merged(found: DataFrame, keys: list[str], k: int, shards: int) -> DataFrame:
    """The best ``k`` for each of ``keys``, from one list ``found`` for each
    ``shard``. Lists are merged in a tree, ``FAN_IN`` of them at a time."""
    while True:
        shards = -(-shards // FAN_IN)
        found = found.groupBy(*keys, F.floor(F.col("shard") / FAN_IN).alias("shard")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
        if shards <= 1:
            return found.drop("shard")


def tiles(rows: DataFrame, chosen: str, chosen_values: int, shard_values: int) -> tuple[DataFrame, int]:
    """For each size of vectors, into how many ``tiles`` the ``chosen`` ones and
    into how many ``shards`` all of them go, so that each holds about so many
    values; and the most shards of any size."""
    def parts(n: Column, values: int) -> Column:
        return F.greatest(F.ceil(n * F.col("size") / values), F.lit(1))

    out = rows.groupBy("size").agg(F.count_if(chosen).alias("chosen"), F.count(F.lit(1)).alias("n")).select(
        "size", parts(F.col("chosen"), chosen_values).alias("tiles"), parts(F.col("n"), shard_values).alias("shards"))
    return out, out.agg(F.coalesce(F.max("shards"), F.lit(1))).first()[0]
