"""Near-duplicate documents by tensored MinHash banding, confirmed on full sets.

A document is its set of distinct five-word shingles (A-Z in lower case; one
shingle of all its words if it has fewer). Two documents are linked when their
sets have a Jaccard similarity of at least ``SIMILARITY_PERCENT``.

Banding needs many table keys to find nearly all links. Instead of hashing
each table afresh, two small collections of MinHash tuples are computed, and
every pair of one tuple from each forms a table key: 16 + 10 tuples give 160
tables from 68 hash functions instead of 800. Two sets at the threshold meet
in some table with a probability above 0.9995, more similar ones nearly always.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import text as tx
from ledgerflow.llm.components import connected_components, group_of_each
from ledgerflow.session import stage_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
FIRST_TUPLES, FIRST_SIZE = 16, 3  # collection A: tuples, and hashes in each
SECOND_TUPLES, SECOND_SIZE = 10, 2  # collection B

BLOCK_DOCS = 500  # documents compared with as many others in one task

_WORD_FACTORS = tx.powers_of(0xD6E8FEB86659FD93, SHINGLE_WORDS + 1)[1:]
_N_HASHES = FIRST_TUPLES * FIRST_SIZE + SECOND_TUPLES * SECOND_SIZE
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**32, _N_HASHES, dtype=np.uint32) | np.uint32(1)

_SIGNATURE = "id long, n_shingles long, f1 long, f2 long, a array<long>, b array<long>"


def shingle_sets(block: tx.Block) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a block."""
    data = tx.lower_ascii(block.data)
    found = tx.words(block)
    hashes = tx.word_hashes(data, found)
    runs = np.zeros(max(len(hashes) - SHINGLE_WORDS + 1, 0), np.uint64)
    for k, factor in enumerate(_WORD_FACTORS):
        runs += hashes[k:k + len(runs)] * factor
    runs = tx.mix(runs)
    sets = []
    for begin, end in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        if end - begin >= SHINGLE_WORDS:
            sets.append(np.unique(runs[begin:end - SHINGLE_WORDS + 1]))
        elif end > begin:
            whole = (hashes[begin:end] * _WORD_FACTORS[:end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
            sets.append(tx.mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _tuple_keys(lows: np.ndarray, size: int) -> np.ndarray:
    """A key for each tuple of ``size`` minima, by text and tuple."""
    keys = np.tile(np.arange(len(lows) // size, dtype=np.uint64), (lows.shape[1], 1))
    for k in range(size):
        keys = tx.mix(keys * np.uint64(0x9E3779B97F4A7C15) + lows[k::size].T.astype(np.uint64))
    return keys.view(np.int64)


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of non-empty sets: two fingerprints, the keys of collection A and of B."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]]).astype(np.int64)
    items = np.concatenate(sets)
    f1 = np.add.reduceat(items, starts)
    f2 = np.add.reduceat(tx.mix(items ^ np.uint64(0x5851F42D4C957F2D)), starts)
    short = (items >> np.uint64(32)).astype(np.uint32)
    lows = np.stack([np.minimum.reduceat(short * m, starts) for m in _MULTIPLIERS])
    split = FIRST_TUPLES * FIRST_SIZE
    a = _tuple_keys(lows[:split], FIRST_SIZE)
    b = _tuple_keys(lows[split:], SECOND_SIZE)
    return f1.view(np.int64), f2.view(np.int64), a, b


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in tx.blocks(batch.column(1)):
            sets = shingle_sets(block)
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            if not len(full):
                continue
            f1, f2, a, b = signatures([sets[i] for i in full])
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(0, k.size + 1, k.shape[1], dtype=np.int32)),
                                              pa.array(k.ravel())) for k in (a, b)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(full + block.first)), pa.array(sizes[full]), pa.array(f1),
                 pa.array(f2), *lists], ["id", "n_shingles", "f1", "f2", "a", "b"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    for batch in batches:
        both = [], []
        for column, sets in zip((2, 3), both):
            for block in tx.blocks(batch.column(column)):
                sets.extend(shingle_sets(block))
        same = np.array([_common(a, b) for a, b in zip(*both)], np.int64)
        union = np.array([len(a) + len(b) for a, b in zip(*both)], np.int64) - same
        links = (100 * same >= SIMILARITY_PERCENT * union) & (same > 0)
        yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(links)) for k in (0, 1)], ["a", "b"])


def _common(a: np.ndarray, b: np.ndarray) -> int:
    both = np.concatenate([a, b])
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1]))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Links among ``pairs (a, b)``. The text of b, mostly another one in each
    row, is joined first; that of a, which many pairs may share, last, so that
    it isn't shuffled once for each of them."""
    rows = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b"))
    return rows.mapInArrow(_confirm, "a long, b long")


def _close_in_size(a: str, b: str) -> str:
    """Only sets of similar sizes can be similar enough."""
    return f"100 * least({a}, {b}) >= {SIMILARITY_PERCENT} * greatest({a}, {b})"


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)``, one row per row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the document's
    own id included; ``kept`` marks that document. A null text, or one without
    words, has an empty set and is linked with nothing. Rows with the same id
    count as one document. Other columns are ignored. An empty table gives an
    empty result.

    1. Sign every text; copies of one set become one candidate.
    2. Form table keys only from tuples that several candidates share.
    3. Compare each table bucket's members with one of them on their full
       sets, and join linked documents into components.
    4. Where a bucket still holds several components, compare all that its
       documents share buckets with, in blocks.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stage_table(source.where("id is not null").mapInArrow(_sign, _SIGNATURE), "signed")
    copies = stage_table(signed.groupBy("n_shingles", "f1", "f2").agg(F.min("id").alias("first")), "sets")
    members = signed.select("id", "n_shingles", "f1", "f2").join(copies, ["n_shingles", "f1", "f2"])
    firsts = signed.join(copies.select(F.col("first").alias("id"), "n_shingles", "f1", "f2"),
                         ["id", "n_shingles", "f1", "f2"], "left_semi")
    links = _links_between_sets(firsts, source)
    links = links.union(members.where("id != first").select("first", "id"))
    found = connected_components(links)
    sizes = signed.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    sized = sizes.join(found.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return (source.select("id").join(sized, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"),
                    component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def _shared_keys(firsts: DataFrame, side: str) -> DataFrame:
    keys = firsts.select("id", "n_shingles", F.explode(side).alias(side))
    shared = keys.groupBy(side).agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi").select(side)
    return keys.join(shared, side, "left_semi")


def _links_between_sets(firsts: DataFrame, source: DataFrame) -> DataFrame:
    """Links that join all similar sets, not each pair of a group."""
    cells = _shared_keys(firsts, "a").join(_shared_keys(firsts, "b").drop("n_shingles"), "id")
    cells = stage_table(cells.select(F.xxhash64("a", "b").alias("bucket"), "id", "n_shingles"), "cells")
    buckets = cells.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"),
        F.min("n_shingles").alias("small"), F.max("n_shingles").alias("large"),
        F.bit_xor(F.xxhash64("id")).alias("x1"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("x2")).where("lo < hi")
    # Similar sets meet in many tables: one bucket stands for all with the same members.
    buckets = stage_table(buckets.groupBy("n", "lo", "hi", "small", "large", "x1", "x2")
                          .agg(F.min("bucket").alias("bucket")), "buckets")
    twos = buckets.where("n = 2").where(_close_in_size("small", "large")).select(
        F.col("lo").alias("a"), F.col("hi").alias("b"))
    groups = stage_table(cells.join(buckets.where("n > 2").select("bucket", "lo"), "bucket").distinct(), "groups")
    first_size = groups.where("id = lo").select("bucket", F.col("n_shingles").alias("size"))
    pairs = (groups.where("id != lo").join(first_size, "bucket").where(_close_in_size("n_shingles", "size"))
             .select(F.col("lo").alias("a"), F.col("id").alias("b")))
    pairs = stage_table(pairs.union(twos).distinct(), "pairs")
    wanted = groups.select("id").union(twos.select("a")).union(twos.select("b")).distinct()
    texts = stage_table(source.join(wanted, "id", "left_semi"), "texts")
    links = stage_table(_confirmed(pairs, texts), "links")
    return links.union(_links_in_open_groups(groups, links, texts))


def _links_in_open_groups(groups: DataFrame, links: DataFrame, texts: DataFrame) -> DataFrame:
    """The links still missing: of buckets that hold several components.

    Such buckets mostly overlap. Documents that they connect form a cluster,
    in which all are compared, in blocks: each text is sent once for each
    block of its cluster, however many buckets it shares with others, and only
    links come back."""
    found = connected_components(links).withColumnRenamed("node", "id")
    labelled = groups.select("bucket", "id").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = labelled.groupBy("bucket").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.min("id").alias("lead")).where("lo < hi")
    together = stage_table(labelled.join(split.select("bucket", "lead"), "bucket").select("lead", "id").distinct(), "open")
    clusters = stage_table(connected_components(together).withColumnRenamed("node", "id"), "clusters")
    blocks = F.ceil(F.col("n") / BLOCK_DOCS)
    own = F.pmod(F.xxhash64("id"), blocks)
    rows = (clusters.join(clusters.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "component")
            .select("component", "id", own.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
            .select("component", "id", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")))
    return rows.join(texts, "id").groupBy("component", "a", "b").applyInArrow(_compare_blocks, "a long, b long")


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Links between two blocks of a cluster, or within one: for each document
    that has any, one to the first that it is connected to."""
    ids, block = np.asarray(table["id"]), np.asarray(table["block"])
    sets = [s for part in tx.blocks(table["text"].combine_chunks()) for s in shingle_sets(part)]
    sizes = np.array([len(s) for s in sets])
    left = np.flatnonzero(block == table["a"][0].as_py())
    right = np.flatnonzero(block == table["b"][0].as_py())
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[item] > 1
    owner, item = owner[shared], np.unique(item[shared], return_inverse=True)[1]
    same = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    for first in range(0, int(item.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(item, (first, first + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], item[a:b] - first] = 1
        same += has[left] @ has[right].T
    union = sizes[left][:, None] + sizes[right] - same
    i, j = np.nonzero((100 * same >= SIMILARITY_PERCENT * union) & (same > 0))
    group = group_of_each(left[i], right[j], len(ids))
    linked = np.flatnonzero(group != np.arange(len(ids)))
    return pa.table({"a": ids[group[linked]], "b": ids[linked]})
