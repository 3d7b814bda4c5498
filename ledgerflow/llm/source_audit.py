"""How far the sources of each language differ in the words that they use.

Texts repeat the same few chunks (words with the marks around them) over and
over. So chunks are counted first, and each distinct chunk is taken apart into
its terms only once, wherever it occurs; its terms then take over its counts.

Counts travel in packs: of all chunks (later terms) that a task has found, those
of one bucket make one row, which holds them as plain bytes. A pack names its
tokens, gives ``(token, source, n)`` for their occurrences and ``(token,
language, document)`` for up to ``MIN_DOCS`` documents that hold them, enough
to tell whether a term is frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm import text as tx
from ledgerflow.session import stage_table

MIN_DOCS = 3  # of its language that hold a term
TOP_TERMS = 200
SCALE = 10**9  # of shares
BLOCK_BYTES = 1 << 22  # of texts whose chunks are counted together
BUCKET_BYTES = 1 << 23  # of texts for each bucket of chunks and terms
CELLS = 1 << 20  # of terms by sources that are compared at a time
PACK = "bucket int, tokens string, counts binary, docs binary"

_IN_TERM = np.zeros(256, bool)  # bytes of terms, in lower case
_IN_TERM[ord("a"):ord("z") + 1] = True
_IN_TERM[0x80:] = True


class Tokens(NamedTuple):
    """Distinct tokens, as places in ``data``, with their hashes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...``, ``sizes[0]`` of them, then the next."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _distinct(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[Tokens, np.ndarray]:
    """The distinct tokens among those at ``starts`` and ``ends``, and which one each is."""
    known, at, which = np.unique(tx.hashes_in_parts(data, starts, ends), return_index=True, return_inverse=True)
    return Tokens(data, starts[at], ends[at], known), which


def _sums(token: np.ndarray, source: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``(token, source, n)`` with one row for each token and source."""
    sources, of = np.unique(source, return_inverse=True)
    keys = token * max(len(sources), 1) + of
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    n = np.add.reduceat(n[order], first) if len(first) else n
    return np.stack([keys[first] // max(len(sources), 1), sources[keys[first] % max(len(sources), 1)], n], 1)


def _few_docs(token: np.ndarray, lang: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """``(token, lang, doc)`` with ``MIN_DOCS`` documents at most for each token and language."""
    order = np.lexsort((doc, lang, token))
    rows = np.stack([token, lang, doc], 1)[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]).any(1)
    rows = rows[new]
    starts = np.ones(len(rows), bool)
    starts[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1)
    places = np.arange(len(rows))
    return rows[places - np.maximum.accumulate(np.where(starts, places, 0)) < MIN_DOCS]


def _packed(tokens: Tokens, counts: np.ndarray, docs: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row for each bucket of tokens."""
    bucket = (tokens.hashes % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    sizes = (tokens.ends - tokens.starts)[order] + 1
    until = np.cumsum(sizes)
    data = np.full(int(until[-1]) if len(until) else 0, 0x20, np.uint8)
    inside = np.ones(len(data), bool)
    inside[until - 1] = False
    data[inside] = tokens.data[_ranges(tokens.starts[order], sizes - 1)]
    used, first = np.unique(bucket[order], return_index=True)
    edges = np.append(first, len(order))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order)) - np.repeat(first, np.diff(edges))

    def column(rows: np.ndarray) -> pa.Array:
        its = bucket[rows[:, 0]]
        by_bucket = np.argsort(its, kind="stable")
        rows = rows[by_bucket]
        rows[:, 0] = place[rows[:, 0]]
        ends = np.searchsorted(its[by_bucket], used, "right") * rows.itemsize * 3
        return pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(np.insert(ends, 0, 0).astype(np.int32)),
                                                              pa.py_buffer(np.ascontiguousarray(rows))])

    texts = pa.Array.from_buffers(pa.string(), len(used), [None, pa.py_buffer(np.insert(until, 0, 0)[edges].astype(np.int32)),
                                                           pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([pa.array(used), texts, column(counts), column(docs)], ["bucket", "tokens", "counts", "docs"])


def _unpacked(packs: pa.Table) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """The packs of one bucket as one: its tokens, their counts and documents."""
    def whole(name: str) -> tuple[np.ndarray, list[np.ndarray]]:
        parts = [np.frombuffer(x.as_buffer(), np.uint8) for x in packs[name]]
        return np.concatenate(parts), parts

    data, texts = whole("tokens")
    ends = np.flatnonzero(data == 0x20)
    tokens, which = _distinct(data, np.insert(ends[:-1] + 1, 0, 0), ends)
    before = np.cumsum([0, *[np.count_nonzero(x == 0x20) for x in texts[:-1]]])
    found = []
    for name in ("counts", "docs"):
        values, parts = whole(name)
        rows = values.view(np.int64).reshape(-1, 3).copy()
        rows[:, 0] = which[rows[:, 0] + np.repeat(before, [len(x) // 24 for x in parts])]
        found.append(rows)
    return tokens, _sums(*found[0].T), _few_docs(*found[1].T)


def _count_chunks(buckets: int) -> Callable:
    """Counts of the chunks of whole texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = TaskContext.get().partitionId() << 40
        for batch in batches:
            lang, source = (np.asarray(batch.column(c)) for c in ("lang", "source"))
            for block in tx.blocks(batch.column("text"), BLOCK_BYTES):
                data, found = tx.lower_ascii(block.data), tx.words(block)
                if len(found.starts):
                    tokens, token = _distinct(data, found.starts, found.ends)
                    doc = np.repeat(np.arange(block.rows), np.diff(found.bounds))
                    token, doc = np.divmod(np.sort(token * block.rows + doc), block.rows)
                    first = np.flatnonzero(np.diff(token * block.rows + doc, prepend=-1))
                    n = np.diff(np.append(first, len(token)))
                    token, doc = token[first], doc[first]
                    yield _packed(tokens, _sums(token, source[block.first + doc], n),
                                  _few_docs(token, lang[block.first + doc], seen + block.first + doc), buckets)
            seen += len(batch)

    return count


def _take_apart(buckets: int) -> Callable:
    """From counts of a bucket's chunks to counts of their terms."""
    def take_apart(packs: pa.Table) -> pa.Table:
        chunks, counts, docs = _unpacked(packs)
        sizes = chunks.ends - chunks.starts + 1
        data = chunks.data[_ranges(chunks.starts, sizes)]  # with the space behind each
        edges = np.diff(_IN_TERM[data].astype(np.int8), prepend=0)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        terms, term = _distinct(data, starts, ends)
        chunk = np.searchsorted(np.cumsum(sizes), starts, "right")
        found = []
        for rows in (counts, docs):  # both in the order of their chunks
            bounds = np.searchsorted(rows[:, 0], np.arange(len(sizes) + 1))
            each = np.diff(bounds)[chunk]
            its = rows[_ranges(bounds[chunk], each)]
            found.append((np.repeat(term, each), its[:, 1], its[:, 2]))
        return pa.Table.from_batches([_packed(terms, _sums(*found[0]), _few_docs(*found[1]), buckets)])

    return take_apart


def _keep_frequent(sources: dict[int, list[int]]) -> Callable:
    """The terms of a bucket that are frequent in a language, one row for each
    language: the terms, how many, ``(term, source, n)``, and each source's sum."""
    def keep(packs: pa.Table) -> pa.Table:
        terms, counts, docs = _unpacked(packs)
        out = []
        for lang, its in sources.items():
            kept = np.flatnonzero(np.bincount(docs[docs[:, 1] == lang, 0], minlength=len(terms.starts)) >= MIN_DOCS)
            rows = counts[np.isin(counts[:, 1], its) & np.isin(counts[:, 0], kept)]
            order = np.argsort(its)
            rows[:, 0] = np.searchsorted(kept, rows[:, 0])
            rows[:, 1] = order[np.searchsorted(np.array(its)[order], rows[:, 1])]
            sums = np.zeros(len(its), np.int64)
            np.add.at(sums, rows[:, 1], rows[:, 2])
            names = b" ".join(terms.data[a:b].tobytes() for a, b in zip(terms.starts[kept], terms.ends[kept])).decode()
            if len(kept):
                out.append((lang, names, len(kept), rows.tobytes(), sums.tolist()))
        columns = zip(*out) if out else [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.list_(pa.int64())))],
                        ["lang", "terms", "n_terms", "counts", "sums"])

    return keep


def shares(n: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(SCALE * (n + 1) / total)``, three digits at a time, so that
    no step leaves 64 bits."""
    rest, out = n + 1, np.zeros_like(n)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out + 1


def _compare(totals: dict[int, tuple[int, np.ndarray]]) -> Callable:
    """Divergences of the sources of a language over some of its terms, from
    each other (summed) and from the language (the largest of each source)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size, sums = totals[row["lang"]]
                counts = np.frombuffer(row["counts"], np.int64).reshape(-1, 3)
                names = np.array(row["terms"].split(" "), object)
                pairs = np.zeros((len(sums), len(sums)), np.int64)
                best: list[list] = [[], [], []]
                step = max(CELLS // len(sums), 1)
                for first in range(0, len(names), step):
                    a, b = np.searchsorted(counts[:, 0], [first, first + step])
                    n = np.zeros((min(step, len(names) - first), len(sums)), np.int64)
                    n[counts[a:b, 0] - first, counts[a:b, 1]] = counts[a:b, 2]
                    p, q = shares(n, sums + size), shares(n.sum(1), int(sums.sum()) + size)
                    for k in range(len(sums)):
                        own = p[:, k]
                        pairs[k] += ((own[:, None] - p) ** 2 // p).sum(0)
                        above = np.flatnonzero((n[:, k] > 0) & (own > q))
                        value = (own[above] - q[above]) ** 2 // q[above]
                        if len(value) > TOP_TERMS:  # all that may be among the first, ties included
                            high = value >= np.partition(value, -TOP_TERMS)[-TOP_TERMS]
                            above, value = above[high], value[high]
                        for column, values in zip(best, (np.full(len(value), k), names[first + above], value)):
                            column.append(values)
                k, other = np.nonzero(~np.eye(len(sums), dtype=bool))
                of, item, value = map(np.concatenate, best)
                n = len(k) + len(of)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["lang"])), pa.array(np.concatenate([k, of])), pa.array([*other.tolist(), *[None] * len(of)], pa.int64()),
                     pa.array([*[None] * len(k), *item], pa.string()), pa.array(np.concatenate([pairs[k, other], value]))],
                    ["lang", "k", "other", "term", "value"])

    return compare


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how the sources of each
    language differ from each other and from the language as a whole.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case. Those
    in ``MIN_DOCS`` documents of a language count there; with ``v`` such terms
    and ``total`` occurrences of them in a source, the share of a term is
    ``p = 1 + floor(SCALE * (n + 1) / (total + v))``, and its divergence from a
    share ``q`` is ``floor((p - q)**2 / q)``.

    Part ``pair`` has one row for each other source of the language, with the
    summed divergence from it; part ``term`` has the ``TOP_TERMS`` terms that
    the source uses more than its language does and that diverge most. Ranks
    go by value, then by item. Null texts, languages and sources are empty
    strings; each row is a document of its own, repeated or not. Other columns
    are ignored, and an empty table gives an empty result.

    The languages' sources are collected: the result has a row for each pair.
    """
    lang, source, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang_col, source_col, text_col))
    keys = [F.xxhash64(lang).alias("lang"), F.xxhash64(lang, source).alias("source")]
    groups = docs.select(lang.alias("lang_name"), source.alias("source_name"), *keys, F.octet_length(text).alias("size")).groupBy(
        "lang_name", "source_name", "lang", "source").agg(F.sum("size").alias("size")).orderBy("lang_name", "source_name").collect()
    sources: dict[int, list[int]] = {}
    for g in groups:
        sources.setdefault(g["lang"], []).append(g["source"])
    buckets = sum(g["size"] for g in groups) // BUCKET_BYTES + 1

    chunks = docs.select(text.alias("text"), *keys).mapInArrow(_count_chunks(buckets), PACK)
    terms = chunks.groupBy("bucket").applyInArrow(_take_apart(buckets), PACK)
    frequent = stage_table(terms.groupBy("bucket").applyInArrow(
        _keep_frequent(sources), "lang long, terms string, n_terms long, counts binary, sums array<long>"), "frequent-terms")

    sizes = {r["lang"]: r["n"] for r in frequent.groupBy("lang").agg(F.sum("n_terms").alias("n")).collect()}
    totals = {k: (n, np.zeros(len(sources[k]), np.int64)) for k, n in sizes.items()}
    for r in frequent.select("lang", F.posexplode("sums").alias("k", "n")).groupBy("lang", "k").agg(F.sum("n").alias("n")).collect():
        totals[r["lang"]][1][r["k"]] = r["n"]
    found = stage_table(frequent.select("lang", "terms", "counts").mapInArrow(
        _compare(totals), "lang long, k long, other long, term string, value long"), "divergences")

    spark = docs.sparkSession
    place = {(lang, source): k for lang, its in sources.items() for k, source in enumerate(its)}
    names = spark.createDataFrame([(g["lang"], place[g["lang"], g["source"]], g["lang_name"], g["source_name"]) for g in groups],
                                  "lang long, k long, lang_name string, source_name string")
    others = names.select("lang", F.col("k").alias("other"), F.col("source_name").alias("item"))
    summed = found.where("other is not null").groupBy("lang", "k", "other").agg(F.sum("value").alias("value"))
    pairs = names.join(others, "lang").where("k != other").join(summed, ["lang", "k", "other"], "left").select(
        "lang_name", "source_name", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    best = Window.partitionBy("lang", "k").orderBy(F.desc("value"), "term")
    top = found.where("other is null").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP_TERMS)
    top = top.join(names, ["lang", "k"]).select("lang_name", "source_name", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    ranks = Window.partitionBy("lang_name", "source_name").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(ranks)).union(top).toDF("lang", "source", "part", "item", "value", "rank")
