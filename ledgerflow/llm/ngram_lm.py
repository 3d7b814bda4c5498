"""A word n-gram model with deleted interpolation, and its scores of whole
texts beside those of a plain word-frequency model.

A text's tokens are its words (A-Z in lower case) and one end. The probability
of a token after the one before it mixes the relative frequency of the two with
the word-frequency model, in which all words that never occurred are one event.
So the probabilities after every word add up to 1. How much the pair counts
depends on how often the first word was seen: each frequency bucket has a weight
of its own, learned by expectation-maximisation on documents whose counts are
deleted from the rest.

Texts are dealt into blocks. Each asks for the counts of its distinct words and
pairs, which are summed over all blocks, however rare they are. Counts go back
to the blocks in the order in which they were asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import text as tx
from ledgerflow.session import run_folder, stage_table

START, END = 0, 1  # places of the marks among a block's words
MARKS = np.array([2, 4], np.uint64)  # what they have instead of a hash
BLOCK_BYTES = 1 << 21  # of texts
BUCKET_TOKENS = 1 << 20  # for each bucket of counts, which one task holds whole
FILE_BLOCK_BYTES = 1 << 23  # row groups of stored blocks, whose rows are large
HELD_OUT_FOLDS = 8  # one in so many training texts is held out to learn the weights
EM_STEPS = 25
BUCKETS = 64  # of context frequencies, by powers of two
RATIO_STEPS = 64  # to each power of two, in the histograms that weights are learned from
SCORED, TRAINING, HELD_OUT = 0, 1, 2  # what texts are used for; the last two count


def _to_bytes(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes, the lowest of all numbers first, which packs well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _from_bytes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


class Pairs(NamedTuple):
    """The tokens of a block, and its distinct words and pairs of tokens."""

    word: np.ndarray  # of each token, among the block's words
    before: np.ndarray  # the same of the token before it
    pair: np.ndarray  # of each token, among the distinct pairs
    keys: np.ndarray  # of all words, then of all pairs
    n: np.ndarray  # how often each occurs


def _pairs(words: np.ndarray, word: np.ndarray, sizes: np.ndarray) -> Pairs:
    before = np.empty_like(word)
    before[1:] = word[:-1]
    before[np.cumsum(sizes) - sizes] = START
    both, pair, n = np.unique(before * len(words) + word, return_inverse=True, return_counts=True)
    first, second = words[both // len(words)], words[both % len(words)]
    # The last bit tells words from pairs.
    keys = np.concatenate([words | np.uint64(1), tx.mix(first * np.uint64(0x9E3779B97F4A7C15) + second) & ~np.uint64(1)])
    counts = np.bincount(word, minlength=len(words))
    counts[START] = len(sizes)
    return Pairs(word, before, pair, keys, np.concatenate([counts, n]))


def _give_back() -> None:
    """Return memory that Arrow keeps for later. Python workers live on between
    tasks, and what each of them keeps adds up on an executor."""
    pa.default_memory_pool().release_unused()


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts that are used alike, one row each."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        uses, sizes = np.asarray(batch.column("use")), np.asarray(pc.binary_length(batch.column("text")))
        for use in (SCORED, TRAINING, HELD_OUT):
            rows = np.flatnonzero(uses == use)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes[rows], dtype=np.int64) // BLOCK_BYTES)) + 1
            for some in np.split(rows, cuts) if len(rows) else []:  # only the texts of one block are copied
                its = batch.take(pa.array(some))
                part, = tx.blocks(its.column("text"), 1 << 62)
                data, found = tx.lower_ascii(part.data), tx.words(part)
                known, word, n = np.unique(tx.hashes_in_parts(data, found.starts, found.ends), return_inverse=True, return_counts=True)
                order = np.argsort(-n)  # frequent words have small numbers
                place = np.empty(len(order), np.uint32)
                place[order] = np.arange(len(order)) + 2
                words = np.concatenate([MARKS, known[order]])
                tokens = np.insert(place[word], found.bounds[1:], END)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x]) for x in (block, use, len(tokens))] + [pa.array([its.column("id").to_pylist()], pa.list_(pa.int64()))]
                    + [pa.array([_to_bytes(x)]) for x in (np.diff(found.bounds) + 1, tokens, words)],
                    ["block", "use", "n_tokens", "ids", "sizes", "tokens", "words"])
                block += 1
        _give_back()


def _of_row(row: dict) -> tuple[np.ndarray, Pairs]:
    sizes = _from_bytes(row["sizes"], np.int64)
    return sizes, _pairs(_from_bytes(row["words"], np.uint64), _from_bytes(row["tokens"], np.uint32).astype(np.int64), sizes)


def _ask(bits: int) -> Callable:
    """What each block asks for and adds: keys in order, cut by their first bits."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):  # one at a time, as rows are large
                row = batch.slice(k, 1).to_pylist()[0]
                pairs = _of_row(row)[1]
                order = np.argsort(pairs.keys)
                keys, n = pairs.keys[order], pairs.n[order].astype(np.uint32) * np.uint32(row["use"] != SCORED)
                bucket = (keys >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
                first = np.flatnonzero(np.diff(bucket, prepend=-1))
                for a, b in zip(first, [*first[1:], len(keys)]):
                    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (
                        int(bucket[a]), row["block"], row["use"], _to_bytes(keys[a:b]), _to_bytes(n[a:b]))], ["bucket", "block", "use", "keys", "n"])
            _give_back()

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """For each key that a block has asked for its sum over all blocks
    (``counts``), for held-out texts also that without all of these
    (``deleted``). The first row has the number of distinct training words.

    Keys and counts are read where Arrow holds them, one block at a time, since
    copies of them all would take most of the memory."""
    uses = asked["use"].to_pylist()
    known, which = np.unique(np.concatenate([_from_bytes(x.as_buffer(), np.uint64) for x in asked["keys"]]), return_inverse=True)
    places = np.split(which.astype(np.uint32), np.cumsum([x.as_buffer().size // 8 for x in asked["keys"]])[:-1])
    del which
    total, deleted = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
    for use, x, at in zip(uses, asked["n"], places):  # a block has each key once
        n = _from_bytes(x.as_buffer(), np.uint32)
        total[at] += n
        if use == TRAINING:
            deleted[at] += n
    _give_back()
    is_word = (known & np.uint64(1) == 1) & (known != MARKS[START] + np.uint64(1))
    return pa.table({
        "block": asked["block"], "use": asked["use"], "bucket": asked["bucket"], "counts": pa.array([_to_bytes(total[at]) for at in places]),
        "deleted": pa.array([_to_bytes(deleted[at]) if use == HELD_OUT else None for use, at in zip(uses, places)], pa.binary()),
        "words": pa.array([int((total[is_word] > 0).sum()), *[0] * (len(uses) - 1)])})


class Chances(NamedTuple):
    """What is known about each token of a block."""

    sizes: np.ndarray  # tokens of each text
    n: np.ndarray  # how often the token occurs in training
    base: np.ndarray  # its probability by word frequencies
    context: np.ndarray  # how often the one before it occurs
    ratio: np.ndarray  # the pair's relative frequency, in multiples of ``base``


def _chances(block: pa.Table, answers: pa.Table, counts: str, below: int) -> Chances:
    sizes, pairs = _of_row(block.to_pylist()[0])
    n = np.empty(len(pairs.keys), np.int64)
    n[np.argsort(pairs.keys)] = np.concatenate([_from_bytes(x, np.int64) for x in answers.sort_by("bucket")[counts].to_pylist()])
    its, context, both = n[pairs.word], n[pairs.before], n[len(pairs.keys) - pairs.pair.max() - 1 + pairs.pair]
    base = (its + 1) / below
    _give_back()
    return Chances(sizes, its, base, context, both / np.maximum(context, 1) / base)


def _frequency_bucket(context: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(context, 1)).astype(np.int64)


def _compare(below: int) -> Callable:
    """A histogram of how much likelier pairs make held-out tokens."""
    def compare(block: pa.Table, answers: pa.Table) -> pa.Table:
        found = _chances(block, answers, "deleted", below)
        seen = found.context > 0
        bucket, ratio = _frequency_bucket(found.context[seen]), found.ratio[seen]
        step = np.where(ratio > 0, np.round(np.log2(np.where(ratio > 0, ratio, 1)) * RATIO_STEPS), -(1 << 20)).astype(np.int64)
        keys, n = np.unique(np.stack([bucket, step], 1), axis=0, return_counts=True)
        return pa.table({"bucket": keys[:, 0], "step": keys[:, 1], "n": n})

    return compare


def learn_weights(bucket: np.ndarray, n: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """The weight of pairs for each frequency bucket, from how many held-out
    tokens they make how much likelier."""
    weights, mass = np.full(BUCKETS, 0.5), np.bincount(bucket, n, BUCKETS) + 1
    for _ in range(EM_STEPS):
        own = weights[bucket] * ratio
        weights = np.clip((np.bincount(bucket, n * own / (own + 1 - weights[bucket]), BUCKETS) + 0.5) / mass, 0.001, 0.999)
    return weights


def mixed(base: np.ndarray, context: np.ndarray, ratio: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The probability of each token: of the pair, with the weight of its
    context's frequency bucket, and by word frequencies."""
    weight = np.where(context > 0, weights[_frequency_bucket(context)], 0.0)
    return base * (weight * ratio + 1 - weight)


def _score(below: int, weights: np.ndarray) -> Callable:
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        found = _chances(block, answers, "counts", below)
        first = np.cumsum(found.sizes) - found.sizes
        chance = mixed(found.base, found.context, found.ratio, weights)
        return pa.table({
            "id": block["ids"].combine_chunks().flatten(), "n_tokens": found.sizes, "n_known": np.add.reduceat((found.n > 0).astype(np.int64), first),
            "base_score": np.add.reduceat(np.log10(found.base), first), "score": np.add.reduceat(np.log10(chance), first)})

    return score


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where ``training`` holds, and score all.

    Per row of ``docs``: ``n_tokens`` (words and one end), ``n_known`` (those
    that occur in training texts), ``train_tokens`` (all training tokens),
    ``base_score`` (log10 probability by word frequencies, one added to each)
    and ``score`` (log10 probability by the n-gram model). A null text is an
    empty one: only its end is scored. Repeated rows are texts of their own.
    Other columns are ignored. Without training texts, all scores are 0; an
    empty table gives an empty result.
    """
    held = F.pmod(F.xxhash64(id_col), F.lit(HELD_OUT_FOLDS)) == 0
    use = F.when(training, F.when(held, HELD_OUT).otherwise(TRAINING)).otherwise(SCORED)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), use.alias("use"))
    path = f"{run_folder(docs.sparkSession, 'language-model')}/blocks"
    texts.mapInArrow(_deal, "block long, use long, n_tokens long, ids array<long>, sizes binary, tokens binary, words binary").write.option(
        "parquet.block.size", FILE_BLOCK_BYTES).parquet(path)
    blocks = docs.sparkSession.read.parquet(path)

    sums = {r["use"]: r["n"] for r in blocks.groupBy("use").agg(F.sum("n_tokens").alias("n")).collect()}
    total, held_out = sum(n for use, n in sums.items() if use != SCORED), sums.get(HELD_OUT, 0)
    bits = (sum(sums.values()) // BUCKET_TOKENS).bit_length()
    asked = blocks.select("block", "use", "sizes", "tokens", "words").mapInArrow(_ask(bits), "bucket long, block long, use long, keys binary, n binary")
    answers = stage_table(asked.groupBy("bucket").applyInArrow(
        _answer, "block long, use long, bucket long, counts binary, deleted binary, words long"), "answers")
    below = total + (answers.agg(F.sum("words")).first()[0] or 0) + 1

    def answered(rows: DataFrame, counts: str, work: Callable, schema: str) -> DataFrame:
        wanted = answers.where(F.col(counts).isNotNull()).select("block", "bucket", counts)
        return rows.drop("use", "n_tokens").groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(work, schema)

    seen = answered(blocks.where(F.col("use") == HELD_OUT), "deleted", _compare(below - held_out), "bucket long, step long, n long")
    seen = np.array(seen.groupBy("bucket", "step").agg(F.sum("n")).collect(), np.int64).reshape(-1, 3)
    weights = learn_weights(seen[:, 0], seen[:, 2], 2.0 ** (seen[:, 1] / RATIO_STEPS))
    scored = answered(blocks, "counts", _score(below, weights), "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
