"""Language identification of whole texts, with spans of mixed-language ones.

Words are runs of letters; every word gets a score for each learned language
from its letter groups. The script of a word first narrows the languages it
can have. A Viterbi search over the words, in which changing the language
costs ``SWITCH_PENALTY``, then labels each text's words, so that a stray word
doesn't open a span but a passage does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import text as tx

SWITCH_PENALTY = 12.0
BUCKETS = 1 << 16  # of hashed groups of three bytes: the model has so many rows at most
LEAST_SCRIPT_SHARE = 0.001  # of a language's words
CELLS = 4_000_000  # words times languages that are searched at a time
UNDETERMINED = "und"

# First bytes (UTF-8) of the letters of each script or family of scripts.
SCRIPTS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC2, 0xCD)],
    "greek": [0xCD, 0xCE, 0xCF],
    "cyrillic": [0xD0, 0xD1, 0xD2, 0xD3],
    "armenian and hebrew": [0xD4, 0xD5, 0xD6, 0xD7],
    "arabic and syriac": [0xD8, 0xD9, 0xDA, 0xDB, 0xDC, 0xDD, 0xDE, 0xDF],
    "south asian": [0xE0],
    "southeast asian and others": [0xE1, 0xE2],
    "kana": [0xE3],
    "han": [0xE4, 0xE5, 0xE6, 0xE7, 0xE8, 0xE9],
    "hangul": [0xEA, 0xEB, 0xEC, 0xED],
    "rare": [0xEE, 0xEF, 0xF0, 0xF1, 0xF2, 0xF3, 0xF4],
}

_SCRIPT_OF = np.zeros(256, np.int64)
for _number, _bytes in enumerate(SCRIPTS.values()):
    _SCRIPT_OF[_bytes] = _number
_LETTERS = tx.lower_ascii(np.arange(256, dtype=np.uint8))
_LETTERS[[b for b in range(0x80) if not chr(b).isalpha()]] = 0x20


@dataclass
class LanguageModel:
    """``weights[bucket, language]``: by how much a letter group speaks for a
    language; ``allowed[script, language]``: whether it is written so."""

    languages: list[str]
    weights: np.ndarray
    allowed: np.ndarray


@dataclass
class _Letters:
    """The words of a block. ``groups`` has a bucket for each place in a copy
    of its letters: that of the three bytes around a word's letter, or else
    ``BUCKETS``. ``starts`` says where each word's places begin."""

    groups: np.ndarray
    starts: np.ndarray
    words: tx.Words
    scripts: np.ndarray


def _letters(block: tx.Block) -> _Letters:
    # One space before each text: no group reaches into the text before.
    spaced = np.full(len(block.data) + block.rows + 1, 0x20, np.uint8)
    at = np.ones(len(spaced), bool)
    at[block.offsets + np.arange(block.rows + 1)] = False
    spaced[at] = _LETTERS[block.data]
    wide = spaced.astype(np.uint32)
    groups = np.full(len(spaced), BUCKETS, np.int32)
    key = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    groups[1:-1] = np.where(spaced[1:-1] != 0x20, (key * np.uint32(0x9E3779B1)) >> np.uint32(16), BUCKETS)
    found = tx.words(tx.Block(0, _LETTERS[block.data], block.offsets))
    text_of_word = np.repeat(np.arange(1, block.rows + 1), np.diff(found.bounds))
    return _Letters(groups, found.starts + text_of_word, found, _SCRIPT_OF[block.data[found.starts]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a task's texts (lang, text), by language and bucket; scripts
    follow behind the buckets."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for block in tx.blocks(batch.column(1)):
            found = _letters(block)
            own = langs[block.first:block.first + block.rows]
            sizes = np.diff(block.offsets)
            for lang in sorted(set(own.tolist())):
                texts = own == lang
                counts = totals.setdefault(lang, np.zeros(BUCKETS + 1 + len(SCRIPTS), np.int64))
                counts[:BUCKETS + 1] += np.bincount(found.groups[:-1][np.repeat(texts, sizes + 1)], minlength=BUCKETS + 1)
                words = np.repeat(texts, np.diff(found.words.bounds))
                counts[BUCKETS + 1:] += np.bincount(found.scripts[words], minlength=len(SCRIPTS))
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                                         ["lang", "bucket", "n"])


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows with a language and a text.

    Tasks sum letter groups by language, and Spark adds the sums up; only the
    model's own table, of ``BUCKETS`` rows for each language, is collected.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    counts = (rows.where("lang is not null and text is not null")
              .mapInArrow(_count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(counts["lang"]))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0), np.float32), np.zeros((len(SCRIPTS), 0), bool))
    table = np.zeros((BUCKETS + 1 + len(SCRIPTS), len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    groups, scripts = table[:BUCKETS], table[BUCKETS + 1:]
    weights = np.log((groups + 0.5) / (groups.sum(0) + 0.5 * BUCKETS))
    weights = np.where(groups.sum(1, keepdims=True) > 0, weights - weights.mean(1, keepdims=True), 0)
    allowed = scripts >= np.maximum(LEAST_SCRIPT_SHARE * scripts.sum(0), 1)
    allowed[~allowed.any(1)] = True  # a script that no learned language has excludes none
    return LanguageModel(languages, np.vstack([weights, np.zeros(len(languages))]).astype(np.float32), allowed)


def best_paths(scores: np.ndarray, bounds: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word on the best path through each text.

    ``scores[word, language]``; text i has the words ``bounds[i]:bounds[i+1]``.
    """
    lengths = np.diff(bounds)
    text = np.repeat(np.arange(len(lengths)), lengths)
    full = np.flatnonzero(lengths)
    path = np.zeros(len(scores), np.int16)
    if not len(full):
        return path
    # A text keeps its best single language if no run of words gains more than
    # a change costs by another one: then no search is needed.
    best = np.zeros(len(lengths), np.int64)
    best[full] = np.add.reduceat(scores, bounds[:-1][full], axis=0, dtype=np.float64).argmax(1)
    path[:] = best[text]
    gain = _gain(scores, path)
    apart = 2 * np.abs(gain).sum() + 1
    upto = np.cumsum(gain) - apart * text  # each text begins below all before it
    before = np.minimum.accumulate(upto - gain)
    mixed = np.zeros(len(lengths), bool)
    mixed[full] = np.maximum.reduceat(upto - before, bounds[:-1][full]) > penalty
    words = mixed[text]
    if words.any():
        path[words] = _search(scores[words], np.concatenate([[0], np.cumsum(lengths[mixed])]), penalty)
    return path


def _gain(scores: np.ndarray, path: np.ndarray) -> np.ndarray:
    """By how much the best other language beats each word's own."""
    if scores.shape[1] == 1:
        return np.zeros(len(scores))
    words, others = np.arange(len(scores)), scores.copy()
    others[words, path] = -np.inf
    return others.max(1).astype(np.float64) - scores[words, path]


def _search(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi search; all texts advance together, the longest go on last."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    longest = int(lengths.max())
    going = np.searchsorted(-lengths, -np.arange(1, longest + 1), "right").tolist()  # texts that have a word t
    back = np.zeros(scores.shape, np.int16)
    total = np.zeros((len(order), scores.shape[1]), np.float64)
    own, rows = np.arange(scores.shape[1], dtype=np.int16), np.arange(len(order))
    for t, n in enumerate(going):
        now, at = total[:n], starts[:n] + t
        best = now.argmax(1)
        other = now[rows[:n], best] - penalty
        stay = now >= other[:, None]
        back[at] = np.where(stay, own, best[:, None])
        total[:n] = np.where(stay, now, other[:, None]) + scores[at]
    path = np.zeros(len(scores), np.int16)
    state = total.argmax(1)
    for t in range(longest - 1, -1, -1):
        n = going[t]
        at = starts[:n] + t
        path[at] = state[:n]
        state[:n] = back[at, state[:n]]
    return path


def _predictor(model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cells = [], 0
            for block in tx.blocks(batch.column(1)):
                groups = _letters(block)
                scores = np.zeros((len(groups.starts), len(model.value.languages)), np.float32)
                if len(scores):
                    scores = np.add.reduceat(model.value.weights.take(groups.groups, axis=0), groups.starts, axis=0)
                    scores[~model.value.allowed.take(groups.scripts, axis=0)] = -1e6
                char = np.cumsum((block.data & 0xC0) != 0x80)
                first = np.concatenate([[0], char])[block.offsets[:-1]]
                begins = char[groups.words.starts] - 1 - np.repeat(first, np.diff(groups.words.bounds))
                ends = char[groups.words.ends - 1] - np.repeat(first, np.diff(groups.words.bounds))
                rows.append((block, groups.words.bounds, scores, begins, ends))
                cells += scores.size
                if cells > CELLS:
                    yield _labelled(batch, rows, model.value.languages)
                    rows, cells = [], 0
            if rows:
                yield _labelled(batch, rows, model.value.languages)

    return predict


def _labelled(batch: pa.RecordBatch, rows: list, languages: list[str]) -> pa.RecordBatch:
    counts = np.concatenate([np.diff(bounds) for _, bounds, *_ in rows])
    bounds = np.concatenate([[0], np.cumsum(counts)])
    scores, begins, ends = (np.concatenate([r[k] for r in rows]) for k in (2, 3, 4))
    path = best_paths(scores, bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    letters = np.bincount(text * len(languages) + path, ends - begins, len(counts) * len(languages)).reshape(len(counts), -1)
    main = letters.argmax(1)
    share = letters.max(1) / np.maximum(letters.sum(1), 1)
    opens = np.flatnonzero(np.diff(path, prepend=-1).astype(bool) | np.diff(text, prepend=-1).astype(bool))
    closes = np.append(opens[1:], len(path))[:len(opens)] - 1
    names = np.array(languages, object)
    spans = pa.StructArray.from_arrays(
        [pa.array(names[path[opens]], pa.string()), pa.array(begins[opens], pa.int64()), pa.array(ends[closes], pa.int64())],
        ["lang", "begin", "end"])
    per_text = np.searchsorted(opens, bounds).astype(np.int32)
    first, last = rows[0][0].first, rows[-1][0].first + rows[-1][0].rows
    known = np.array(batch.column(2).slice(first, last - first).to_pylist(), bool) & (counts > 0)
    return pa.RecordBatch.from_arrays(
        [batch.column(0).slice(first, last - first), pa.array(np.where(known, names[main], UNDETERMINED), pa.string()),
         pa.array(np.where(known, share, 0.0)), pa.ListArray.from_arrays(pa.array(per_text), spans)],
        ["id", "lang_pred", "score", "spans"])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score, spans)``, one row per row of ``docs``.

    ``lang_pred`` is the language of most letters, ``score`` its share of them,
    and ``spans`` lists ``(lang, begin, end)`` in characters of the text. A
    text that is null or has no letter is ``und`` with score 0. If nothing was
    learned, every text is ``und``. Other columns are ignored; repeated rows
    get equal results.
    """
    text = F.col(text_col).cast("string")
    if not model.languages:
        return docs.select(F.col(id_col), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("array<struct<lang:string,begin:long,end:long>>").alias("spans"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"),
                       F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    found = rows.mapInArrow(_predictor(docs.sparkSession.sparkContext.broadcast(model)),
                            "id long, lang_pred string, score double, spans array<struct<lang:string,begin:long,end:long>>")
    return found.withColumnRenamed("id", id_col)


def held_out(id_column: Column, folds: int) -> Column:
    """Every ``folds``-th document by the checksum of its id."""
    return F.crc32(id_column.cast("string")) % folds == 2


def language_predictions(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the labelled documents, and predict all."""
    model = learn_languages(docs.where(~held_out(F.col("doc_id"), 4)))
    return identify_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "lang_pred", "score")
