"""SentencePiece encoding and decoding, many words at a time.

Words of equal length advance together as rows of one array, and pieces are
found by probing sorted hashes of their characters. Models of the unigram kind
take the path of the highest total score (Viterbi): for every end position, the
best last piece is a maximum over its possible begins, kept as a backpointer.
Models of the BPE kind are defined by merges, whose scores are only ranks and
don't add up; their words merge the best neighbours, step by step. Either way
the ids are those of the sentencepiece library for the same file.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import text as tx

SPACE = "▁"
LONGEST = 500  # longer words go to the library: merging takes the square of the length
CACHED_WORDS = 800_000
BATCH_CELLS = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_TOP = np.uint64(44)


class PieceCodec:
    """Encodes and decodes by a SentencePiece model file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(model_file, "rb") as f:
            content = f.read()
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        self.library = SentencePieceProcessor(model_proto=content)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece.Type
        self.merges = model.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        self.unknown = model.trainer_spec.unk_id
        spec = model.normalizer_spec
        self.plain = (not spec.precompiled_charsmap and spec.add_dummy_prefix and spec.escape_whitespaces
                      and not spec.remove_extra_whitespaces)
        usable = [(i, p.piece, p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL]
        if any(p.type == kinds.USER_DEFINED for p in model.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        keys = np.array([self._key(p) for _, p, _ in usable], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.tops = np.zeros(1 << 20, bool)
        self.tops[self.keys >> _TOP] = True
        self.ids = np.array([i for i, _, _ in usable])[order]
        self.scores = np.array([s for _, _, s in usable], np.float32)[order]
        self.longest = max(len(p) for _, p, _ in usable)
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.bytes_of = [bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE else b"" if p.type == kinds.CONTROL
                         else " ⁇ ".encode() if p.type == kinds.UNKNOWN else p.piece.replace(SPACE, " ").encode()
                         for p in model.pieces]
        # Where no piece goes on behind a word with a space, words can be encoded one by one.
        apart = not any(SPACE in p.lstrip(SPACE) for _, p, _ in usable)
        self.split = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s:.+)").findall
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _key(piece: str) -> np.uint64:
        key = 0
        for c in piece:
            key = (key * int(_BASE) + int(_char_keys(np.array([ord(c)], np.uint64))[0])) & (2**64 - 1)
        return np.uint64(key)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key among the pieces, or -1."""
        out = np.full(keys.shape, -1)
        some = self.tops[keys >> _TOP]  # most substrings are no piece, and their top bits tell
        asked = keys[some]
        at = np.minimum(np.searchsorted(self.keys, asked), len(self.keys) - 1)
        out[some] = np.where(self.keys[at] == asked, at, -1)
        return out

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = []
        for text in texts:
            normal = SPACE + text.replace(" ", SPACE) if self.plain and text else self.library.normalize(text)
            split.append(self.split(normal))
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new: dict[int, list[str]] = {}
        for word in set().union(*split) - self.known.keys():
            new.setdefault(len(word), []).append(word)
        for length, words in new.items():
            step = max(BATCH_CELLS // length, 1)
            for k in range(0, len(words), step):
                self._learn(words[k:k + step], length)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4") for words in split]

    def _learn(self, words: list[str], length: int) -> None:
        """Encode words of equal length, and keep their ids."""
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, length).astype(np.uint64)
        if self.merges and length > LONGEST:
            # The library puts a space in front of a text; a word that begins with one gives it up before.
            for word in words:
                self.known[word] = np.array(self._by_library(word), "<i4").tobytes()
            return
        for rows, places, sizes in (self._merged if self.merges else self._best_paths)(chars):
            ids = np.where(places >= 0, self.ids[places], -1).astype("<i4")
            whole = (ids >= 0).all(1)
            kept, width = ids[whole].tobytes(), 4 * ids.shape[1]
            self.known.update(zip([words[row] for row in rows[whole].tolist()],
                                  [kept[k:k + width] for k in range(0, len(kept), width)]))
            if whole.all():
                continue
            for row, found, size in zip(rows[~whole].tolist(), ids[~whole].tolist(), sizes[~whole].tolist()):
                ends = np.cumsum(size).tolist()
                self.known[words[row]] = np.array([x for i, n, end in zip(found, size, ends) for x in (
                    [i] if i >= 0 else self._fall_back(words[row][end - n:end]))], "<i4").tobytes()

    def _fall_back(self, char: str) -> list[int]:
        if not self.byte_ids:
            return [self.unknown]
        return [self.byte_ids[b] for b in char.encode("utf-8", "replace")]

    def _by_library(self, word: str) -> list[int]:
        if word.startswith(SPACE):
            return self.library.encode(word[1:].replace(SPACE, " "))
        mark = self.library.encode("\n")  # a first word without a space: taken from behind a line's end
        return self.library.encode("\n" + word)[len(mark):]

    def _merged(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge the best neighbours, the first of equals, until none are a
        piece together. All rows that go on lose one place in each step."""
        keys, rows = _char_keys(chars), np.arange(len(chars))
        sizes = np.ones(keys.shape, np.int16)
        factor = np.full(keys.shape, _BASE)

        def score(a: np.ndarray, b: np.ndarray, times: np.ndarray) -> np.ndarray:
            at = self._find(a * times + b)
            return np.where(at >= 0, self.scores[at], -np.inf)

        pairs = score(keys[:, :-1], keys[:, 1:], factor[:, 1:])
        while True:
            n, width = keys.shape
            best = pairs.argmax(1) if width > 1 else np.zeros(n, np.int64)
            on = pairs[np.arange(n), best] > -np.inf if width > 1 else np.zeros(n, bool)
            if not on.all():
                yield rows[~on], self._find(keys[~on]), sizes[~on]
                keys, sizes, factor, pairs, rows, best = (x[on] for x in (keys, sizes, factor, pairs, rows, best))
                n = len(rows)
            if not n:
                return
            row = np.arange(n)
            keys[row, best] = keys[row, best] * factor[row, best + 1] + keys[row, best + 1]
            factor[row, best] *= factor[row, best + 1]
            sizes[row, best] += sizes[row, best + 1]
            left = np.ones((n, width), bool)
            left[row, best + 1] = False
            keys, sizes, factor = (x[left].reshape(n, -1) for x in (keys, sizes, factor))
            left = np.ones((n, width - 1), bool)
            left[row, best] = False
            pairs = pairs[left].reshape(n, -1)
            for shift in (-1, 0):
                at = best + shift
                some = row[(at >= 0) & (at < width - 2)]
                at = at[some]
                pairs[some, at] = score(keys[some, at], keys[some, at + 1], factor[some, at + 1])

    def _best_paths(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Viterbi search. A character that is no piece costs more than any."""
        keys = _char_keys(chars)
        n, length = keys.shape
        upto = np.zeros((n, length + 1), np.uint64)
        for k in range(length):
            upto[:, k + 1] = upto[:, k] * _BASE + keys[:, k]
        power = tx.powers_of(int(_BASE), self.longest + 1)
        best = np.full((n, length + 1), -np.inf, np.float32)
        best[:, 0] = 0
        size, place = np.zeros((2, n, length + 1), np.int64)
        for end in range(1, length + 1):
            for width in range(min(end, self.longest), 0, -1):  # of equal paths, the longest last piece
                at = self._find(upto[:, end] - upto[:, end - width] * power[width])
                score = np.where(at >= 0, self.scores[at], self.scores.min() - 10 if width == 1 else -np.inf).astype(np.float32)
                total = best[:, end - width] + score
                better = total > best[:, end]
                best[better, end], size[better, end], place[better, end] = total[better], width, at[better]
        ends, steps = np.full(n, length), []
        while ends.any():
            rows = np.arange(n)
            steps.append((np.where(ends > 0, place[rows, ends], -2), np.where(ends > 0, size[rows, ends], 0)))
            ends = ends - steps[-1][1]
        places, sizes = (np.stack([s[k] for s in reversed(steps)], 1) for k in (0, 1))
        counts = (sizes > 0).sum(1)
        for count in np.unique(counts).tolist():
            rows = np.flatnonzero(counts == count)
            yield rows, places[rows, -count:], sizes[rows, -count:]

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def _char_keys(chars: np.ndarray) -> np.ndarray:
    return tx.mix(chars + np.uint64(1))


def _encoder(model_file: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_file)
        for batch in batches:
            for first in range(0, len(batch), 2000):
                part = batch.slice(first, 2000)
                ids = codec.encode(part.column(1).to_pylist())
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))], ["id", "ids"])

    return encode


def _decoder(model_file: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_file)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = [codec.decode(ids or []) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return decode


def _round_trip(model_file: str):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_file)
        for batch in batches:
            for first in range(0, len(batch), 2000):
                part = batch.slice(first, 2000)
                texts = part.column(1).to_pylist()
                ids = codec.encode(texts)
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(ends).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array([codec.decode(x.tolist()) == text for x, text in zip(ids, texts)])],
                    ["id", "n_pieces", "ids", "restored"])

    return check


def round_trips(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_pieces, ids, restored)``: each text encoded, and whether
    decoding gives it back (a null one: as an empty text)."""
    return _rows(docs, id_col, text_col).mapInArrow(
        _round_trip(model_file), "id long, n_pieces long, ids array<int>, restored boolean").withColumnRenamed("id", id_col)


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids)``: the piece ids of every row's whole text. A null or
    empty text has none. Repeated rows get equal ids; other columns are
    ignored. ``model_file`` must lie where executors can read it."""
    return _rows(docs, id_col, text_col).mapInArrow(_encoder(model_file), "id long, ids array<int>").withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``(id_col, text)`` from piece ids; null and empty lists give an empty text."""
    rows = encoded.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(_decoder(model_file), "id long, text string").withColumnRenamed("id", id_col)
