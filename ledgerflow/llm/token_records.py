"""Token sequences in length-delimited binary record files, with an offset index.

A record is the little-endian length of its payload (8 bytes), the masked
CRC-32C of those 8 bytes, the payload, and the masked CRC-32C of the payload
(4 bytes each): the framing that TFRecord readers expect. The payload is one
byte with the width of an id (2 or 4), then the ids, little-endian. The index
is a table with one row per record, so that records can be read in any order.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.session import run_folder

FILE_BYTES = 128 << 20
CACHED_WORDS = 600_000
MASK_DELTA = 0xA282EAD8
_SEGMENT = 1024

_INDEX = "id long, file_no long, file string, at long, length long, n_tokens long, before long"


# CRC-32C of many byte strings at once

def _byte_tables() -> np.ndarray:
    """Slicing tables of the reflected Castagnoli polynomial: table k has the
    effect of each byte when k more bytes follow it in the same step."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0x82F63B78), table >> 1).astype(np.uint32)
    tables = [table]
    for _ in range(7):
        tables.append(table[tables[-1] & 0xFF] ^ (tables[-1] >> np.uint32(8)))
    return np.stack(tables)


_TABLES = _byte_tables()


def _advance(state: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The states after every row's bytes; rows are a multiple of 8 bytes long."""
    for k in range(0, rows.shape[1], 8):
        step = rows[:, k:k + 8]
        low = state ^ np.ascontiguousarray(step[:, :4]).view("<u4")[:, 0]
        state = _TABLES[3][step[:, 4]] ^ _TABLES[2][step[:, 5]] ^ _TABLES[1][step[:, 6]] ^ _TABLES[0][step[:, 7]]
        for j in range(4):
            state ^= _TABLES[7 - j][(low >> np.uint32(8 * j)) & np.uint32(0xFF)]
    return state


def _skip_tables() -> np.ndarray:
    """The effect of one segment of zero bytes on each byte of a state."""
    states = np.concatenate([np.arange(256, dtype=np.uint32) << np.uint32(8 * j) for j in range(4)])
    return _advance(states, np.zeros((1024, _SEGMENT), np.uint8)).reshape(4, 256)


_SKIP = _skip_tables()


def masked_crc32c(items: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each byte string.

    Strings are cut into equal segments that advance together. Zero bytes
    before a string leave a zero state as it is, so the first segment is
    filled up in front; the usual initial state of all ones is the same as
    flipping the first four bytes.
    """
    sizes = np.array([len(x) for x in items], np.int64)
    width = min(_SEGMENT, max(8, -(-int(sizes.max(initial=0)) // 8) * 8))
    counts = np.maximum(-(-sizes // width), 1)
    ends = np.cumsum(counts)
    rows = np.zeros((int(ends[-1]) if len(items) else 0, width), np.uint8)
    flat = rows.reshape(-1)
    for item, size, end in zip(items, sizes.tolist(), (ends * width).tolist()):
        flat[end - size:end] = np.frombuffer(item, np.uint8)
        flat[end - size:min(end - size + 4, end)] ^= 0xFF
    parts = _advance(np.zeros(len(rows), np.uint32), rows)
    state = np.zeros(len(items), np.uint32)
    for k in range(int(counts.max(initial=0))):
        on = np.flatnonzero(counts > k)
        old = state[on]
        new = parts[(ends - counts)[on] + k]
        for j in range(4):
            new = new ^ _SKIP[j][(old >> np.uint32(8 * j)) & np.uint32(0xFF)]
        state[on] = new
    short = np.clip(4 - sizes, 0, 4)  # the rest of the initial state, of strings under four bytes
    state ^= np.where(short > 0, np.uint32(0xFFFFFFFF) >> (8 * (4 - short)).astype(np.uint32), 0).astype(np.uint32)
    state ^= np.uint32(0xFFFFFFFF)
    return ((state >> np.uint32(15)) | (state << np.uint32(17))) + np.uint32(MASK_DELTA)


# Records

def frame(payloads: list[bytes]) -> list[bytes]:
    """Each payload as a record."""
    lengths = [struct.pack("<Q", len(p)) for p in payloads]
    return [b"".join((n, struct.pack("<I", a), p, struct.pack("<I", b))) for n, a, p, b in
            zip(lengths, masked_crc32c(lengths).tolist(), payloads, masked_crc32c(payloads).tolist())]


def unframe(records: list[bytes]) -> list[bytes]:
    """Their payloads. Raises ValueError if a length or a checksum is wrong."""
    payloads = [r[12:-4] for r in records]
    lengths = [r[:8] for r in records]
    for r, p, a, b in zip(records, payloads, masked_crc32c(lengths).tolist(), masked_crc32c(payloads).tolist()):
        if len(r) < 16 or struct.unpack("<QI", r[:12]) != (len(p), a) or struct.unpack("<I", r[-4:]) != (b,):
            raise ValueError("damaged record")
    return payloads


def pack_ids(ids: np.ndarray) -> bytes:
    """A payload: the width of an id, then the ids."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return bytes([width]) + ids.astype(f"<u{width}").tobytes()


def unpack_ids(payload: bytes) -> np.ndarray:
    return np.frombuffer(payload, f"<u{payload[0]}", offset=1).astype("<u4")


# Tokens

class WordIds(dict):
    """Word (UTF-8) -> its ids as little-endian 4-byte integers.

    For tokenizers that never join characters across white space and encode
    each word alike wherever it stands. Words are encoded once and kept, up
    to ``CACHED_WORDS`` of them. Where the tokenizer file only lower-cases,
    splits by a pattern and maps bytes, words of printable Latin-1 characters
    are split here and go straight to its model, which is much faster; the
    rest, and what may hold a special token, takes the library's full path.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._parts: dict[str, bytes] = {}
        self._split = None
        with open(tokenizer_file, encoding="utf-8") as f:
            made_of = json.load(f)
        steps = [x["type"] for x in (made_of["normalizer"] or {}).get("normalizers", [])]
        splits = (made_of["pre_tokenizer"] or {}).get("pretokenizers", [])
        if steps == ["NFC", "Replace", "Lowercase"] and [x["type"] for x in splits] == ["Split", "ByteLevel"]:
            self._split = regex.compile(splits[0]["pattern"]["Regex"]).findall
            self._letters, self._model = _byte_letters(), self._tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
            self._parts.clear()
        text = word.decode("utf-8", "replace")
        if self._split and _PLAIN(text) and "<|" not in text:
            out = b"".join([self._parts.get(p) or self._part(p) for p in self._split(text.lower())])
        else:
            out = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = out
        return out

    def _part(self, part: str) -> bytes:
        shown = part if part.isascii() else part.encode().decode("latin-1").translate(self._letters)
        found = [x.id for x in self._model.tokenize(shown)]
        self._parts[part] = out = struct.pack(f"<{len(found)}I", *found)
        return out


_PLAIN = re.compile(r"[!-~\xa1-\xff]+").fullmatch


def _byte_letters() -> dict[int, int]:
    """The visible character that byte-level vocabularies write for each byte:
    itself if it is printable, or else the next one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 0x100 + k for k, b in enumerate(hidden)}


def _writer(tokenizer_file: str, end_id: int, folder: str):
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = WordIds(tokenizer_file).__getitem__
        store, root = _open_store(folder)
        store.create_dir(root, recursive=True)
        file_no, out, name, at, before = TaskContext.get().partitionId() << 24, None, "", 0, 0
        try:
            for batch in batches:
                for first in range(0, len(batch), 256):
                    part = batch.slice(first, 256)
                    ids = [np.frombuffer(b"".join(map(ids_of, (text or b"").split())) + end, "<u4")
                           for text in part.column(1).cast(pa.binary()).to_pylist()]
                    rows = []
                    for doc, tokens, record in zip(part.column(0).to_pylist(), ids, frame([pack_ids(x) for x in ids])):
                        if out is None or at >= FILE_BYTES:
                            if out is not None:
                                out.close()
                                file_no += 1
                            # A name of its own for each attempt: files of lost tasks are never read.
                            name, at, before = f"{file_no:012d}-{uuid.uuid4().hex}.records", 0, 0
                            out = store.open_output_stream(f"{root}/{name}")
                        out.write(record)
                        rows.append((doc, file_no, name, at, len(record), len(tokens), before))
                        at += len(record)
                        before += len(tokens)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in zip(*rows)],
                        ["id", "file_no", "file", "at", "length", "n_tokens", "before"])
        finally:
            if out is not None:
                out.close()

    return write


def _open_store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder) if ":" in folder else os.path.abspath(folder))


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, append ``end_id`` to each, write them as records in
    ascending order of ``id_col``, and return the index, stored beside them.

    ``folder`` is a new folder on storage that all executors share. Files are
    numbered in the order of their ids. A null text is an empty one: only
    ``end_id``. Null ids come first; rows with the same id follow each other in
    the order of their texts. Other columns are ignored. An empty table writes
    an empty index.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    index = ordered.mapInArrow(_writer(tokenizer_file, end_id, f"{folder}/data"), _INDEX)
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        name, source = None, None
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                records = []
                for file, at, length in zip(*(part.column(k).to_pylist() for k in ("file", "at", "length"))):
                    if file != name:
                        name, source = file, store.open_input_file(f"{root}/{file}")
                    source.seek(at)
                    records.append(source.read(length))
                ids = [unpack_ids(p) for p in unframe(records)]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("file_no"), part.column("before"),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))], ["id", "file_no", "before", "ids"])

    return read


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """``(id, file_no, before, ids)`` of the records that ``index`` lists, in
    its order; ``before`` counts the ids ahead of the record in its file."""
    read = _reader(f"{folder}/data")

    def widened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in read(batches):
            yield batch.set_column(3, "ids", batch.column("ids").cast(pa.list_(pa.int64())))

    return index.mapInArrow(widened, "id long, file_no long, before long, ids array<long>")


def _digester(folder: str):
    read = _reader(folder)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in read(batches):
            ends = np.asarray(batch.column("ids").offsets, np.int64) * 4
            values = np.asarray(batch.column("ids").values).tobytes()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(ends) // 4), pa.array(sums, pa.int64())],
                ["id", "file_no", "before", "n_tokens", "ids_crc32"])

    return digest


def token_record_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` as token records, read them back, and return for each
    document where its ids start among all, their number and their CRC-32."""
    folder = run_folder(docs.sparkSession, "token-records")
    index = write_token_records(docs, folder, tokenizer_file)
    # One row per file, of FILE_BYTES or a task's share, is all that this window sees.
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("n")).select("file_no", (F.sum("n").over(
        Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("base"))
    found = index.mapInArrow(
        _digester(f"{folder}/data"), "id long, file_no long, before long, n_tokens long, ids_crc32 long")
    return found.join(files, "file_no").select(
        F.col("id").alias("doc_id"), (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
