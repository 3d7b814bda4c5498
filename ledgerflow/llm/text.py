"""Words and hashes of whole Arrow text columns, computed on their bytes.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Texts are processed in blocks of about
``BLOCK_BYTES`` bytes (one text at least), so memory follows the block and the
longest text, not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_KEYS = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit bijection whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        _powers = powers_of(_BASE, n)
        _inverse_powers = powers_of(pow(_BASE, -1, 2**64), n)
    return _powers, _inverse_powers


@dataclass
class Block:
    """Consecutive texts ``first .. first+len(offsets)-2`` of a column."""

    first: int
    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # where each text begins, and the end of the last

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block in text order; ``bounds[i]:bounds[i+1]`` are text i's."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts in blocks; a null text is an empty one."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all other bytes as they are."""
    return _LOWER[data]


def words(block: Block) -> Words:
    """Where the words of each text begin and end."""
    inside = ~_SPACE[block.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = np.zeros(len(inside) + 1, bool)
    ends[1:] = inside
    ends[:-1] &= ~inside
    edges = block.offsets[:-1][np.diff(block.offsets) > 0]  # words do not run on into the next text
    begins[edges] = inside[edges]
    later = edges[edges > 0]
    ends[later] = inside[later - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends), np.searchsorted(starts, block.offsets))


def word_hashes(data: np.ndarray, found: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    power, inverse = _tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * power[:len(data)], out=total[1:])
    return mix((total[found.ends] - total[found.starts]) * inverse[found.starts])


def hashes_in_parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The same hashes for words at these places, computed part by part, since
    hashing takes many bytes for each byte of text."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, "right")), first + 1)
        at = starts[first]
        hashes[first:last] = word_hashes(data[at:ends[last - 1]], Words(starts[first:last] - at, ends[first:last] - at, None))
        first = last
    return hashes
