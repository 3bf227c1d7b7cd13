"""Vectorised word hashing of Arrow text columns.

A word is a longest run of characters other than space and ``\\t\\n\\v\\f\\r``.
Words get 64-bit hashes straight from the UTF-8 buffer of a batch, without a
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_BYTES = np.where(_SPACES, np.uint64(0), _BYTE_VALUES)
_LINE_BYTES = _BYTE_VALUES.copy()
_LINE_BYTES[0x0A] = 0

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base (``up``) or of its inverse (``down``)."""
    if len(_powers[kind]) < n:
        factors = np.full(1 << (n - 1).bit_length(), _BASE if kind == "up" else _INVERSE, np.uint64)
        factors[0] = 1
        _powers[kind] = np.multiply.accumulate(factors)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text ``i`` is ``data[offsets[i]:offsets[i+1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, most_bytes: int = 1 << 17, most_texts: int = 1 << 13) -> Iterator[tuple[int, int, Texts]]:
    """Cut a text column (NULL reads as empty) into runs of about ``most_bytes``.

    Yields (first row, row after the last, texts), at most ``most_texts`` at a
    time.  A longer text is a run of its own, never cut."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, min(first + most_texts, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1))
        yield first, last, Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Hash, first byte and text number of every word, in order."""

    hashes: np.ndarray
    starts: np.ndarray
    text: np.ndarray
    counts: np.ndarray


def words(texts: Texts) -> Words:
    inside = ~_SPACES[texts.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = texts.offsets[:-1]
    begins = begins[begins < len(inside)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(starts, texts.offsets))
    return Words(_segment_hashes(texts.data, _WORD_BYTES, starts), starts, np.repeat(np.arange(len(texts)), counts), counts)


def lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every line that holds a word."""
    n = len(texts.data)
    breaks = np.flatnonzero(texts.data == 0x0A) + 1
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks]))
    starts = starts[starts < n]
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    filled = np.add.reduceat(~_SPACES[texts.data], starts, dtype=np.int64) > 0
    hashes = _segment_hashes(texts.data, _LINE_BYTES, starts)
    return hashes[filled], (np.searchsorted(texts.offsets, starts, "right") - 1)[filled]


def _segment_hashes(data: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Polynomial hash of the bytes from each start to the next; bytes of value 0 at the end don't count."""
    if not len(starts):
        return np.empty(0, np.uint64)
    terms = values[data]
    terms *= _power("up", len(data))
    return mix(np.add.reduceat(terms, starts) * _power("down", len(data))[starts])


def windows(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, and the position of its first word.

    A text of fewer words has none."""
    if len(hashes) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    n = len(hashes) - size + 1
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    ends = np.repeat(np.cumsum(counts), counts)[:n]
    at = np.flatnonzero(np.arange(n) + size <= ends)
    return mix(out[at]), at


def distinct_shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 48-bit hash and count of each distinct run of ``size`` words per text, sorted.

    The lowest four bits of a hash grow with the length of its words, from 0 for two bytes a word or
    fewer to 15 for eight or more.  A text of fewer words, but one at least, is a single shingle."""
    found = words(texts)
    hashes, at = windows(found.hashes, found.counts, size)
    if len(at):
        lengths = np.add.reduceat(~_SPACES[texts.data], found.starts, dtype=np.int64)
        total = np.concatenate([[0], np.cumsum(lengths)])
        length = np.clip((total[at + size] - total[at] - 2 * size) * 15 // (6 * size), 0, 15).astype(np.uint64)
        hashes = hashes & ~np.uint64(15 << 16) | length << np.uint64(16)
    text = found.text[at]
    short = np.flatnonzero((found.counts > 0) & (found.counts < size))
    if len(short):
        ends = np.cumsum(found.counts)[short]
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            inside = k < found.counts[short]
            position = np.where(inside, ends - found.counts[short] + k, 0)
            whole = np.where(inside, whole * np.uint64(_BASE) + found.hashes[position], whole)
        hashes, text = np.concatenate([hashes, mix(whole)]), np.concatenate([text, short])
    keys = np.sort((text.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts
