"""Vectorised word and n-gram hashing over Arrow string columns.

Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``; a null text has no
words. Everything works on the UTF-8 buffer that Arrow already holds, in blocks, so
a batch costs a few bytes of memory per character and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NEWLINE = np.arange(256) == 10
_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_ORDER = np.random.default_rng(5).integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h ^= h >> np.uint64(shift)
        h *= np.uint64(factor)
    h ^= h >> np.uint64(31)
    return h


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, kept for later calls."""
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES * 2)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """The words of a batch of texts, in order: text number, byte range and hash of each."""

    n_texts: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    prefixes: dict[int, np.ndarray]

    def first(self) -> np.ndarray:
        """Position of each text's first word, and one past the last word at the end."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and n+1 offsets of a string column; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    buffers = column.buffers()
    kind = np.int64 if wide else np.int32
    if buffers[1] is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    offsets = np.frombuffer(buffers[1], dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``most`` bytes (or one longer text)."""
    for batch in batches:
        _, offsets = column_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()  # the worker waits for other tasks now, which may need the memory


def parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, about a megabyte at a time; one empty part if there are none."""
    if not len(texts):
        yield texts
    for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
        yield part.column("text")


def words(column: pa.Array, *, fold: bool = True, lines: bool = False, prefix_bytes: tuple[int, ...] = ()) -> Words:
    """Words of every text, with A-Z lower-cased for the hashes if ``fold``.

    With ``lines``, the non-empty lines instead. ``prefix_bytes`` asks for hashes of the
    first k bytes too; a word shorter than k bytes has prefix hash 0.
    """
    letters, gaps = _LOWER if fold else _AS_IS, _NEWLINE if lines else _SPACE
    data, offsets = column_bytes(column)
    n = len(data)
    space = np.ones(n + 1, dtype=bool)
    space[:n] = gaps[data]
    begins = ~space[:n]
    begins[1:] &= space[: n - 1]
    edges = offsets[1:-1]
    edges = edges[edges < n]
    begins[edges] = ~space[edges]  # a text may begin right after the last word of the one before
    start = np.flatnonzero(begins)
    ends = ~space[:n]
    ends[:-1] &= space[1:n]
    last = offsets[1:-1][offsets[1:-1] > 0] - 1
    ends[last] = ~space[last]
    end = np.flatnonzero(ends) + 1
    hashes = np.empty(len(start), dtype=np.uint64)
    prefixes = {k: np.zeros(len(start), dtype=np.uint64) for k in prefix_bytes}
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + BLOCK_BYTES, side="right")))
        low, high = int(start[at]), int(end[to - 1])
        power, inverse = _powers_to(high - low)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[letters[data[low:high]]] * power[: high - low], out=sums[1:])
        s, e = start[at:to] - low, end[at:to] - low
        back = inverse[s]
        hashes[at:to] = (sums[e] - sums[s]) * back
        for k, out in prefixes.items():
            fits = e - s >= k
            out[at:to][fits] = mix((sums[s[fits] + k] - sums[s[fits]]) * back[fits]) | np.uint64(1)
        at = to
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(len(column), text, start, end, mix(hashes), data, offsets, prefixes)


def ngrams(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the n-gram that begins at each word, and whether n words of its text follow there."""
    size = len(w.hash)
    out = np.zeros(size, dtype=np.uint64)
    whole = np.zeros(size, dtype=bool)
    if size >= n:
        whole[: size - n + 1] = w.text[n - 1 :] == w.text[: size - n + 1]
        for k in range(n):
            out[: size - n + 1] += w.hash[k : size - n + 1 + k] * _ORDER[k]
    return mix(out), whole


def sequence_hash(hashes: np.ndarray) -> np.ndarray:
    """One hash for a whole sequence of fewer than 16 words, unlike that of any n-gram."""
    return mix((hashes * _ORDER[: len(hashes)]).sum(keepdims=True) + np.uint64(len(hashes)))


def shingle_sets(w: Words, n: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text.

    A text of fewer than n words has one shingle, its whole sequence; one without words has none.
    """
    hashes, whole = ngrams(w, n)
    first = w.first()
    for i in range(w.n_texts):
        a, b = int(first[i]), int(first[i + 1])
        if b - a >= n:
            yield np.unique(hashes[a : b - n + 1])
        elif b > a:
            yield sequence_hash(w.hash[a:b])
        else:
            yield np.zeros(0, dtype=np.uint64)


def sort_by_rarity(sets: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Re-code hashes one to one so that numeric order puts rare buckets first.

    ``rank`` orders the 65,536 buckets of the low 16 bits by how often they occur.
    """
    return (rank[(sets & np.uint64(0xFFFF)).astype(np.int64)] << np.uint64(48)) | (sets >> np.uint64(16))
