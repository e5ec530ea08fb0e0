"""Whole-batch text primitives for tasks: words, hashes and segment sums without per-row loops.

Texts arrive as Arrow batches. `blocks` cuts them into pieces of about a
megabyte (a longer text is a piece of its own, never cut), and every function
below works on all bytes of a piece at once, so memory per task stays a small
multiple of the piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of a piece: first and past-the-end byte, owning text and 64-bit hash of each."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets) in pieces of about `limit` bytes of text."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, base: int = BASE) -> np.ndarray:
    """`base` to the powers 0 .. n, modulo 2^64."""
    return _powers(1 << max(21, int(n + 1).bit_length()), base)[:n + 1]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums: the hash of any span is a difference of two of them."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[:-1], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end); equal spans hash alike wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(len(sums) - 1, INVERSE)[start])


def lower(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z, leaving every other byte."""
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words between ASCII white space of already lower-cased bytes; none spans two texts."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    doc = np.searchsorted(offsets, start, side="right") - 1
    return Words(start, end, doc, span_hashes(prefix_sums(data), start, end))


def segment_starts(owner: np.ndarray) -> np.ndarray:
    """First index of each run of equal values."""
    return np.flatnonzero(np.diff(owner, prepend=-1)) if len(owner) else np.zeros(0, np.int64)


def shingles(found: Words, n_docs: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of `size` words; a shorter text gives its whole sequence."""
    count = np.bincount(found.doc, minlength=n_docs)
    first = np.cumsum(count) - count
    place = np.arange(len(found.doc)) - first[found.doc]
    left = count[found.doc] - place
    at = np.flatnonzero((left >= size) | ((place == 0) & (left < size)))
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        here = left[at] > k
        word = found.hash[np.minimum(at + k, len(found.hash) - 1)]
        total += np.where(here, mix(word + np.uint64(k + 1)), np.uint64(0))
    return found.doc[at], mix(total)


def distinct_by_doc(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, 48-bit value) pairs in order; a piece has fewer than 65,536 texts."""
    packed = np.sort((doc.astype(np.uint64) << np.uint64(48)) | (value >> np.uint64(16)))
    if len(packed):
        packed = packed[np.concatenate(([True], packed[1:] != packed[:-1]))]
    return (packed >> np.uint64(48)).astype(np.int64), packed & np.uint64((1 << 48) - 1)
