"""Words of many texts at once: numpy over the bytes of an Arrow column.

A word is a run of bytes that a 256-entry table marks; multi-byte UTF-8
characters have bytes of 0x80 and more only, so tables that treat those alike
split texts between characters.  Words get 64-bit hashes in a few passes over
the bytes, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

#: A-Z to a-z, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about ``limit`` bytes (a longer
    text is a run of its own): the first row, the bytes, and where each row
    starts in them, with the end of the last.  Null is an empty text."""
    if not len(column):
        return
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    at = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield first, raw[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def spans(data: np.ndarray, offsets: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; no word reaches over the end of its row."""
    inside = marks[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def _extend(n: int) -> None:
    global _powers, _inverse
    if len(_powers) < n:
        steps = np.ones(2 * n, np.uint64)
        steps[1:] = _BASE
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverse = np.cumprod(steps, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash of each word after ``fold`` maps its bytes."""
    out = np.zeros(len(starts), np.uint64)
    codes = _BYTE_CODES[fold]
    k = 0
    while k < len(starts):
        last = max(k + 1, int(np.searchsorted(ends, starts[k] + 2 * PIECE_BYTES, "right")))
        low, high = int(starts[k]), int(ends[last - 1])
        _extend(high - low + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * _powers[:high - low], out=total[1:])
        s, e = starts[k:last] - low, ends[k:last] - low
        out[k:last] = (total[e] - total[s]) * _inverse[s]
        k = last
    return mixed(out)


def shingles(words: np.ndarray, rows: np.ndarray, n_rows: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, row by row, and where each row starts
    in them.  A row of fewer words, but not none, has all of them as one run."""
    counts = np.bincount(rows, minlength=n_rows)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    at = np.concatenate(([0], np.cumsum(runs)))
    first = np.concatenate(([0], np.cumsum(counts)))[:-1]
    out = np.zeros(at[-1], np.uint64)
    full = np.repeat(counts >= n, runs)
    where = np.repeat(first - at[:-1], runs) + np.arange(at[-1])
    begins = where[full]
    h = np.full(len(begins), n, np.uint64)
    for i in range(n):
        h = (h ^ words[begins + i]) * np.uint64(_BASE)
        h ^= h >> np.uint64(29)
    out[full] = mixed(h)
    for r in np.flatnonzero((counts > 0) & (counts < n)):
        h = np.full(1, counts[r], np.uint64)
        for i in range(counts[r]):
            h = (h ^ words[first[r] + i:first[r] + i + 1]) * np.uint64(_BASE)
            h ^= h >> np.uint64(29)
        out[at[r]] = mixed(h)[0]
    return out, at
