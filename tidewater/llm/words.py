"""Vectorised word splitting and hashing over Arrow text columns.

Texts are read as the UTF-8 bytes that Arrow already holds. A word is a run of
bytes of one class, so a table of 256 flags splits text exactly, and every
word gets a 64-bit hash from prefix sums without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 1 << 19
BATCH_BYTES, BATCH_ROWS = 2 << 20, 1 << 16

# Bytes that are not white space: words of [^\x20\x09-\x0D]+.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False
# ASCII letters, digits and every byte above ASCII: words of
# [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ once A-Z are in lower case.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's start in them; a null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def bounded(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of up to BATCH_ROWS with about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        bounds = text_bytes(batch.column(column))[1]
        start = 0
        while start < len(batch):
            end = min(max(start + 1, int(np.searchsorted(bounds, bounds[start] + size))), start + BATCH_ROWS)
            yield batch.slice(start, end - start)
            start = end


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser that spreads every input bit over the output."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    out = []
    for base in (BASE, inverse):
        row = np.full(size, base, dtype=np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def _slices(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes near every SLICE_BYTES, never inside a word."""
    start, size = 0, len(data)
    while start < size:
        end = min(start + SLICE_BYTES, size)
        while end < size and is_word[data[end]] and is_word[data[end - 1]]:
            row = np.searchsorted(bounds, end)
            if bounds[row] == end:
                break
            step = np.flatnonzero(~is_word[data[end:min(end + 4096, size)]])
            end = min(end + (int(step[0]) if len(step) else 4096), size, int(bounds[row]))
        yield start, end
        start = end


def split_words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray = NON_SPACE,
                fold: np.ndarray = LOWER) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (start, end, hash) of the words of all texts, a slice of the bytes at a time.

    ``fold`` maps each byte before it is classed and hashed. Words never span
    two texts. Equal words have equal hashes; a hash collision between two of
    a billion different words has a chance of about three in a hundred.
    """
    folded_class = is_word[fold]
    for lo, hi in _slices(data, bounds, folded_class):
        size = max(hi - lo, SLICE_BYTES)
        power, inverse = _powers(1 << (size - 1).bit_length())
        part = fold[data[lo:hi]]
        edge = np.diff(is_word[part].view(np.int8), prepend=np.int8(0), append=np.int8(0))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        rows = bounds[np.searchsorted(bounds, lo + 1):np.searchsorted(bounds, hi)] - lo
        inner = np.unique(rows[is_word[part[rows - 1]] & is_word[part[rows]]]) if len(rows) else rows
        if len(inner):  # a word that touches the end of its text must end there
            starts = np.sort(np.concatenate([starts, inner]))
            ends = np.sort(np.concatenate([ends, inner]))
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:hi - lo], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * inverse[starts]
        yield starts + lo, ends + lo, mix(hashes + (ends - starts).astype(np.uint64))


def word_hashes(column: pa.Array, is_word: np.ndarray = NON_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes in text order, and each row's first position among them."""
    data, bounds = text_bytes(column)
    parts = [(s, h) for s, _, h in split_words(data, bounds, is_word)]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    starts = np.concatenate([p[0] for p in parts])
    return np.concatenate([p[1] for p in parts]), np.searchsorted(starts, bounds)


def shingle_sets(hashes: np.ndarray, rows: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each row's runs of ``words`` words.

    A row with fewer words has its whole sequence as one run; a row without
    words has none.
    """
    n = len(hashes)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(words):
        runs[:n - k] = mix(runs[:n - k] * np.uint64(BASE) + hashes[k:])
    for start, end in zip(rows[:-1], rows[1:], strict=True):
        if end - start >= words:
            found = np.sort(runs[start:end - words + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif end > start:
            whole = np.zeros(1, dtype=np.uint64)
            for h in hashes[start:end]:
                whole = mix(whole * np.uint64(BASE) + h)
            yield whole
        else:
            yield hashes[:0]
