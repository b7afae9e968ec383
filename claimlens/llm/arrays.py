"""Vectorised word handling for Arrow batches of texts.

A batch is one buffer of UTF-8 bytes.  Words are maximal runs of bytes outside
a separator set (all separators are ASCII, so a byte test is a character test),
found for the whole batch at once, and each gets a 64-bit hash that depends on
its letters only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ``\x20`` and ``\x09`` to ``\x0D``
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: every ASCII byte but digits and lower-case letters
NOT_WORD = (np.arange(256) < 0x80) & ~np.isin(
    np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so unequal values stay unequal)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_PLACES = mixed(np.arange(1000, 1256, dtype=np.uint64)) | np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 1 << 21)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


class Words(NamedTuple):
    """Words of a batch in reading order; positions count bytes of ``data``."""

    data: np.ndarray      # the batch's bytes, A-Z lower-cased
    offsets: np.ndarray   # where each row's text starts, and the end of the last
    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray


def bounded(batches: Iterable[pa.RecordBatch], column: str = "text",
            max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        begin = 0
        while begin < len(sizes):
            limit = (ends[begin - 1] if begin else 0) + max_bytes
            end = max(begin + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and each text's offsets; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, separators: np.ndarray) -> Words:
    """All words of the texts, A-Z lower-cased first."""
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    inside = ~separators[data]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[first] = inside[first]
    ends[last] = inside[last]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    values = (sums[stop] - sums[start]) * down[start]
    return Words(data, offsets, np.searchsorted(offsets, start, "right") - 1, start, stop,
                 mixed(values + (stop - start).astype(np.uint64)))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of every run of ``n`` words, by row.  A text with fewer words
    gives one run, the whole text; a text without words gives none."""
    rows = len(words.offsets) - 1
    count = np.bincount(words.row, minlength=rows)
    begin = np.cumsum(count) - count
    runs = max(0, len(words.hash) - n + 1)
    whole = np.zeros(runs, np.uint64)
    for k in range(n):
        whole += words.hash[k:k + runs] * _PLACES[k]
    together = words.row[:runs] == words.row[n - 1:n - 1 + runs]
    row, value = words.row[:runs][together], whole[together]
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        sums = np.array([np.sum(words.hash[b:b + c] * _PLACES[:c], dtype=np.uint64)
                         for b, c in zip(begin[short], count[short])], np.uint64)
        row, value = np.concatenate([row, short]), np.concatenate([value, sums + _PLACES[-count[short]]])
        order = np.argsort(row, kind="stable")
        row, value = row[order], value[order]
    return row, mixed(value)


def lists(values: list[np.ndarray] | np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from concatenated values and each row's length."""
    flat = np.concatenate(values) if isinstance(values, list) and values else np.asarray(values)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))
