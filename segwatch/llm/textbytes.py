"""Whole batches of texts as one byte array, so that words are found and hashed without a Python object for each.

Hashes have 64 bits and depend on the bytes alone, so all tasks agree on them.
Among a billion different words, two share a hash with a chance of about 3 %;
among the few million of one batch, with one of about 10^-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; arrays with eight bytes for each of them stay small. A longer text is handled by itself.
BATCH_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

STEP = np.uint64(0x9E3779B97F4A7C15)
STEP_INVERSE = np.uint64(pow(int(STEP), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * STEP)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """STEP and its inverse, to the powers 0 to n - 1."""
    if len(_powers[0]) < n:
        for k, base in enumerate((STEP, STEP_INVERSE)):
            values = np.full(n, base, np.uint64)
            values[0] = 1
            _powers[k] = np.cumprod(values, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def batches_of(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BATCH_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches to about ``size`` bytes of text; give each with its text
    bytes and the n + 1 bounds of its n texts. A null text has no bytes."""
    for batch in batches:
        column = pc.fill_null(batch.column(batch.schema.get_field_index(text)), "").cast(pa.large_string())
        if not len(column):
            continue
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield batch.slice(at, to - at), data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
            at = to


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of marked bytes; no run crosses the bounds of a text."""
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = bounds[1:-1]
    edges = edges[edges < len(inside)]
    starts[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = edges[edges > 0] - 1
    ends[edges] = inside[edges]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of all words: the longest runs without blanks."""
    blank = np.zeros(256, bool)
    blank[list(BLANKS)] = True
    starts, ends = spans(~blank[data], bounds)
    return starts, ends, hashes(data, starts, ends)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
