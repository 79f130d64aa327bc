"""Vectorised word hashes of Arrow text columns.

The functions read the UTF-8 bytes of a text column in place, so a task never
builds a Python string per word. Words are runs of bytes other than ASCII white
space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_PRIME = np.uint64(0x100000001B3)
_BASIS = np.uint64(0xCBF29CE484222325)


class Texts(NamedTuple):
    """Consecutive rows of a column: their first row, joined bytes and row offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, target_bytes: int = 1 << 20) -> Iterator[Texts]:
    """Cut a text column into runs of whole rows of about ``target_bytes``; null is empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + target_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_spans(texts: Texts, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each row.

    ``space`` tells for every byte whether it separates words.
    """
    inside = np.concatenate([~space[texts.data], [False]])
    edge = np.zeros(len(inside), bool)
    edge[texts.offsets] = True
    edge[1:] |= inside[1:] != inside[:-1]
    edge[0] = True
    at = np.flatnonzero(edge)
    starts = at[:-1][inside[at[:-1]]]
    ends = at[1:][inside[at[:-1]]]
    return starts, ends, np.searchsorted(starts, texts.offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit FNV-1a hash of each byte span."""
    out = np.full(len(starts), _BASIS)
    left, step = np.arange(len(starts)), 0
    lengths = ends - starts
    while len(left := left[lengths[left] > step]):
        out[left] = (out[left] ^ data[starts[left] + step].astype(np.uint64)) * _PRIME
        step += 1
    return mix(out)


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words of a row, and the number of runs before each row.

    A row with fewer words has one run, its whole sequence; a row without words has none.
    """
    n = len(words)
    counts = np.diff(bounds)
    row_end = np.repeat(bounds[1:], counts)
    at = np.arange(n)
    out = words.copy()
    for step in range(1, size):
        more = np.flatnonzero(at + step < row_end)
        out[more] = mix(out[more] + np.uint64(step)) ^ words[more + step]
    whole = at + size <= row_end
    short = (counts > 0) & (counts < size)
    whole[bounds[:-1][short]] = True
    return mix(out[whole]), np.concatenate([[0], np.cumsum(whole)])[bounds]


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every row of a text column."""
    for texts in text_slices(column):
        texts = texts._replace(data=LOWER[texts.data])
        starts, ends, bounds = word_spans(texts)
        windows, cuts = window_hashes(hash_spans(texts.data, starts, ends), bounds, size)
        for k in range(len(cuts) - 1):
            yield texts.first + k, np.unique(windows[cuts[k] : cuts[k + 1]])
