"""Words, shingles and windows of many texts at once, as NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts are taken as UTF-8 bytes straight from
the Arrow buffers that Spark hands to a Python task, so no string is made for
a word. Sequences are compared through 64-bit polynomial hashes, which cost
the same for any window length because they come from running sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a single longer text is still taken whole.
SLICE_BYTES = 500_000

#: Longer words are hashed one by one: the running sums can be led to give two long sequences one hash.
LONG_WORD = 64

_BASE = 0x9E3779B97F4A7C13  # odd, and one below a multiple of 4
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """The words of several texts: where each begins and ends in ``data``, and its hash.

    Text ``i`` has the words ``first[i]`` to ``first[i + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@cache
def _powers(exponent_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**exponent_bits powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        powers = np.ones(1, np.uint64)
        for _ in range(exponent_bits):
            powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), 2**64))])
        out.append(powers)
    return out[0], out[1]


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums of ``values[i] * base**i`` before each position, for ``range_hashes``."""
    powers, _ = _powers(max(len(values), 2).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the values from ``start`` to ``end``; equal sequences get equal hashes."""
    _, inverse = _powers(max(len(sums) - 1, 2).bit_length())
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[slice]:
    """Row ranges of about ``most`` bytes of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield slice(at, to)
        at = to
    pa.default_memory_pool().release_unused()  # Python workers live on after a task


def sliced(batches: Iterator[pa.RecordBatch], column: int = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of the text in ``column``."""
    for batch in batches:
        for part in slices(batch.column(column)):
            yield batch.slice(part.start, part.stop - part.start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins; null is empty."""
    texts = pc.fill_null(texts, "")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset :]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    begin = int(offsets[0]) if len(texts) else 0
    return data[begin : begin + bounds[-1]], bounds


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of every text; ``lower`` turns A-Z into a-z first."""
    data, bounds = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.concatenate([~_SEPARATOR[data], [False]])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    breaks = bounds[:-1][bounds[:-1] < bounds[-1]]
    begins[breaks] = inside[breaks]
    ends = np.zeros(len(inside), bool)
    ends[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    hashes = range_hashes(running_sums(data.astype(np.uint64) + np.uint64(1)), start, end)
    for i in np.flatnonzero(end - start > LONG_WORD):
        hashes[i] = int.from_bytes(hashlib.blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest())
    return Words(data, start, end, np.searchsorted(start, bounds), hashes)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, all its words; without words it has none.
    """
    sums = running_sums(words.hashes)
    at = np.arange(max(len(words.hashes) - size + 1, 0))
    runs = range_hashes(sums, at, at + size)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            out.append(range_hashes(sums, np.array([a]), np.array([b])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
