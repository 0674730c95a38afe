"""Remove long byte strings that stand more than once in a corpus.

Text around shared anchors is joined and sorted by suffix. On its
Burrows-Wheeler transform, intervals of suffixes that begin alike are extended
backwards, one byte a round. A round finds every place between neighbouring
suffixes whose common prefix has just its length, so after as many rounds as
the minimum length, the places not yet found are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.repeats import BYTE_RUN, blocks, covered, repeated_spans, with_company, with_spans
from orderlake.llm.text import sliced, text_bytes

#: Bytes looked at together.
BLOCK_BYTES = 2_000_000
#: A byte that UTF-8 never uses, between joined texts.
_BETWEEN = 0xFF


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` bytes at least."""
    padded = np.concatenate([text, np.zeros(7, np.uint8)]).astype(np.uint64)
    keys = np.zeros(len(text), np.uint64)
    for i in range(7):
        keys = (keys << np.uint64(8)) | padded[i : i + len(text)]
    known, rank = 7, None
    while True:
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[0], keys[order][1:] != keys[order][:-1]])
        if known >= depth or new.sum() == len(text) - 1:
            return order
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(new) + 1
        keys = (rank << 32) | np.concatenate([rank[known:], np.zeros(min(known, len(text)), np.int64)])
        known *= 2


def long_prefixes(text: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """For each place in ``order``, whether that suffix shares ``least`` bytes with the one before."""
    n = len(text)
    column, zeros, split = text[order - 1], [], []
    for bit in range(7, -1, -1):  # ranks of each bit, the bytes being dealt by the bits above it
        ones = (column >> bit) & 1 == 1
        zeros.append(np.concatenate([[0], np.cumsum(~ones)]))
        split.append(zeros[-1][-1])
        column = np.concatenate([column[~ones], column[ones]])
    dealt = np.zeros(256, np.int64)
    runs = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
    dealt[column[runs]] = runs
    before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=256))])[:256]
    shares = np.ones(n + 1, bool)
    shares[[0, n]] = False
    low, high = np.array([0]), np.array([n])
    for _ in range(least):
        byte = np.zeros(len(low), np.int64)
        for zero, half in zip(zeros, split, strict=True):
            a, b = zero[low], zero[high]
            left, right = b > a, high - low > b - a
            low, high = np.concatenate([a[left], (low - a + half)[right]]), np.concatenate([b[left], (high - b + half)[right]])
            byte = np.concatenate([byte[left] * 2, byte[right] * 2 + 1])
        shift = before[byte] - dealt[byte]
        low, high = low + shift, high + shift
        new = shares[high]
        low, high = low[new], high[new]
        if not len(low):
            break
        shares[high] = False
    return shares[:n]


def _compare(least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in blocks(batches, BLOCK_BYTES):
        rows, texts = with_company(rows, np.uint8, least, min(BYTE_RUN, least))
        if not rows:
            continue
        text = np.concatenate([x for t in texts for x in (t, np.array([_BETWEEN], np.uint8))])
        order = suffix_order(text, least)
        shares = long_prefixes(text, order, least)
        repeated = np.zeros(len(text), bool)
        repeated[order] = shares | np.append(shares[1:], False)
        at, out = 0, []
        for row, own in zip(rows, texts, strict=True):
            some = np.flatnonzero(repeated[at : at + len(own) - least + 1])
            at += len(own) + 1
            if len(some) and row["n"] == 1:
                cuts = np.flatnonzero(np.diff(some) > 1)
                begins, ends = some[np.append(0, cuts + 1)], some[np.append(cuts, len(some) - 1)] + least
                out += [(row["id"], row["start"] + a, row["start"] + b) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["id", "start", "end"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        rows = []
        for doc, text, starts, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = np.frombuffer((text or "").encode(), np.uint8)
            gone = covered(len(data), starts, ends)
            runs = int((gone & ~np.append(False, gone[:-1])).sum())
            rows.append((doc, len(data), int(gone.sum()), runs, data[~gone].tobytes()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 400) -> DataFrame:
    """Cut every byte covered by a string of ``least`` bytes that also starts anywhere else in the corpus.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept``, the remaining bytes, which may begin or end inside a
    character. A null text is empty. Strings never span two documents. Rows
    without an id are returned whole, and rows that share one count as copies.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = repeated_spans(texts, text_bytes, np.dtype(np.uint8), least, min(BYTE_RUN, least), partial(_compare, least), keep_first=False)
    return with_spans(texts, spans).mapInArrow(_cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
