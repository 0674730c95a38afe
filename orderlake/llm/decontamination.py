"""Find benchmark items inside training documents.

Windows as long as an item slide over every document. Only windows that share
enough word shingles with the benchmark to reach the similarity are
fingerprinted with SimHash. Fingerprints are cut into one more block than bits
may differ, so one within the radius of an item's equals it in some block and
is found there. Each find is then measured on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored
from orderlake.llm.text import Words, mix, range_hashes, running_sums, slices, split_words
from orderlake.operators.loads import with_surrogate_ids

SHINGLE_WORDS = 5
#: Bits in which fingerprints may differ. Windows at a similarity of 0.8 differ in 10 of 64 bits, give or take 3.
RADIUS = 21
#: Items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000

_BLOCKS = np.array_split(np.arange(64, dtype=np.uint64), RADIUS + 1)


class Items(NamedTuple):
    """Benchmark items of one length in words, ready to be searched for."""

    words: int
    ids: np.ndarray
    shingles: list[np.ndarray]  # sorted, repeated ones included
    known: np.ndarray  # all their distinct shingles
    prints: np.ndarray
    index: list[tuple[np.ndarray, np.ndarray]]  # per block the sorted values and whose they are


def _runs(words: Words, size: int) -> np.ndarray:
    at = np.arange(max(len(words.hashes) - size + 1, 0))
    return range_hashes(running_sums(words.hashes), at, at + size)


def _signs(shingles: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def _prints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


def _block(prints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (prints >> bits[0]) & np.uint64((1 << len(bits)) - 1)


def prepare_items(ids: list[int], texts: list[str | None]) -> list[Items]:
    """Group items by length. Items without words are left out; short ones are a single shingle."""
    words = split_words(pa.array(texts, pa.string()), lower=True)
    lengths, out = np.diff(words.first), []
    for n in sorted(set(lengths[lengths > 0].tolist())):
        size = min(SHINGLE_WORDS, n)
        runs, own = _runs(words, size), np.flatnonzero(lengths == n)
        shingles = [np.sort(runs[a : a + n - size + 1]) for a in words.first[own]]
        prints = np.concatenate([_prints(_signs(s).sum(axis=0, keepdims=True)) for s in shingles])
        index = []
        for bits in _BLOCKS:
            values = _block(prints, bits)
            index.append((np.sort(values), np.argsort(values, kind="stable")))
        out.append(Items(n, np.array(ids)[own], shingles, np.unique(np.concatenate(shingles)), prints, index))
    return out


def within_radius(prints: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (position in ``prints``, position in ``items``) that differ in at most ``RADIUS`` bits."""
    found = []
    for bits, (values, whose) in zip(_BLOCKS, items.index, strict=True):
        own = _block(prints, bits)
        a, b = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
        window = np.repeat(np.arange(len(prints)), b - a)
        place = np.arange(len(window)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + np.repeat(a, b - a)
        item = whose[place]
        near = np.bitwise_count(prints[window] ^ items.prints[item]) <= RADIUS
        found.append(window[near] * len(items.ids) + item[near])
    pairs = np.unique(np.concatenate(found))
    return pairs // len(items.ids), pairs % len(items.ids)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles over all shingles of two sorted arrays, each counted as often as it occurs."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = int(np.minimum(n[i], m[j]).sum())
    return both / (len(a) + len(b) - both)


def find_items(words: Words, groups: list[Items], least: float) -> Iterator[tuple[int, int, int, int, float]]:
    """Finds as (text, item id, first word, number of words, similarity), the best place of each item in a text."""
    runs: dict[int, np.ndarray] = {}
    hits: dict[int, np.ndarray] = {}
    every = {size: np.unique(np.concatenate([g.known for g in groups if min(SHINGLE_WORDS, g.words) == size])) for size in {min(SHINGLE_WORDS, g.words) for g in groups}}
    for size, known in every.items():
        runs[size] = _runs(words, size)
        maybe = np.zeros(1 << 20, bool)
        maybe[known >> np.uint64(44)] = True
        hits[size] = np.flatnonzero(maybe[runs[size] >> np.uint64(44)])
        hits[size] = hits[size][np.isin(runs[size][hits[size]], known)]
    best: dict[tuple[int, int], tuple[int, int, float]] = {}
    for items in groups:
        size = min(SHINGLE_WORDS, items.words)
        n = items.words - size + 1
        at = hits[size]
        if not len(at):
            continue
        needed = int(np.ceil(2 * least / (1 + least) * n - 1e-9))
        # A window that holds enough hits starts at most n - needed before the first of them.
        last = np.searchsorted(at, at + n) - np.arange(len(at))
        dense = at[last >= needed]
        starts = np.unique((dense[:, None] - np.arange(n - needed + 1)).ravel())
        text = np.searchsorted(words.first, starts, side="right") - 1
        starts, text = starts[starts >= 0], text[starts >= 0]
        inside = starts + items.words <= words.first[np.minimum(text + 1, len(words.first) - 1)]
        starts, text = starts[inside], text[inside]
        for some in range(0, len(starts), 10_000):
            begin = starts[some : some + 10_000]
            places, where = np.unique((begin[:, None] + np.arange(n)).ravel(), return_inverse=True)
            sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_signs(runs[size][places]), axis=0, dtype=np.int32)])
            where = where.reshape(len(begin), n)
            for w, i in zip(*within_radius(_prints(sums[where[:, -1] + 1] - sums[where[:, 0]]), items), strict=True):
                alike = similarity(np.sort(runs[size][begin[w] : begin[w] + n]), items.shingles[i])
                key = (int(text[some + w]), int(items.ids[i]))
                if alike >= least and alike > best.get(key, (0, 0, 0.0))[2]:
                    best[key] = (int(begin[w] - words.first[key[0]]), items.words, alike)
    for key, found in best.items():
        yield (*key, *found)


def _search(ids: list[int], texts: list[str | None], least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = prepare_items(ids, texts)
        for batch in batches:
            for part in slices(batch.column(1)):
                found = list(find_items(split_words(batch.column(1)[part], lower=True), groups, least))
                rows = list(zip(*found, strict=True)) or [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
                rest = [pa.array(list(c), t) for c, t in zip(rows, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part].take(rest[0]), *rest[1:]], ["id", "item_id", "start_word", "n_words", "similarity"])

    return run


def contaminations(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", least: float = 0.8) -> DataFrame:
    """Where documents contain benchmark items, wholly or nearly.

    Returns ``id_col``, ``item_id``, ``start_word``, ``n_words`` and
    ``similarity`` for each document and item that a window as long as the
    item matches in at least ``least`` of five-word shingles, A-Z in lower
    case. Clean documents have no row, nor do null or blank texts and items.
    Rows that repeat a document's id are searched each; an item given twice is
    found twice. The items are taken in passes of ``ITEMS_PER_PASS`` against all
    documents.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, item_id long, start_word long, n_words long, similarity double"
    wanted = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).where("item_id is not null and text is not null")
    items = with_surrogate_ids(stored(wanted, "benchmark-items"), "n", -1)
    found, left = docs.sparkSession.createDataFrame([], schema), items.count()
    for first in range(0, left, ITEMS_PER_PASS):
        some = items.where(F.col("n").between(first, first + ITEMS_PER_PASS - 1)).collect()
        finds = texts.mapInArrow(_search([r["item_id"] for r in some], [r["text"] for r in some], least), schema)
        found = found.unionByName(stored(finds, "benchmark-finds") if left > ITEMS_PER_PASS else finds)  # then the driver holds one pass only
    return found.withColumnRenamed("id", id_col)
