"""Near-duplicate documents by one-permutation MinHash, with every link confirmed on whole shingle sets.

Each document's set of word shingles is hashed once; the hash range is cut
into equal bins and the smallest hash of every bin is the signature. An empty
bin takes the value of the first full bin in an order drawn for that bin.
Runs of bins form bands, and documents with an equal band share a bucket.

Documents with equal sets are one entry from the start. In a bucket each
entry is compared with the smallest id only, so candidates grow with the
number of entries, not of pairs. Buckets whose entries still belong to
different groups afterwards are compared in full inside bounded tasks, which
return links but no pairs that fail.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import components
from orderlake.llm.tables import rows_with_ids, stored
from orderlake.llm.text import mix, shingle_sets, slices, split_words

#: Bands and bins in a band. At a similarity of 0.8 a pair shares no band once in 200,000 times.
BANDS, BAND_BINS = 40, 6
#: Entries of one block when a group of candidates is compared in full.
BLOCK = 1_000


@cache
def _bins() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower bounds of the bins, the order in which an empty bin asks the others, and factors for bands."""
    n, rng = BANDS * BAND_BINS, np.random.default_rng(7)
    bounds = np.array([min(i * 2**64 // n, 2**64 - 1) for i in range(n + 1)], np.uint64)
    factors = rng.integers(0, 2**63, BAND_BINS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return bounds, np.argsort(rng.random((n, n)), axis=1), factors


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The bucket of each band for a sorted, non-empty set of shingle hashes."""
    bounds, order, factors = _bins()
    at = np.searchsorted(shingles, bounds)
    full = at[1:] > at[:-1]
    low = shingles[np.minimum(at[:-1], len(shingles) - 1)]
    empty = np.flatnonzero(~full)
    if len(empty):
        low[empty] = low[order[empty, np.argmax(full[order[empty]], axis=1)]]
    keys = (low.reshape(BANDS, BAND_BINS) * factors).sum(axis=1, dtype=np.uint64)
    return mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _profiles(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = shingle_sets(split_words(batch.column(1)[part], lower=True), size)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[part],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "set_id", "bands"],
                )

    return run


def _sets(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = shingle_sets(split_words(batch.column(1)[part], lower=True), size)
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "shingles"])

    return run


def _similar(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["id", "center"]).filter(pa.array(keep, pa.bool_()))

    return run


def linked_within(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join what ``groups`` holds apart: every pair of different groups is compared, or joined by others."""
    sizes = np.array([len(s) for s in sets])
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    groups, links = groups.copy(), []
    held = np.zeros(len(places), bool)
    values, counts = np.unique(groups, return_counts=True)
    largest = values[np.argmax(counts)]
    for i in np.flatnonzero(groups != largest):  # a pair of different groups has one outside the largest
        own = places[starts[i] : starts[i] + sizes[i]]
        held[own] = True
        both = np.add.reduceat(held[places], starts, dtype=np.int64)
        held[own] = False
        near = (100 * both >= percent * (sizes + sizes[i] - both)) & (groups != groups[i])
        for j in np.flatnonzero(near):
            if groups[j] != groups[i]:
                links.append((int(ids[i]), int(ids[j])))
                groups[groups == groups[j]] = groups[i]
    return links


def _compare_block(percent: int) -> Callable:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id")
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        return pd.DataFrame(linked_within(rows["id"].to_numpy(), rows["component"].to_numpy(), sets, percent), columns=["id", "center"], dtype="int64")

    return run


def _remaining_links(members: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between entries that share a bucket but not yet a component.

    Buckets are gathered into clusters that share no bucket with each other.
    A cluster is cut into blocks, and each block outside the cluster's largest
    component meets every other block once.
    """
    own = F.coalesce("component", "id").alias("component")
    placed = members.join(found.withColumnRenamed("node", "id"), "id", "left").select("bucket", "id", own)
    open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("id").alias("first")).where("low < high")
    rest = stored(placed.join(open_buckets.select("bucket", "first"), "bucket").select("id", "component", "first").distinct(), "open-buckets")
    clusters = components(rest.select("id", "first")).toDF("id", "cluster")
    entries = rest.select("id", "component").distinct().join(clusters, "id")
    parts = entries.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("total"), F.max(F.struct("n", "component"))["component"].alias("main"))
    small = F.col("total") <= BLOCK
    blocks = F.ceil(F.col("total") / BLOCK)
    entries = stored(
        entries.join(totals, "cluster").select(
            "id", "component", "cluster", F.when(small, 0).otherwise(F.pmod(F.xxhash64("id"), blocks)).alias("block"), (small | (F.col("component") != F.col("main"))).alias("apart")
        ),
        "clusters",
    )
    kinds = entries.select("cluster", "block", "apart").distinct()
    left = kinds.where("apart").select("cluster", F.col("block").alias("a"))
    right = kinds.select("cluster", F.col("block").alias("b"), F.col("apart").alias("b_apart"))
    meetings = left.join(right, "cluster").where("a <= b or not b_apart")
    here = meetings.select("cluster", "a", "b", "b_apart", F.explode(F.array(F.struct(F.col("a").alias("block"), F.lit(True).alias("apart")), F.struct(F.col("b").alias("block"), F.col("b_apart").alias("apart")))).alias("side"))
    here = here.select("cluster", "a", "b", "b_apart", "side.*").distinct()
    rows = entries.join(here, ["cluster", "block", "apart"]).join(sets, "id").select("cluster", "a", "b", "b_apart", "id", "component", "shingles")
    return rows.groupBy("cluster", "a", "b", "b_apart").applyInPandas(_compare_block(percent), "id long, center long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are alike.

    Words are compared with A-Z in lower case. Two documents are linked when
    the shared shingles are at least ``percent`` in 100 of all their distinct
    shingles. A text with fewer words than a shingle counts as one shingle.

    Returns a row for each input row: ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest id reachable by links, or its own) and
    ``kept`` (whether that is its own). Null, empty and blank texts have no
    shingles and link with nothing. A row given twice comes back twice. A row
    without an id is never linked; its component is null and it is kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = stored(texts.mapInArrow(_profiles(shingle_words), "id long, n_shingles long, set_id binary, bands array<long>"), "shingle-profiles")
    entries = stored(
        profiles.where("n_shingles > 0 and id is not null").groupBy("set_id").agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "shingle-sets"
    )
    buckets = entries.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("center"), F.max("id").alias("last")).where("center < last")
    members = stored(buckets.join(shared.select("bucket", "center"), "bucket"), "buckets")
    ids = stored(members.select("id").distinct(), "candidates")
    sets = stored(rows_with_ids(texts, "id", ids).dropDuplicates(["id"]).mapInArrow(_sets(shingle_words), "id long, shingles binary"), "candidate-sets")
    pairs = members.where("id > center").select("id", "center").distinct()
    pairs = pairs.join(sets, "id").join(sets.toDF("center", "center_shingles"), "center").select("id", "center", "shingles", "center_shingles")
    links = stored(pairs.mapInArrow(_similar(percent), "id long, center long"), "links")
    more = _remaining_links(members, components(links), sets, percent)
    found = components(links.unionByName(more))
    groups = entries.select("set_id", "id").join(found.toDF("id", "component"), "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    own = F.coalesce("component", "id")
    return profiles.join(groups, "set_id", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), own).alias("component_id"),
        F.coalesce(F.col("id") == own, F.lit(True)).alias("kept"),
    )
