"""Near-duplicate vectors by hashing for Euclidean distance, with every link checked by its cosine.

Vectors are scaled to length one, where a cosine is a distance. Several tables
each hash a vector by random projections rounded to a grid, so that near
vectors often share a cell. Pairs are compared inside cells, in blocks, and
only counts and joined groups leave a task. A pair that shares cells in
several tables counts in the first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import components
from orderlake.llm.tables import stored, whole_groups
from orderlake.llm.text import mix

#: At a cosine of 0.93 a pair shares a projection's interval 4 times in 5, and no cell once in 100,000 pairs.
TABLES, PROJECTIONS, WIDTH = 22, 4, 1.5
#: Vectors in a block of a crowded cell.
BLOCK = 1_000


@cache
def _projections(size: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(size)
    n = TABLES * PROJECTIONS
    return rng.standard_normal((size, n)), rng.random(n)


def cells(vectors: np.ndarray) -> np.ndarray:
    """The cell of every vector (rows) in every table (columns)."""
    directions, shifts = _projections(vectors.shape[1])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    steps = np.floor(unit @ directions / WIDTH + shifts).astype(np.int64).view(np.uint64).reshape(-1, TABLES, PROJECTIONS)
    found = np.tile(mix(np.arange(TABLES, dtype=np.uint64) + np.uint64(TABLES * vectors.shape[1])), (len(vectors), 1))
    for i in range(PROJECTIONS):
        found = mix(found ^ steps[:, :, i]) + np.uint64(i)
    return found.view(np.int64)


def _usable(vector: list | None) -> bytes | None:
    """The vector as bytes, or None if it has no direction.

    It is scaled by a power of two, which changes no cosine, so that lengths neither overflow nor vanish.
    """
    if not vector or None in vector:
        return None
    values = np.array(vector, np.float64)
    if not np.isfinite(values).all() or not values.any():
        return None
    return np.ldexp(values, -np.frexp(np.abs(values).max())[1]).tobytes()


def _prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(map(_usable, batch.column(2).to_pylist()), pa.binary())], ["id", "label", "vector"])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [cells(np.frombuffer(v, np.float64)[None])[0] for v in batch.column(3).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], ["id", "label", "n", "vector", "cells"])


def joined(links: np.ndarray) -> np.ndarray:
    """For a symmetric table of links, the first member of each row's group."""
    first = np.arange(len(links))
    while True:
        low = np.minimum(first, np.where(links, first[None], len(links)).min(axis=1, initial=len(links)))
        low = np.minimum(low, low[low])
        if (low == first).all():
            return first
        first = low


def _compare(least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            if len(group) < 2:
                continue
            table = group.column("table")[0].as_py()
            ids, n = group.column("id").to_numpy(), group.column("n").to_numpy()
            codes = np.array(group.column("cells").to_pylist())
            side = group.column("side").to_numpy()
            new = side[:, None] != side[None] if side.any() else ~np.eye(len(ids), dtype=bool)
            for earlier in range(table):
                new &= codes[:, None, earlier] != codes[None, :, earlier]
            if not new.any():
                continue
            x = np.frombuffer(b"".join(group.column("vector").to_pylist()), np.float64).reshape(len(ids), -1)
            length = np.linalg.norm(x, axis=1)
            links = new & (x @ x.T / (length[:, None] * length[None]) >= least)
            some = links.any(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[joined(links)][some]), pa.array((links @ n)[some])], ["id", "first", "links"])

    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is at least ``least``.

    Returns a row for each input row: ``id_col``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable, itself
    included) and ``kept`` (whether that is its own). Rows without a label and
    vectors that are null, empty or zero, or hold nulls or values that are not
    finite, link with nothing, nor do vectors of different sizes. Equal
    vectors are compared once and counted as often as they occur. Rows that
    repeat an id are vectors of their own with one component.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"))
    rows = stored(rows.mapInArrow(_prepare, "id long, label string, vector binary"), "vectors")
    linkable = F.col("label").isNotNull() & F.col("vector").isNotNull() & F.col("id").isNotNull()
    distinct = rows.where(linkable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    distinct = distinct.select("id", "label", "n", "vector")
    placed = stored(distinct.mapInArrow(_cells, "id long, label string, n long, vector binary, cells array<long>"), "vector-cells")
    spots = placed.select("id", "label", F.posexplode("cells").alias("table", "cell")).select("id", "table", F.xxhash64("label", "cell").alias("cell"))
    crowds = spots.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    spots = spots.join(crowds, "cell").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")
    spots = spots.select("id", "table", "cell", "own", other).select(
        "id", "table", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side")
    )
    meetings = spots.join(placed.drop("label"), "id").select("meeting", "table", "side", "id", "n", "vector", "cells")
    links = stored(meetings.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(_compare(least), "id long, first long, links long"), "vector-links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = placed.select("id", "label", "vector", "n").join(counts, "id", "left").join(components(links.select("id", "first")).toDF("id", "component"), "id", "left")
    found = found.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    own = F.when(linkable, F.col("component")).otherwise(F.col("id"))
    return rows.join(found, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), F.coalesce(F.col("id") == own, F.lit(True)).alias("kept")
    )
