"""Stretches of text that also stand elsewhere, found through anchors.

Every window of a fixed length picks one short run inside it, the one with the
smallest hash, as its anchor. Equal windows pick equal anchors, so only windows
that share an anchor can be equal. The windows with one anchor form a segment.
Equal segments are settled by counting; what differs around a shared anchor is
read and compared by the caller's method.

The same code serves texts taken as bytes and as words; both are called units.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import BROADCAST_IDS, rows_with_ids, stored, whole_groups
from orderlake.llm.text import mix, range_hashes, running_sums, slices

#: Segments around one anchor that are compared together; beyond, their windows are counted one by one.
CROWD = 2_000
#: Units in the short run that anchors a window, for texts taken as bytes and as words.
BYTE_RUN, WORD_RUN = 32, 8
#: Low bits that hold a position while the smallest hash is sought.
_PLACE = np.uint64((1 << 20) - 1)

#: Turns texts into units: their values, where each text begins (and the end), and the bytes of a value.
Reader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class Segments(NamedTuple):
    """Per anchor of a sequence: the first of its windows, their number, and the anchor's own place."""

    first: np.ndarray
    windows: np.ndarray
    place: np.ndarray


def segments(hashes: np.ndarray, window: int, run: int) -> Segments:
    """Anchors of a sequence, given the hash of each run of ``run`` units in it."""
    width = window - run + 1
    if len(hashes) < width:
        return Segments(*np.zeros((3, 0), np.int64))
    low, span = (hashes & ~_PLACE) | (np.arange(len(hashes), dtype=np.uint64) & _PLACE), 1
    while span * 2 <= width:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    low = np.minimum(low[: len(hashes) - width + 1], low[width - span :])
    at = np.arange(len(low))
    place = at + ((low & _PLACE).astype(np.int64) - at) % (1 << 20)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return Segments(first, np.diff(np.append(first, len(place))), place[first])


def _profile(read: Reader, window: int, run: int) -> Callable:
    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                units, bounds = read(batch.column(1)[part])
                sums, rows = running_sums(units.astype(np.uint64) + np.uint64(1)), []
                at = np.arange(max(len(units) - run + 1, 0))
                runs = range_hashes(sums, at, at + run)
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    found = segments(runs[a : max(b - run + 1, a)], window, run)
                    start = found.first + a
                    whole = range_hashes(sums, start, start + found.windows + window - 1)
                    rows.append((hashlib.blake2b(units[a:b].tobytes(), digest_size=16).digest(), b - a, runs[found.place + a].view(np.int64), whole.view(np.int64), found.first, found.windows))
                kinds = (pa.binary(), pa.int64(), *[pa.list_(pa.int64())] * 4)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], *columns], ["id", "digest", "n", "anchor", "segment", "start", "windows"])

    return of_texts


def _contents(read: Reader, window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "id", "start", "n", "crowded", "units"]
        for batch in batches:
            for part in slices(batch.column(1)):
                units, bounds = read(batch.column(1)[part])
                rows = []
                for doc, begin, wanted in zip(batch.column(0)[part].to_pylist(), bounds, batch.column(2)[part].to_pylist(), strict=False):
                    for w in wanted:
                        a = begin + w["start"]
                        rows.append({"anchor": w["anchor"], "id": doc, "start": w["start"], "n": w["n"], "crowded": w["crowded"], "units": units[a : a + w["windows"] + window - 1].tobytes()})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()), strict=True))))

    return run


def _windows(kind: np.dtype, window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                units = np.frombuffer(row["units"], kind).astype(np.uint64)
                at = np.arange(len(units) - window + 1)
                found = range_hashes(running_sums(units + np.uint64(1)), at, at + window).view(np.int64)
                same = [pa.array(np.full(len(at), row[c])) for c in ("id", "n")]
                yield pa.RecordBatch.from_arrays([pa.array(found), same[0], pa.array(at + row["start"]), same[1]], ["window", "id", "start", "n"])

    return run


def blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[dict]]:
    """Rows sorted by anchor, in lists that keep the rows of an anchor together and hold about ``most`` bytes of units."""
    rows, size = [], 0
    for group in whole_groups(batches):
        rows += group.to_pylist()
        size += group.column("units").nbytes
        if size >= most:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def repeated_spans(texts: DataFrame, read: Reader, kind: np.dtype, window: int, run: int, compare: Callable, keep_first: bool) -> DataFrame:
    """Spans (id, start, end) of units covered by windows that also stand elsewhere in ``texts`` (id, text).

    With ``keep_first`` only windows that also stand in a text with a smaller
    id count; otherwise any second place does. ``compare`` gets rows (anchor,
    id, start, n, units) sorted by anchor and yields such spans among them;
    ``n`` is in how many places a segment stands.
    """
    profiles = stored(texts.where("id is not null").mapInArrow(_profile(read, window, run), "id long, digest binary, n long, anchor array<long>, segment array<long>, start array<long>, windows array<long>"), "anchors")
    long = profiles.where(F.col("n") >= window)
    copies = long.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copied = stored(long.select("id", "n", "digest").join(copies, "digest").select("id", "first", "n"), "copies")
    whole = copied.where("id > first" if keep_first else "true").select("id", F.lit(0).cast("long").alias("start"), F.col("n").alias("end"))
    later = stored(copied.where("id > first").select("id").distinct(), "later-copies")
    later = F.broadcast(later) if later.count() <= BROADCAST_IDS else later
    twice = stored(copied.where("id = first").select("id").distinct().withColumn("more", F.lit(1)), "first-copies")
    twice = F.broadcast(twice) if twice.count() <= BROADCAST_IDS else twice
    places = long.join(later, "id", "left_anti").join(twice, "id", "left").select("id", F.coalesce("more", F.lit(0)).alias("more"), F.explode(F.arrays_zip("anchor", "segment", "start", "windows")).alias("s")).select("id", "more", "s.*")
    kinds = places.groupBy("anchor", "segment").agg(
        F.min(F.struct("id", "start")).alias("first"), (F.count("*") + F.sum("more")).alias("n"), F.min("windows").alias("windows")
    )
    again = kinds.where("n > 1").select("anchor", "segment", "first", "n")
    same = places.join(again, ["anchor", "segment"])
    crowds = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    places_to_read = kinds.select(F.col("first.id").alias("id"), "anchor", F.col("first.start").alias("start"), "windows", "n")
    if keep_first:  # a segment may stand several times in the first text that has it
        places_to_read = places_to_read.unionByName(same.where("id = first.id and start > first.start").select("id", "anchor", "start", "windows", "n"))
        same = same.where("id > first.id")
    same = same.select("id", "start", (F.col("start") + F.col("windows") + window - 1).alias("end"))
    wanted = places_to_read.join(crowds, "anchor").select("id", F.struct("anchor", "start", "windows", "n", (F.col("kinds") > CROWD).alias("crowded")).alias("s"))
    wanted = stored(wanted.groupBy("id").agg(F.collect_list("s").alias("wanted")), "segments")  # as many as a text has
    found = rows_with_ids(texts, "id", wanted.select("id")).join(wanted, "id").select("id", "text", "wanted")
    found = stored(found.mapInArrow(_contents(read, window), "anchor long, id long, start long, n long, crowded boolean, units binary"), "segment-units")
    near = found.where("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "id long, start long, end long")
    single = found.where("crowded").mapInArrow(_windows(kind, window), "window long, id long, start long, n long")
    counted = single.groupBy("window").agg(F.min("id").alias("lowest"), F.max("id").alias("last"), F.sum("n").alias("total"))
    counted = counted.where("last > lowest" if keep_first else "total > 1").select("window", "lowest")
    crowded = single.join(counted, "window").where("id > lowest" if keep_first else "true").select("id", "start", (F.col("start") + window).alias("end"))
    return whole.unionByName(same).unionByName(near).unionByName(crowded)


def with_company(rows: list[dict], kind: np.dtype, window: int, run: int) -> tuple[list[dict], list[np.ndarray]]:
    """The rows, and their units, that may hold a window which another row of their anchor has too.

    On one side of the anchor such a window has at least half of its other
    units, and both rows have the same there.
    """
    texts = [np.frombuffer(r["units"], kind) for r in rows]
    starts = np.cumsum([0, *map(len, texts)])
    sums = running_sums(np.concatenate(texts).astype(np.uint64) + np.uint64(1))
    at = np.arange(starts[-1] - run + 1)
    runs = range_hashes(sums, at, at + run) & ~_PLACE
    place = np.array([a + np.argmin(runs[a : b - run + 1]) for a, b in zip(starts[:-1], starts[1:], strict=True)])
    anchors, half = mix(np.array([r["anchor"] for r in rows]).view(np.uint64)), -(-(window - run) // 2)
    keep = np.zeros(len(rows), bool)
    for low, high in ((place - half, place), (place + run, place + run + half)):
        fits = np.flatnonzero((low >= starts[:-1]) & (high <= starts[1:]))
        _, which, times = np.unique(range_hashes(sums, low[fits], high[fits]) ^ anchors[fits], return_inverse=True, return_counts=True)
        keep[fits[times[which] > 1]] = True
    return [r for r, k in zip(rows, keep, strict=True) if k], [t for t, k in zip(texts, keep, strict=True) if k]


def covered(n: int, starts: list[int] | None, ends: list[int] | None) -> np.ndarray:
    """Which of ``n`` units lie in a span."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.array(starts or [], np.int64), 1)
    np.add.at(change, np.array(ends or [], np.int64), -1)
    return np.cumsum(change[:-1]) > 0


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add to each text (id, text) the arrays ``starts`` and ``ends`` of its spans; null where it has none."""
    both = F.collect_set(F.struct("start", "end")).alias("spans")
    spans = stored(spans.groupBy("id").agg(both).select("id", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")), "spans")
    ids = spans.select("id")
    hit = rows_with_ids(texts, "id", ids).join(spans, "id").select("id", "text", "starts", "ends")
    clean = texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_anti")
    none = F.lit(None).cast("array<long>")
    return hit.unionByName(clean.select("id", "text", none.alias("starts"), none.alias("ends")))
