"""Interleave sources so that every stretch of the corpus keeps their target weights.

A source's text is cut into blocks of equal size. Time runs in slots of one
block. A source may begin its next block once an even flow by the weights has
passed a small part of it, and must finish it before the flow has passed all
but that part; whoever must finish first gets the slot. No source is then ever
a whole block ahead of or behind its weight, however long the corpus is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, batched
from math import lcm

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import BROADCAST_IDS, stored
from orderlake.sources.workspace import run_folder

#: Characters in a block.
BLOCK_CHARS = 100_000
#: Slots that the driver holds at once.
SLOTS_AT_ONCE = 200_000
#: Documents that are put in order together.
BUCKET_DOCS = 20_000


def slot_order(weights: dict[str | None, float], blocks: dict[str | None, int]) -> Iterator[tuple[str | None, int]]:
    """The source and its block for each slot, the earliest deadline first among released blocks.

    ``blocks`` has the number of blocks of each source. When a source runs
    out, the others go on by their weights among themselves. Moments are
    computed in whole numbers, so that no rounding adds up.
    """
    exact = {s: Fraction(str(w)) for s, w in weights.items() if w > 0 and blocks.get(s)}
    common = lcm(*[w.denominator for w in exact.values()])
    names = sorted(exact, key=lambda s: (blocks[s] / exact[s], str(s)))  # in the order in which they run out
    shares, sizes = [int(exact[s] * common) for s in names], [blocks[s] for s in names]
    gone = list(accumulate(sizes, initial=0))
    left = list(accumulate(reversed(shares), initial=0))[::-1]
    over, done = [0] * len(names), [0] * len(names)  # sources that ran out before a source's next block, and its blocks so far
    parts = max(2 * len(names) - 2, 1)  # of a block; keeping one of them free at either end always leaves an order

    def moment(i: int, n: int) -> tuple[int, int]:
        """When ``n`` parts of source ``i`` have flowed by, in slots, as a numerator and a denominator."""
        while parts * sizes[over[i]] * shares[i] < n * shares[over[i]]:
            over[i] += 1
        return gone[over[i]] * parts * shares[i] + n * left[over[i]], parts * shares[i]

    def release(i: int) -> tuple[int, int]:
        flowed, of = moment(i, parts * done[i] + 1)
        return (flowed - 1) // of, i

    coming, waiting = [release(i) for i in range(len(names))], []
    heapq.heapify(coming)
    for slot in range(sum(sizes)):
        while coming and coming[0][0] <= slot:
            _, i = heapq.heappop(coming)
            flowed, of = moment(i, parts * (done[i] + 1) - 1)
            heapq.heappush(waiting, (flowed // of, i))
        _, i = heapq.heappop(waiting)
        yield names[i], done[i]
        done[i] += 1
        if done[i] < sizes[i]:
            heapq.heappush(coming, release(i))


def tempered_weights(docs: DataFrame, source_col: str = "source", text_col: str = "text", power: float = 0.7) -> dict[str | None, float]:
    """Weights that raise small sources: each source's characters to ``power``. One row per source reaches the driver."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(F.length(text_col)).alias("n"))
    return {r["source"]: float(max(r["n"] or 0, 1)) ** power for r in sizes.collect()}


def _stored_order(spark: SparkSession, weights: dict[str | None, float], blocks: dict[str | None, int]) -> DataFrame:
    """``slot_order`` as a table of source ``of``, its block ``turn`` and ``slot``."""
    path, schema = run_folder(spark, "slots"), "of string, turn long, slot long"
    spark.createDataFrame([], schema).write.parquet(path)
    for some in batched(enumerate(slot_order(weights, blocks)), SLOTS_AT_ONCE):
        spark.createDataFrame([(s, k, slot) for slot, (s, k) in some], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def mix_sources(docs: DataFrame, weights: dict[str | None, float], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Place every document in the mixed order: ``id_col``, ``source``, ``block``, ``slot`` and ``in_block``.

    Sorting by ``slot`` and ``in_block`` gives the mix. A source's documents
    come in the order of a hash of their id, and a document belongs to the
    block in which it begins. When a source runs out, the others keep their
    weights among themselves, so no document is dropped or repeated. Sources
    without a weight follow at the end, with a null slot. Null is a source like
    any other; null texts have no length.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("size"))
    rows = stored(rows.withColumn("mark", F.xxhash64("id")), "document-sizes")
    buckets = 1 + rows.count() // BUCKET_DOCS
    rows = rows.withColumn("bucket", F.pmod("mark", F.lit(buckets)))
    totals = rows.groupBy("source", "bucket").agg(F.sum("size").alias("total"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # a row for each bucket
    totals = totals.select(F.col("source").alias("of"), F.col("bucket").alias("in"), "total", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    earlier = Window.partitionBy("source", "bucket").orderBy("mark", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("earlier", F.coalesce(F.sum("size").over(earlier), F.lit(0))).join(totals, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
    begin = F.col("before") + F.col("earlier")
    placed = placed.select("id", "source", "mark", F.floor(begin / BLOCK_CHARS).alias("block"), (begin % BLOCK_CHARS).alias("in_block"))
    sizes = totals.groupBy(F.col("of").cast("string").alias("of")).agg((F.max(F.col("before") + F.col("total")) / BLOCK_CHARS).cast("long").alias("full"))
    blocks = {r["of"]: r["full"] + 1 for r in sizes.collect()}  # a row for each source
    order = _stored_order(spark, {None if s is None else str(s): w for s, w in weights.items()}, blocks)
    turn = F.col("source").cast("string").eqNullSafe(F.col("of")) & (F.col("block") == F.col("turn"))
    return placed.join(order, turn, "left").select(F.col("id").alias(id_col), "source", "block", "slot", "in_block")


def in_mixed_order(docs: DataFrame, places: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` sorted by their places from ``mix_sources``, so that files written from it follow the mix."""
    places = stored(places.select(F.col(id_col).alias("id"), "slot", "in_block").dropDuplicates(["id"]), "places")
    places = F.broadcast(places) if places.count() <= BROADCAST_IDS else places
    keys = [F.col("slot").asc_nulls_last(), F.col("in_block"), F.col("id")]
    rows = docs.select(F.struct("*").alias("row"))  # no column can clash with those of the places
    return rows.join(places, F.col("row")[id_col].eqNullSafe(F.col("id"))).repartitionByRange(*keys).sortWithinPartitions(*keys).select("row.*")
