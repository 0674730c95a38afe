"""Gap-based sessionization that does not put a heavy key into one task.

A plain ``lag`` over ``Window.partitionBy(key)`` sorts all of a key's events
in one task; one service account can hold a large share of an audit log.
Here events are windowed per (key, hour) and only per-hour summaries, one
row per key and hour, are ordered per key to carry the last event time and
the open session across hour boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import hour_number


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Add ``session_start``: the first event time of the session each row belongs to.

    A new session starts when the time since the key's previous event is
    longer than ``gap_seconds``; a gap of exactly ``gap_seconds`` continues it.
    Rows with equal times belong to the same session.

    Two passes over the events. The first finds, per (key, hour), the first
    and last time and the latest session start inside the hour (which needs
    only that hour's rows); a window over these summaries, one row per key and
    hour, decides whether each hour opens with a new session and which
    session is open when it begins. The second pass labels the rows.
    """
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    b = "_bucket"
    events = df.withColumn(b, hour_number(F.col(ts)))
    in_bucket = Window.partitionBy(key, b).orderBy(ts)
    across = Window.partitionBy(key).orderBy(b)

    def inner_start() -> Column:
        # A start whose previous event lies in the same hour.
        prev = F.lag(ts).over(in_bucket)
        return F.when(prev.isNotNull() & (F.col(ts) > prev + gap), F.col(ts))

    summary = (
        events.select(key, b, ts, inner_start().alias("_inner"))
        .groupBy(key, b)
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.max("_inner").alias("_inner_last"))
    )
    prev_last = F.lag("_last").over(across)
    opens = summary.withColumn(
        "_first_start", F.when(prev_last.isNull() | (F.col("_first") > prev_last + gap), F.col("_first"))
    )
    carried = opens.withColumn("_last_start", F.coalesce(F.col("_inner_last"), F.col("_first_start"))).select(
        key,
        b,
        "_first_start",
        F.max("_last_start").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_open_start"),
    )
    # A range frame: rows with the same time all see a start marked on any of them.
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    labelled = events.withColumn("_inner", inner_start()).withColumn("_run", F.max("_inner").over(running))
    local = F.greatest(F.col("_run"), F.col("_first_start"))
    return (
        labelled.join(carried, [key, b])
        .withColumn("session_start", F.coalesce(local, F.col("_open_start")))
        .drop(b, "_inner", "_run", "_first_start", "_open_start")
    )
