"""Streaming access monitor: audit events counted per 15-minute window and action.

Windows are aligned to midnight of the events' own wall-clock time. Events
may arrive up to ``lateness`` behind the newest time seen and are still
counted. The watermark closes a window once no admissible event can reach
it; closed windows are appended to the output once, and windows still open
are read from the query's checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.plans.history import segment_start
from orderlake.sources.tables import stream_table


def audit_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``access_audit`` table under ``root`` as a stream."""
    return stream_table(spark, root, "access_audit", max_files_per_trigger)


def _event_time(ts: str) -> F.Column:
    """The wall-clock time read as UTC, an instant for the watermark that ignores the session zone."""
    c = F.col(ts)
    # Whole seconds are enough: the instant only drives the watermark, the
    # window itself comes from the wall-clock time.
    seconds = F.second(c).cast("decimal(8,6)")
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), seconds, F.lit("UTC"))


def window_counts(events: DataFrame, *, minutes: int = 15, lateness: str = "12 hours") -> DataFrame:
    """Running count per window start and upper-cased action (NULL its own group)."""
    timed = events.filter(F.col("Timestamp").isNotNull()).select(
        _event_time("Timestamp").alias("event_time"),
        segment_start(F.col("Timestamp"), minutes).alias("window_start"),
        F.upper("Action").alias("Action"),
    )
    return (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", f"{minutes} minutes"), "window_start", "Action")
        .agg(F.count(F.lit(1)).alias("events"))
        .drop("window")
    )


def start_audit_monitor(events: DataFrame, output_root: str, checkpoint: str, **kwargs) -> StreamingQuery:
    """Run the monitor until the available events are drained.

    Append mode: a window's count is written to ``output_root`` once, when the
    watermark has passed its end and no admissible event can reach it.
    """
    return (
        window_counts(events, **kwargs)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_root)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _wall_clock(instant: F.Column) -> F.Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``, independent of the session zone."""
    micros = F.unix_micros(instant)
    day_micros = F.lit(86_400_000_000)
    days = F.floor(micros / day_micros).cast("int")
    rest = (micros - days.cast("long") * day_micros).cast("long")
    midnight = F.date_add(F.lit("1970-01-01").cast("date"), days).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (rest / F.lit(1_000_000)).cast("decimal(18,6)"))


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still held in the query's state: counted so far, not yet final."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(
        _wall_clock(F.col("key.window.start")).alias("window_start"),
        F.col("key.Action").alias("Action"),
        F.col("value.count").alias("events"),
    )


def current_counts(spark: SparkSession, output_root: str, checkpoint: str) -> DataFrame:
    """Every window's count so far: final windows from the output plus the open ones in state."""
    closed = spark.read.schema("window_start timestamp_ntz, Action string, events long").parquet(output_root)
    return closed.unionByName(open_windows(spark, checkpoint))
