"""Scheduled ERP synchronisation as a Structured Streaming job.

Headers arrive as a stream; every micro-batch runs the header staging step on
the batch, then the line staging step for all staged headers. The staging
tables are the job's state: a replayed batch (after a stop between the two
steps, or a crash before the checkpoint commit) appends nothing twice,
because both steps skip keys that are already staged.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.dates import DateLike, ts_lit
from orderlake.plans.staging import DEFAULT_LOOKBACK_DAYS, header_cutoff, staged_lines, stage_order_headers, stage_order_lines
from orderlake.sources.tables import stream_table


def header_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``source_headers`` table under ``root`` as a stream."""
    return stream_table(spark, root, "source_headers", max_files_per_trigger)


def sync_batch(
    source_lines: DataFrame,
    headers_path: str,
    lines_path: str,
    *,
    clock: Callable[[], DateLike],
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> Callable[[DataFrame, int], None]:
    """The per-batch work: stage the batch's headers, then the lines of all staged headers."""

    def run(batch: DataFrame, batch_id: int) -> None:
        as_of = clock()
        stage_order_headers(batch, headers_path, as_of=as_of, lookback_days=lookback_days)
        stage_order_lines(source_lines, headers_path, lines_path, as_of=as_of)

    return run


def stage_line_stream(
    headers: DataFrame, lines: DataFrame, lines_path: str, checkpoint: str, *, as_of: DateLike, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> StreamingQuery:
    """Stage lines where both headers and lines are streams, until what is available is drained.

    The join keeps the headers from the lookback on and the lines still without
    one in its state, so a batch reads its own rows only and a line finds its
    header however late either arrives. Rows that repeat a key count once.
    """
    recent = headers.filter(F.col("DocDate") >= ts_lit(header_cutoff(as_of, lookback_days))).select("DocEntry").dropDuplicates(["DocEntry"])
    found = lines.dropDuplicates(["DocEntry", "LineNum"]).join(recent, "DocEntry")
    output = staged_lines(found, as_of).writeStream.format("parquet").option("path", lines_path)
    return output.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def incremental_sync(
    headers: DataFrame,
    source_lines: DataFrame,
    headers_path: str,
    lines_path: str,
    checkpoint: str,
    *,
    clock: Callable[[], DateLike],
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the synchronisation over a header stream until the available input is drained.

    ``clock`` gives the run time of each batch; pass a fixed value to replay
    a day. Progress is kept in ``checkpoint``; starting again with the same
    checkpoint resumes after the last committed batch.
    """
    work = batch or sync_batch(source_lines, headers_path, lines_path, clock=clock, lookback_days=lookback_days)
    return (
        headers.writeStream.foreachBatch(work)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
