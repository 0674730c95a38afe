"""ERP documents put together from headers and lines that arrive as two streams.

Both streams feed one keyed aggregation whose state, a row for each document,
lies in the checkpoint. A part may therefore arrive long before or after the
others. Each micro-batch writes the documents that it changed; the newest
version of each is the current one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

KEY = "DocEntry"
HEADER = ["CardCode", "DocDate", "DocTotal"]


def assembled(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per document: its header fields, number of lines and their total. The inputs may be streams."""
    parts = headers.select(KEY, F.struct(*HEADER).alias("header")).unionByName(
        lines.select(KEY, F.lit(1).alias("line"), "LineTotal"), allowMissingColumns=True
    )
    return parts.groupBy(KEY).agg(F.max("header").alias("header"), F.count("line").alias("lines"), F.sum("LineTotal").cast("decimal(38,6)").alias("lines_total"))


def start_assembly(headers: DataFrame, lines: DataFrame, updates_root: str, checkpoint: str) -> StreamingQuery:
    """Assemble two streams until what is available is drained."""

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes its documents again, unchanged, to a folder of its own.
        batch.withColumn("version", F.lit(batch_id)).write.parquet(f"{updates_root}/{batch_id}-{uuid.uuid4().hex}")

    query = assembled(headers, lines).writeStream.outputMode("update").foreachBatch(write_updates)
    return query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_documents(spark: SparkSession, updates_root: str) -> DataFrame:
    """Every document as last written, with its ``state``: complete, or what it lacks."""
    newest = spark.read.parquet(f"{updates_root}/*").groupBy(KEY).agg(F.max(F.struct("version", "lines", "lines_total", "header")).alias("d"))
    state = F.when(F.col("d.header").isNull(), "no_header").when(F.col("d.lines") == 0, "no_lines").otherwise("complete")
    return newest.select(KEY, *[F.col(f"d.header.{c}").alias(c) for c in HEADER], "d.lines", "d.lines_total", state.alias("state"))
