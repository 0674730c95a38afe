"""Streaming current state of each order from its change log.

The stream is aggregated per OrderID with ``max`` over ``(ts, seq, op,
payload)``: Spark keeps one state row per order in the checkpointed state
store, a late older change can never beat a newer one, and a repeated row
changes nothing. Each micro-batch writes the orders whose winner changed
(update mode) to its own folder; the current table is the latest winner per
order over those folders, deletes removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.changelog import KEY, latest_changes
from orderlake.sources.schemas import ORDER_PAYLOAD
from orderlake.sources.tables import stream_table


def change_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``order_changes`` table under ``root`` as a stream."""
    return stream_table(spark, root, "order_changes", max_files_per_trigger)


def start_order_state(changes: DataFrame, updates_root: str, checkpoint: str) -> StreamingQuery:
    """Run the keyed state aggregation until the available changes are drained."""
    winners = latest_changes(changes)

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        # Each attempt writes its own folder; a replayed batch only repeats
        # winners, which the latest-wins fold in current_orders absorbs.
        batch.write.parquet(f"{updates_root}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    return (
        winners.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_orders(spark: SparkSession, updates_root: str) -> DataFrame:
    """The current orders: per OrderID the latest emitted winner, deletes dropped."""
    updates = spark.read.parquet(updates_root).drop("batch", "attempt")
    final = latest_changes(updates.select(KEY, "ts", "seq", "op", *ORDER_PAYLOAD))
    return final.filter(F.col("op") != "D").select(KEY, *ORDER_PAYLOAD)
