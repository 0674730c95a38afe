"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A computed side with at most this many rows is sent to every executor.
SMALL_TABLE_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Mark a checkpointed ``df`` for broadcast if it has at most ``max_rows`` rows.

    Spark knows the size of stored tables and broadcasts small ones by itself;
    this is for results computed just before, which are counted where they lie.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join many ``facts`` rows to ``dim`` on one key; starts no job of its own.

    Spark broadcasts a small ``dim`` and splits partitions of hot keys while it
    runs. Rows without a key match nothing, but a left or anti join keeps them:
    they are dealt over all tasks instead of meeting in one.
    """
    if how not in ("left", "left_anti"):
        return facts.join(dim, key, how)
    own = F.xxhash64(F.col(key).cast(dim.schema[key].dataType))
    dealt = facts.withColumn("_dealt", F.when(F.col(key).isNull(), F.xxhash64(*facts.columns)).otherwise(own))
    return dealt.join(dim.withColumn("_dealt", F.xxhash64(key)), [key, "_dealt"], how).drop("_dealt")
