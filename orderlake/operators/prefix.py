"""Distributed running totals over a global order.

``Window.orderBy`` without ``partitionBy`` moves every row into one task.
Here the rows are range-partitioned on the order, each range computes its
local running totals, and the per-range totals (one row per partition, so
their size is bounded by the partition count, not by the data) are turned
into offsets and broadcast back. The input is checkpointed first, because
range partitioning samples it before the main pass reads it again, and the
range assignment is checkpointed too, so every branch sees the same ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.workspace import materialize

_PID = "_range_id"


def _fixed_ranges(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Range-partition ``df`` and record each row's range, checkpointed.

    Range boundaries come from a sample whose seed depends on the plan, so
    two branches of one query could draw different boundaries. Writing the
    rows with their range id fixes one assignment that every branch reads.
    """
    return materialize(df.repartitionByRange(n, *order).withColumn(_PID, F.spark_partition_id()))


def running_totals(
    df: DataFrame,
    order: list[Column],
    values: dict[str, Column],
    *,
    grand_totals: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add, for each ``name: expr`` in ``values``, ``name`` = the running sum of
    ``expr`` over rows at or before the current one in ``order``, and
    ``name + "_total"`` = the sum over all rows. Rows that tie on ``order`` are
    summed one after another in any order, so give a total order where that
    matters.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = materialize(df.select("*", *[expr.alias(f"_v_{name}") for name, expr in values.items()]))
    ranged = _fixed_ranges(staged, order, n)

    local_w = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged
    for name in values:
        local = local.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(local_w))

    per_range = ranged.groupBy(_PID).agg(*[F.sum(f"_v_{name}").alias(f"_p_{name}") for name in values])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_range
    for name in values:
        offsets = offsets.withColumn(f"_o_{name}", F.sum(f"_p_{name}").over(before))
        if grand_totals:
            offsets = offsets.withColumn(f"{name}_total", F.sum(f"_p_{name}").over(everything))
    keep = [_PID] + [f"_o_{name}" for name in values] + ([f"{name}_total" for name in values] if grand_totals else [])
    # One row per range partition: bounded by the partition count.
    joined = local.join(F.broadcast(offsets.select(*keep)), _PID)
    for name, expr in values.items():
        zero = F.lit(0).cast(joined.schema[f"_l_{name}"].dataType)
        joined = joined.withColumn(name, F.col(f"_l_{name}") + F.coalesce(F.col(f"_o_{name}"), zero))
    drop = [c for c in joined.columns if c.startswith(("_v_", "_l_", "_o_")) or c == _PID]
    return joined.drop(*drop)


def running_max_before(df: DataFrame, order: list[Column], value: Column, name: str, *, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = the largest ``value`` over the rows strictly before the current one in ``order``.

    Same layout as :func:`running_totals`: local maxima per range partition plus
    the maxima of earlier partitions, broadcast as one row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _fixed_ranges(materialize(df.withColumn("_v", value)), order, n)
    before_local = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_l", F.max("_v").over(before_local))
    per_range = ranged.groupBy(_PID).agg(F.max("_v").alias("_p"))
    offsets = per_range.withColumn("_o", F.max("_p").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
    # One row per range partition: bounded by the partition count.
    joined = local.join(F.broadcast(offsets.select(_PID, "_o")), _PID)
    return joined.withColumn(name, F.greatest(F.col("_l"), F.col("_o"))).drop("_v", "_l", "_o", _PID)
