"""What the change log tells about how orders were handled, and the repair of a faulty job's updates.

Both compare each change with the order's change before it, by ``ts`` and
then ``seq``. The neighbours are found per order and day, so an order with a
very long log is not sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.changelog import KEY
from orderlake.operators.neighbors import with_neighbors
from orderlake.sources.schemas import ORDER_CHANGES, ORDER_PAYLOAD
from orderlake.sources.workspace import materialize


def _with_neighbor_rows(changes: DataFrame, *, following: bool) -> DataFrame:
    """Each change once as ``row``, with the order's change before it (``prev_row``) and, if wanted, after it (``next_row``)."""
    row = F.struct("ts", "op", *ORDER_PAYLOAD)
    distinct = materialize(changes.select(*ORDER_CHANGES.fieldNames()).dropDuplicates(["seq"]).select(KEY, "ts", "seq", row.alias("row")))
    return with_neighbors(distinct, KEY, ["ts", "seq"], F.col("ts").cast("date"), ["row"], following=following)


def _differs(a: str, b: str, column: str) -> Column:
    return ~F.col(f"{a}.{column}").eqNullSafe(F.col(f"{b}.{column}"))


def _step(row: str, before: str) -> Column:
    """The name of the step that led from the change ``before`` to ``row``."""
    return (
        F.when(F.col(f"{row}.op") == "D", "deleted")
        .when((F.col(f"{row}.op") == "I") | F.col(before).isNull() | (F.col(f"{before}.op") == "D"), "created")
        .when(F.col(f"{row}.ActualDeliveryDate").isNotNull() & F.col(f"{before}.ActualDeliveryDate").isNull(), "delivered")
        .when(_differs(row, before, "PromisedDeliveryDate"), "promise moved")
        .when(_differs(row, before, "SalesRepID"), "rep changed")
        .when(_differs(row, before, "TotalAmount"), "amount changed")
        .otherwise("other")
    )


def order_process_map(changes: DataFrame) -> DataFrame:
    """Which step follows which in the life of orders, how often, and the median and 90th percentile of the hours between.

    ``next_step`` is NULL after an order's last change. The percentiles are
    exact (nearest rank), from a count for each number of hours.
    """
    steps = _with_neighbor_rows(changes, following=True)
    seconds = F.timestamp_diff("SECOND", F.col("row.ts"), F.col("next_row.ts"))
    key = ["step", "next_step"]
    spans = steps.select(
        _step("row", "prev_row").alias("step"),
        F.when(F.col("next_row").isNotNull(), _step("next_row", "row")).alias("next_step"),
        F.floor(seconds / 3600).alias("hours"),
    ).groupBy(*key, "hours").agg(F.count(F.lit(1)).alias("n"))
    pair = Window.partitionBy(*key)
    upto = F.sum("n").over(pair.orderBy("hours").rowsBetween(Window.unboundedPreceding, 0))
    ranked = spans.withColumn("upto", upto).withColumn("all", F.sum("n").over(pair))
    return ranked.groupBy(*key).agg(
        F.sum("n").alias("transitions"),
        F.min(F.when(F.col("upto") * 2 >= F.col("all"), F.col("hours"))).alias("median_hours"),
        F.min(F.when(F.col("upto") * 10 >= F.col("all") * 9, F.col("hours"))).alias("p90_hours"),
    )


def undo_faulty_updates(changes: DataFrame, path: str, first_hour: int = 2, end_hour: int = 4) -> DataFrame:
    """Write the order table without what updates between two hours of the night set to ``path``; return it read back.

    Each column has the value of the last change that altered it and isn't
    faulty, so later correct changes of other columns stay. An update that
    creates its order is never faulty. ``restored`` counts the columns that
    differ from the order's last change.
    """
    log = _with_neighbor_rows(changes, following=False)
    continues = (F.col("row.op") == "U") & F.coalesce(F.col("prev_row.op") != "D", F.lit(False))
    hour = F.hour(F.col("row.ts"))
    faulty = continues & (hour >= first_hour) & (hour < end_hour)
    place = ["ts", "seq"]
    kept = [
        F.max(F.when(~faulty & (~continues | _differs("row", "prev_row", c)), F.struct(*place, f"row.{c}"))).alias(f"kept_{c}")
        for c in ORDER_PAYLOAD
    ]
    orders = log.groupBy(KEY).agg(F.max(F.struct(*place, "row")).alias("last"), *kept).filter(F.col("last.row.op") != "D")
    changed = [_differs(f"kept_{c}", "last.row", c).cast("int") for c in ORDER_PAYLOAD]
    repaired = orders.select(KEY, *[F.col(f"kept_{c}.{c}").alias(c) for c in ORDER_PAYLOAD], reduce(Column.__add__, changed).alias("restored"))
    repaired.write.parquet(path)
    return changes.sparkSession.read.schema(repaired.schema).parquet(path)
