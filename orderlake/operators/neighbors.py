"""Previous and next row per key without sorting a heavy key in one task.

``lag``/``lead`` over ``Window.partitionBy(key)`` gathers all of a key's rows
into one task. Here rows are windowed per (key, bucket), where the bucket is
monotone in the sort order (a day of the timestamp, a range of sequence
numbers); only the first and last row of each bucket, one summary per key
and bucket, are ordered per key to carry neighbours across bucket edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbors(
    df: DataFrame,
    key: str,
    order: list[str],
    bucket: Column,
    columns: list[str],
    *,
    previous: bool = True,
    following: bool = True,
) -> DataFrame:
    """Add ``prev_<c>`` and/or ``next_<c>`` for each ``c`` in ``columns``.

    Neighbours are the key's rows just before and after in ``order`` (a total
    order within the key); ``bucket`` must not decrease along that order.
    """
    b = "_nb_bucket"
    rows = df.withColumn(b, bucket)
    row_struct = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_c_{c}") for c in columns])
    local = Window.partitionBy(key, b).orderBy(*order)
    across = Window.partitionBy(key).orderBy(b)
    edges = rows.groupBy(key, b).agg(F.min(row_struct).alias("_first"), F.max(row_struct).alias("_last"))
    carried = edges.select(
        key,
        b,
        F.lag("_last").over(across).alias("_before"),
        F.lead("_first").over(across).alias("_after"),
    )
    out = rows.join(carried, [key, b])
    for c in columns:
        if previous:
            out = out.withColumn("_lp", F.lag(F.struct(F.col(c).alias("v"))).over(local))
            out = out.withColumn(f"prev_{c}", F.when(F.col("_lp").isNotNull(), F.col("_lp.v")).otherwise(F.col(f"_before._c_{c}")))
        if following:
            out = out.withColumn("_ln", F.lead(F.struct(F.col(c).alias("v"))).over(local))
            out = out.withColumn(f"next_{c}", F.when(F.col("_ln").isNotNull(), F.col("_ln.v")).otherwise(F.col(f"_after._c_{c}")))
    return out.drop(b, "_before", "_after", "_lp", "_ln")


def last_before(df: DataFrame, key: str, order: list[str], bucket: Column, values: dict[str, Column]) -> DataFrame:
    """Add, for each ``name: expr`` in ``values``, the last ``expr`` that is not NULL among the key's earlier rows in ``order``.

    A bucket only tells the next ones what it leaves behind (its last value, or
    nothing if it has none), so no task holds all rows of a key. ``bucket``
    must not decrease along ``order``.
    """
    b = "_nb_bucket"
    rows = df.withColumn(b, bucket).withColumns({f"_v_{name}": expr for name, expr in values.items()})
    local = Window.partitionBy(key, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    left = rows.groupBy(key, b).agg(
        *[F.max(F.when(F.col(f"_v_{name}").isNotNull(), F.struct(*order, f"_v_{name}"))).alias(name) for name in values]
    )
    carried = left.select(key, b, *[F.last(f"{name}._v_{name}", ignorenulls=True).over(across).alias(f"_c_{name}") for name in values])
    out = rows.join(carried, [key, b])
    for name in values:
        out = out.withColumn(name, F.coalesce(F.last(f"_v_{name}", ignorenulls=True).over(local), F.col(f"_c_{name}")))
    return out.drop(b, *[f"_{k}_{name}" for name in values for k in "vc"])
