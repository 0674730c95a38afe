"""Building blocks of insert-only loads: key checks, load stamps, surrogate ids,
and checked appends.

Loads read their own target (to skip rows already loaded), so new rows are
always written to a run folder first, checked, and appended from there: the
append never depends on re-evaluating a plan whose input it has just changed,
and a failed check leaves the target untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.dates import DateLike, ts_lit
from orderlake.sources.workspace import materialize


class KeyCheckError(ValueError):
    """A load would write a NULL or repeated key."""


def check_key(rows: DataFrame, keys: list[str], what: str = "load") -> None:
    """Raise :class:`KeyCheckError` if any key column is NULL or a key repeats.

    Only the first offending key is brought to the driver.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    bad = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(any_null | (F.col("_n") > 1)).limit(1).collect()
    if bad:
        raise KeyCheckError(f"{what}: NULL or repeated key {bad[0].asDict()}")


def stamp(rows: DataFrame, column: str, as_of: DateLike) -> DataFrame:
    """Fill a load-time column with the run time."""
    return rows.withColumn(column, ts_lit(as_of))


def with_surrogate_ids(rows: DataFrame, column: str, start_after: int) -> DataFrame:
    """Number ``rows`` ``start_after + 1`` to ``start_after + n`` without moving them to one task.

    Each partition counts its rows; the per-partition counts (one row per
    partition) become offsets, broadcast back and added to a per-partition
    index. ``rows`` must be deterministic, for example read from files that
    were just written, so every evaluation sees the same partitions.
    """
    pid = "_part"
    tagged = rows.withColumn(pid, F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    local_index = F.col("_mono") - F.shiftleft(F.col(pid).cast("bigint"), 33)
    counts = tagged.groupBy(pid).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        pid, F.coalesce(F.sum("_n").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    # One row per input partition: bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), pid)
    ident = (F.lit(int(start_after)) + F.col("_off") + local_index + 1).cast("bigint")
    return numbered.withColumn(column, ident).drop(pid, "_mono", "_off")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None) -> None:
    """Create an empty table with ``schema`` at ``path`` if there is none."""
    if table_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_target(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def max_id(table: DataFrame, column: str) -> int:
    """Largest id in the table, 0 when empty."""
    value = table.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def append_checked(
    rows: DataFrame,
    target: str,
    run_folder: str,
    schema: T.StructType,
    *,
    keys: list[str] | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``rows`` to ``run_folder``, check their keys, append them to ``target``.

    Returns the appended rows, read back from the run folder.
    """
    spark = rows.sparkSession
    ordered = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    ordered.write.parquet(run_folder)
    staged = spark.read.schema(schema).parquet(run_folder)
    if keys:
        check_key(staged, keys, what=target)
    writer = staged.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.schema(schema).parquet(run_folder)


def not_yet_loaded(batch: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose ``keys`` are not in ``target``.

    The target keeps growing while a batch stays small, so the target's keys
    are first cut down to the batch's keys with a semi-join (the distinct
    batch keys can be broadcast, so the target is scanned and filtered in
    place), and only that remainder meets the batch in the anti-join.
    """
    batch_keys = batch.select(*keys).distinct()
    relevant = target.select(*keys).join(batch_keys, keys, "left_semi")
    return batch.join(relevant, keys, "left_anti")


def with_ordered_ids(rows: DataFrame, column: str, start_after: int, order: list[str], path: str | None = None) -> DataFrame:
    """Number ``rows`` ``start_after + 1`` to ``start_after + n`` in the order of ``order``
    (ascending, NULLs first), so the numbering is reproducible.

    Rows that tie on ``order`` get consecutive ids in any order; ``order``
    should cover every column that can differ, so that tied rows are identical.
    The rows are range-partitioned and written once with their place, to
    ``path`` or as a checkpoint; the rows of each range (one count per
    partition) then shift the places of the next. No task holds all rows.
    """
    sort = [F.col(c).asc_nulls_first() for c in order]
    placed = rows.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("_place", F.monotonically_increasing_id())
    if path:
        placed.write.parquet(path)
        placed = rows.sparkSession.read.schema(placed.schema).parquet(path)
    else:
        placed = materialize(placed)
    # Spark puts the partition above the lower 33 bits, which count its rows.
    placed = placed.withColumn("_range", F.shiftrightunsigned("_place", 33)).withColumn("_place", F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    numbered = placed.join(F.broadcast(offsets), "_range")  # one row per partition
    return numbered.withColumn(column, F.col("_before") + F.col("_place") + int(start_after) + 1).drop("_range", "_place", "_before")


def with_free_ids(rows: DataFrame, column: str, start_after: int, taken: DataFrame) -> DataFrame:
    """Give ``rows``, which must be stored, the smallest ids above ``start_after`` that are not in the one column of ``taken``."""
    spark, n = rows.sparkSession, rows.count()
    taken = taken.toDF(column)
    free = spark.range(int(start_after) + 1, int(start_after) + n + taken.count() + 1).toDF(column).join(taken, column, "left_anti")
    free = with_ordered_ids(free, "_nth", 0, [column])
    return with_surrogate_ids(rows, "_nth", 0).join(free, "_nth").drop("_nth")
