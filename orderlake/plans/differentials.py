"""Differentials of large stored tables that read only what changed.

A snapshot is stored in buckets of neighbouring keys, with a checksum of each
bucket beside it. Old orders hardly change any more, so most buckets of two
snapshots have equal checksums and are neither read nor joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.changelog import KEY
from orderlake.plans.history import snapshot_diff
from orderlake.sources.schemas import SALES_ORDERS

#: Neighbouring keys that share a bucket, and the number of buckets over which such ranges are dealt in turn.
KEY_RANGE, BUCKETS = 4096, 1024
BUCKET = "key_bucket"


def _bucket(key: str) -> Column:
    return F.pmod(F.floor(F.col(key) / KEY_RANGE), F.lit(BUCKETS)).cast("int")


def _read_buckets(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])).parquet(f"{path}/rows")


def store_with_checksums(rows: DataFrame, path: str, key: str = KEY) -> None:
    """Write ``rows`` to ``path``, a folder for each bucket of keys, and then the checksums of the buckets.

    A checksum is the number of rows and the sums of two 64-bit hashes of every
    row, which don't depend on the order of rows.
    """
    spark, columns = rows.sparkSession, rows.columns
    # Ranges of buckets and keys spread a large bucket over several tasks.
    rows.withColumn(BUCKET, _bucket(key)).repartitionByRange(BUCKET, key).write.partitionBy(BUCKET).parquet(f"{path}/rows")
    written = _read_buckets(spark, path, rows.schema)
    # Hashes pass over NULLs, so where they stand is hashed too.
    values = [F.concat(*[F.col(c).isNull().cast("string") for c in columns]), *columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    written.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n"), *sums).coalesce(1).write.parquet(f"{path}/checksums")


def changed_buckets(spark: SparkSession, base: str, current: str) -> list[int]:
    """Buckets whose checksums differ between two stored snapshots; there are at most ``BUCKETS``."""
    either = spark.read.parquet(f"{base}/checksums").unionByName(spark.read.parquet(f"{current}/checksums"))
    same = either.groupBy(*either.columns).agg(F.count(F.lit(1)).alias("copies"))
    return sorted(r[BUCKET] for r in same.filter("copies = 1").select(BUCKET).distinct().collect())


def stored_snapshot_diff(spark: SparkSession, base: str, current: str, key: str = KEY, schema: T.StructType = SALES_ORDERS) -> DataFrame:
    """The differential between two snapshots from :func:`store_with_checksums`, as :func:`snapshot_diff` gives it."""
    changed = changed_buckets(spark, base, current)
    old, new = (_read_buckets(spark, p, schema).filter(F.col(BUCKET).isin(changed)).drop(BUCKET) for p in (base, current))
    return snapshot_diff(old, new, key)
