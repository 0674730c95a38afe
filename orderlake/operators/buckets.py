"""Targets stored in buckets of their keys, so that a load can look for its rows in them without moving them.

An insert-only target keeps growing while its loads stay small. In a plain
table, looking for rows that are already there shuffles all stored keys on
every run. Here the files are dealt by key when they are written, and only the
new rows are shuffled to where their keys would be.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlake.operators.loads import check_key


def bucketed_table(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], buckets: int) -> str:
    """The name, in this session's catalog, of the table at ``path``, which is created if there is none.

    Every session must name the same ``keys`` and ``buckets`` for a path. A
    bucket should fit a task: choose their number for the size the table will have.
    """
    name = f"bucketed_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
    columns, by = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields), ", ".join(f"`{k}`" for k in keys)
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {int(buckets)} BUCKETS LOCATION '{place}'")
    return name


def not_in_buckets(batch: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose ``keys`` the bucketed ``table`` lacks; the table is not shuffled."""
    return batch.join(batch.sparkSession.table(table).select(*keys), keys, "left_anti")


def append_to_buckets(rows: DataFrame, table: str, run_folder: str, keys: list[str], buckets: int) -> DataFrame:
    """Write ``rows`` to ``run_folder``, check their keys and append them to the bucketed ``table``; return them."""
    spark = rows.sparkSession
    columns = spark.table(table).columns
    rows.select(*columns).write.parquet(run_folder)
    staged = spark.read.schema(spark.table(table).schema).parquet(run_folder)
    check_key(staged, keys, what=table)
    staged.repartition(buckets, *keys).write.insertInto(table)  # one file for each bucket
    return staged
