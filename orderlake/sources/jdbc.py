"""Parallel reads of a source database table in key ranges, conformed to a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.sources.schemas import SOURCE_HEADERS


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_key_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    key: str,
    lower: int,
    upper: int,
    partitions: int,
    schema: T.StructType,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``key`` between ``lower`` and ``upper``.

    Spark's range split leaves the first range open below and the last open
    above (NULL keys go to the first), so every row is read exactly once
    whatever the bounds; the bounds only balance the ranges. Column types come
    from ``schema`` (passed as the reader's custom schema), never from
    inference, and the result is cast to it, text unchanged.
    """
    options = {"customSchema": _ddl(schema), **(properties or {})}
    df = spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=options,
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_source_headers(spark: SparkSession, url: str, table: str, *, lower: int, upper: int, partitions: int, properties=None) -> DataFrame:
    """The ERP order document headers, read in parallel DocEntry ranges."""
    return read_key_ranges(
        spark, url, table, key="DocEntry", lower=lower, upper=upper, partitions=partitions,
        schema=SOURCE_HEADERS, properties=properties,
    )
