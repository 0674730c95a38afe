"""Parallel reads of an external copy of a table, a task for each range of its key.

The copy is a folder of Parquet files that another system delivered. It is
read by a Spark data source of our own, so a source with another interface
needs only another ``read``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema


class KeyRange(InputPartition):
    """Keys from ``start`` up to but not including ``end``; None leaves a side open."""

    def __init__(self, start: int | None, end: int | None):
        self.start, self.end = start, end


class KeyRangeReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict[str, str]):
        self.schema, self.options = schema, options

    def partitions(self) -> list[KeyRange]:
        lower, upper, ranges = (int(self.options[o]) for o in ("lower", "upper", "ranges"))
        inner = sorted({lower + (upper - lower) * i // ranges for i in range(1, ranges)})
        return [KeyRange(a, b) for a, b in pairwise([None, *inner, None])]

    def read(self, partition: KeyRange) -> Iterator[pa.RecordBatch]:
        key = pc.field(self.options["key"])
        rows = key.is_null() if partition.start is None else key >= partition.start  # NULL keys go to the first range
        if partition.start is None:
            rows = rows | (key < partition.end if partition.end is not None else key.is_valid())
        elif partition.end is not None:
            rows = rows & (key < partition.end)
        where, path = fs.FileSystem.from_uri(self.options["path"])
        source = ds.dataset(path, schema=to_arrow_schema(self.schema), filesystem=where, format="parquet", exclude_invalid_files=False)
        yield from source.to_batches(filter=rows)


class KeyRangeSource(DataSource):
    """Options: ``path`` (a URI), ``key``, the ``lower`` and ``upper`` key between which ``ranges`` are cut evenly."""

    @classmethod
    def name(cls) -> str:
        return "key_ranges"

    def reader(self, schema: T.StructType) -> KeyRangeReader:
        return KeyRangeReader(schema, dict(self.options))


def read_copy(spark: SparkSession, uri: str, schema: T.StructType, *, key: str, lower: int, upper: int, ranges: int) -> DataFrame:
    """Every row of the copy exactly once, with the declared ``schema``.

    The outermost ranges are open, so the bounds only balance the tasks.
    """
    spark.dataSource.register(KeyRangeSource)
    options = {"path": uri, "key": key, "lower": lower, "upper": upper, "ranges": ranges}
    return spark.read.format("key_ranges").schema(schema).options(**options).load()


class CopyError(ValueError):
    """A copy does not hold the same rows as its source."""


def check_copy(copy: DataFrame, source: DataFrame) -> None:
    """Raise :class:`CopyError` unless both have the same rows, by their number and the sums of two row hashes."""

    def checksums(df: DataFrame) -> tuple:
        row = [F.col(c) for c in source.columns] + [F.col(c).isNull() for c in source.columns]
        hashes = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")) for seed in (1, 2)]
        return tuple(df.agg(F.count(F.lit(1)), *hashes).first())

    read, expected = checksums(copy), checksums(source)
    if read != expected:
        raise CopyError(f"the copy has {read[0]} rows and its source {expected[0]}, or some of them differ")
