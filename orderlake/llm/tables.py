"""Intermediate tables of the corpus operators, and joins that look at a table's size first."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.sources.workspace import run_folder

#: A list of ids up to this long (8 bytes each) is sent to every executor; a longer one is joined by a shuffle.
BROADCAST_IDS = 2_000_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor repeats only its own tasks. The folder stays for inspection.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in the one column of ``ids``, a stored table of distinct ids."""
    ids = ids.toDF(key)
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, "left_semi")


def whole_groups(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[pa.Table]:
    """Split batches that arrive sorted by an integer column into one table for each of its values."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]) if rest is not None else table
        keys = rest.column(column).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for a, b in pairwise([0, *cuts.tolist()]):
            yield rest.slice(a, b - a)
        rest = rest.slice(cuts[-1]) if len(cuts) else rest
    if rest is not None and len(rest):
        yield rest
