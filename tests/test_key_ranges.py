"""Range reads of a copy in files (rows are made up for the test)."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from orderlake.sources.key_ranges import CopyError, check_copy, read_copy
from orderlake.sources.schemas import SOURCE_HEADERS

KEYS = [None, -5, 1, 2, 3, 10, 11, 500, 10_000_000_000]


@pytest.mark.parametrize(("lower", "upper", "ranges"), [(0, 0, 1), (1, 500, 7), (2, 12, 100), (-9, 99, 3)])
def test_every_row_is_read_once(spark, scratch, lower, upper, ranges):
    texts = ["", " A b ", None, "é日"]
    rows = [(k, None, texts[i % 4], texts[-i % 4], dt.datetime(2026, 3, 8, 2, 30), None, Decimal("12.345678") if i % 2 else None, "O") for i, k in enumerate(KEYS)]
    source = spark.createDataFrame(rows, "DocEntry long, DocNum long, CardCode string, CardName string, DocDate timestamp_ntz, DocDueDate timestamp_ntz, DocTotal decimal(19,6), DocStatus string")
    source.repartition(3).write.parquet(f"{scratch}/copy")
    got = read_copy(spark, f"{scratch}/copy", SOURCE_HEADERS, key="DocEntry", lower=lower, upper=upper, ranges=ranges)
    assert got.rdd.getNumPartitions() <= ranges
    assert Counter(map(tuple, got.collect())) == Counter(rows)
    check_copy(got, source)
    with pytest.raises(CopyError):
        check_copy(got.filter("DocEntry > 0"), source)


def test_empty_copy(spark, scratch):
    spark.createDataFrame([], SOURCE_HEADERS).write.parquet(f"{scratch}/copy")
    assert read_copy(spark, f"{scratch}/copy", SOURCE_HEADERS, key="DocEntry", lower=0, upper=9, ranges=4).count() == 0
