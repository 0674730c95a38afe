"""The key-range JDBC read passes bounds, partition count and the declared schema to Spark.

No database is involved: a stand-in reader records the call and returns rows
with text-typed columns, as a driver without type mapping would.
"""

import datetime as dt
from decimal import Decimal

from orderlake.sources import jdbc
from orderlake.sources.schemas import SOURCE_HEADERS


class _Reader:
    def __init__(self, frame):
        self.frame = frame
        self.calls = []

    def jdbc(self, url, table, **kwargs):
        self.calls.append((url, table, kwargs))
        return self.frame


class _Session:
    def __init__(self, reader):
        self.read = reader


def test_key_range_read_is_bounded_and_conformed(spark):
    raw = spark.createDataFrame(
        [("7", "100007", "C00000007", None, "2026-06-29 00:00:00", None, "12.345678", "O")],
        ",".join(f"{f.name} string" for f in SOURCE_HEADERS.fields),
    )
    reader = _Reader(raw)
    df = jdbc.read_source_headers(_Session(reader), "jdbc:example://erp", "ORDERS_DOC", lower=1, upper=400_000, partitions=16)
    url, table, kwargs = reader.calls[0]
    assert (url, table) == ("jdbc:example://erp", "ORDERS_DOC")
    assert (kwargs["column"], kwargs["lowerBound"], kwargs["upperBound"], kwargs["numPartitions"]) == ("DocEntry", 1, 400_000, 16)
    assert kwargs["properties"]["customSchema"].startswith("DocEntry BIGINT, DocNum BIGINT, CardCode STRING")
    assert df.schema == SOURCE_HEADERS or [f.dataType for f in df.schema.fields] == [f.dataType for f in SOURCE_HEADERS.fields]
    row = df.first()
    assert (row.DocEntry, row.DocDate, row.DocTotal, row.CardName) == (7, dt.datetime(2026, 6, 29), Decimal("12.345678"), None)
