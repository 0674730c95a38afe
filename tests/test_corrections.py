"""Correction of the sales fact on hand-made orders and lines."""

import datetime as dt
from decimal import Decimal

import pytest

from orderlake.plans import corrections
from orderlake.sources.schemas import ORDER_DETAILS, SALES_FACT, SALES_ORDERS

LOADED, LATER, AGAIN = "2026-06-01 00:00:00", "2026-06-30 12:00:00", "2026-07-01 12:00:00"


def _orders(spark, *rows):
    day = dt.datetime(2026, 5, 4)
    return spark.createDataFrame([(o, customer, 1, day if dated else None, None, None, "Open", Decimal(9)) for o, customer, dated in rows], SALES_ORDERS)


def _lines(spark, *rows):
    fields = ORDER_DETAILS.fieldNames()
    values = {"Quantity": Decimal(1), "UnitPrice": Decimal(2), "LineTotal": None}
    return spark.createDataFrame([tuple({**values, "OrderID": o, "ProductID": p}.get(f) for f in fields) for o, p in rows], ORDER_DETAILS)


@pytest.mark.parametrize("id_range", [65536, 2])  # copies of one line in one range of ids, and over several
def test_changed_orders_and_lines(spark, scratch, monkeypatch, id_range):
    monkeypatch.setattr(corrections, "ID_RANGE", id_range)
    run = iter(range(9))

    def correct(fact, orders, lines, as_of):
        n = next(run)
        return corrections.correct_sales_fact(fact, orders, lines, f"{scratch}/fact{n}", f"{scratch}/run{n}", as_of=as_of)

    first = correct(
        spark.createDataFrame([], SALES_FACT), _orders(spark, (1, 10, True), (2, 20, True)),
        _lines(spark, *[(1, 7)] * 5, (1, None), (1, None), (2, 7)), LOADED,
    )
    before = {r.FactID: r for r in first.collect()}
    assert sorted(before) == list(range(1, 9))

    # Order 1 changes its customer, loses two of five equal lines and gets a new one; order 2 is deleted; order 3 has no date.
    orders, lines = _orders(spark, (1, 11, True), (3, 30, False)), _lines(spark, *[(1, 7)] * 3, *[(1, None)] * 3, (2, 7), (3, 8))
    second = correct(first, orders, lines, LATER)
    after = {r.FactID: r for r in second.collect()}
    kept = {i for i in after if i in before}
    assert len(kept) == 5 and all(after[i].CreatedDate == before[i].CreatedDate and after[i].CustomerKey == 11 for i in kept)
    assert {i: (r.OrderID, r.ProductKey) for i, r in after.items() if i not in kept}.keys() == {9, 10}
    assert [r.OrderDateKey for r in after.values() if r.OrderID == 3] == [None]
    assert sum(r.ProductKey == 7 for r in after.values()) == 3

    third = correct(second, orders, lines, AGAIN)
    assert sorted(map(str, third.collect())) == sorted(map(str, after.values()))


def test_orders_are_worked_out_once(spark, scratch):
    worked_out = spark.sparkContext.accumulator(0)

    def counted(row):
        worked_out.add(1)
        return row

    orders = spark.createDataFrame(_orders(spark, (1, 10, True), (2, 20, True)).rdd.map(counted), SALES_ORDERS)
    nothing = spark.createDataFrame([], SALES_FACT)
    fact = corrections.correct_sales_fact(nothing, orders, _lines(spark, (1, 7), (2, 7)), f"{scratch}/fact", f"{scratch}/run", as_of=LOADED)
    assert fact.count() == 2
    assert worked_out.value == 2


def test_rows_without_order_and_repeated_ids(spark, scratch):
    day = dt.datetime(2026, 6, 1)
    rows = [(i, 20260504, 10, product, 1, order, Decimal(1), Decimal(2), None, Decimal(9), day) for i, order, product in ((4, 1, 7), (4, 1, 7), (5, 1, 7), (6, None, 7), (8, 1, 8))]
    fact = spark.createDataFrame(rows, SALES_FACT)
    orders, lines = _orders(spark, (1, None, True), (2, 20, True)), _lines(spark, (1, 7), (1, 7), (None, 7), (2, None))
    after = corrections.correct_sales_fact(fact, orders, lines, f"{scratch}/fact", f"{scratch}/run", as_of=LATER)
    found = sorted((r.FactID, r.OrderID, r.ProductKey, r.CustomerKey) for r in after.collect())
    assert found == [(4, 1, 7, None), (4, 1, 7, None), (9, 2, None, 20)]
    empty = corrections.correct_sales_fact(fact, orders.limit(0), lines.limit(0), f"{scratch}/none", f"{scratch}/run_none", as_of=LATER)
    assert empty.count() == 0
