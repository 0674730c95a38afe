"""Change logs and order lines made up for the test, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from orderlake.plans import history, quality
from orderlake.sources.schemas import ORDER_CHANGES, ORDER_DETAILS


@pytest.mark.parametrize(
    ("ops", "issues"),
    [
        ("UUI", [(0, "update_missing"), (1, "update_missing")]),
        ("IDUU", [(2, "update_missing"), (3, "update_missing")]),
        ("DD", [(0, "delete_missing"), (1, "delete_missing")]),
        ("IUIDI", [(2, "insert_existing")]),
    ],
)
def test_updates_do_not_make_an_order_exist(spark, ops, issues):
    rows = [(i, dt.datetime(2026, 1, 1, i), op, 5) + (None,) * (len(ORDER_CHANGES) - 4) for i, op in enumerate(ops)]
    got = history.change_log_validation(spark.createDataFrame(rows, ORDER_CHANGES))
    assert sorted((r.seq, r.issue) for r in got.collect()) == issues


def test_large_quantities_are_exact(spark):
    d = Decimal
    rows = [(1, 2, d("-2000000000000.000001"), d("3.000001"), d("1")), (1, 2, d("9999999999999.999999"), d("1000000000"), d("0"))]
    got = quality.line_total_mismatch(spark.createDataFrame(rows, ORDER_DETAILS)).collect()
    assert [r.expected for r in got] == [d("-6000002000000.000003000001"), d("9999999999999999999000.000000")]
    assert got[0].difference == d("6000002000001.000003000001")
    assert [r.discount_pct for r in got] == [d("100.00"), d("100.00")]
