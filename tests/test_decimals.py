"""Exact decimal helpers against Python's decimal arithmetic on random values."""

from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions.decimals import percent, round_quotient, trunc_quotient

money = st.decimals(min_value=Decimal("-9999999999.999999"), max_value=Decimal("9999999999.999999"), places=6)
counts = st.integers(min_value=-10_000, max_value=10_000)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(money, counts, money), min_size=200, max_size=200))
def test_quotients_match_python(spark, rows):
    df = spark.createDataFrame(rows, "a decimal(19,6), n long, b decimal(19,6)")
    got = df.select(
        "a",
        "n",
        "b",
        trunc_quotient(F.col("a"), F.col("n")).alias("t"),
        round_quotient(F.col("a") * F.lit(100), F.col("b"), num_scale=6, den_scale=6, out_scale=2).alias("r"),
    ).collect()
    for row in got:
        a, n, b = row.a, row.n, row.b
        expected_t = None if n == 0 else (a / Decimal(n)).quantize(Decimal("0.000001"), rounding=ROUND_DOWN)
        expected_r = None if b == 0 else (a * 100 / b).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row.t == expected_t, (a, n)
        assert row.r == expected_r, (a, b)


def test_percent_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (1, 16)], "p long, w long")
    got = [r.v for r in df.select(percent(F.col("p"), F.col("w")).alias("v")).collect()]
    assert got == [Decimal("12.50"), Decimal("33.33"), Decimal("66.67"), Decimal("0.00"), None, Decimal("6.25")]
