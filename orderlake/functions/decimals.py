"""Exact decimal arithmetic on Spark columns.

Spark's decimal division rounds half-up at a scale it picks itself, and
``div`` on longs wraps past 64 bits. The reports need quotients truncated or
rounded at a fixed scale, exactly, so both operands are turned into unscaled
``decimal(38,0)`` integers and divided with integer arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INT = "decimal(38,0)"


def _pow10(k: int) -> Column:
    return F.lit(Decimal(10) ** k)


def unscaled(col: Column, scale: int) -> Column:
    """The integer ``col * 10**scale`` (exact when ``col`` has at most ``scale`` decimals)."""
    if scale == 0:
        return col.cast(INT)
    return (col * _pow10(scale)).cast(INT)


def int_div(a: Column, b: Column) -> Column:
    """Integer quotient truncated toward zero; NULL when ``b`` is 0 or NULL."""
    a = a.cast(INT)
    b = F.nullif(b.cast(INT), F.lit(0).cast(INT))
    return ((a - a % b) / b).cast(INT)


def _operands(num: Column, den: Column, num_scale: int, den_scale: int, out_scale: int):
    n = unscaled(num, num_scale)
    d = unscaled(den, den_scale)
    k = den_scale - num_scale + out_scale
    if k > 0:
        n = (n * _pow10(k)).cast(INT)
    elif k < 0:
        d = (d * _pow10(-k)).cast(INT)
    return n, d


def _scaled(q: Column, out_scale: int) -> Column:
    if out_scale == 0:
        return q
    return (q / _pow10(out_scale)).cast(f"decimal(38,{out_scale})")


def trunc_quotient(num: Column, den: Column, *, num_scale: int = 6, den_scale: int = 0, out_scale: int = 6) -> Column:
    """``num / den`` truncated toward zero at ``out_scale`` decimals, as ``decimal(38,out_scale)``."""
    n, d = _operands(num, den, num_scale, den_scale, out_scale)
    return _scaled(int_div(n, d), out_scale)


def round_quotient(num: Column, den: Column, *, num_scale: int = 0, den_scale: int = 0, out_scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero at ``out_scale`` decimals; NULL for a zero divisor."""
    n, d = _operands(num, den, num_scale, den_scale, out_scale)
    two = F.lit(2).cast(INT)
    magnitude = int_div(F.abs(n) * two + F.abs(d), F.abs(d) * two)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return _scaled(signed.cast(INT), out_scale)


def percent(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` for counts, rounded half away from zero, as ``decimal(5,2)``."""
    return round_quotient(part * F.lit(100), whole, out_scale=2).cast("decimal(5,2)")
