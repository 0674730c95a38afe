"""Order classification and text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.dates import midnights_between

ON_TIME = "On-Time"
LATE = "Late"
PENDING = "Pending"

# Canonical spellings of the order status text.
ORDER_STATUSES = ("Open", "Closed", "Cancelled")


def delivery_status(promised: Column, actual: Column, as_of: Column) -> Column:
    """Late, Pending or On-Time; the first matching rule wins.

    Undelivered and promised before ``as_of`` is Late; any other undelivered
    order is Pending; delivered by the promise (times of day count) is
    On-Time; everything else, including a delivery with no promise, is Late.
    """
    return (
        F.when(actual.isNull() & (promised < as_of), F.lit(LATE))
        .when(actual.isNull(), F.lit(PENDING))
        .when(actual <= promised, F.lit(ON_TIME))
        .otherwise(F.lit(LATE))
    )


def days_variance(promised: Column, actual: Column, as_of: Column) -> Column:
    """Signed midnights from the promise to the delivery, or to ``as_of`` if undelivered."""
    return midnights_between(promised, F.coalesce(actual, as_of)).cast("int")


def flag(condition: Column) -> Column:
    """1 when the condition holds, otherwise 0 (also for NULL)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def clean_label(col: Column) -> Column:
    """Trim white space (spaces, tabs, line breaks) at both ends and lower-case."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def trim_space(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def order_status(col: Column) -> Column:
    """Status text trimmed and matched ignoring case to Open, Closed or Cancelled.

    Other text is kept trimmed as it was; NULL stays NULL.
    """
    cleaned = trim_space(col)
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    for name in ORDER_STATUSES:
        expr = expr.when(F.lower(cleaned) == name.lower(), F.lit(name))
    return expr.otherwise(cleaned)


def is_cancelled(status: Column) -> Column:
    """True for a cancelled order; a NULL status is not cancelled."""
    return F.coalesce(F.lower(trim_space(status)) == "cancelled", F.lit(False))


def name_key(col: Column) -> Column:
    """Trim, collapse inner white space to one space and lower-case (accents kept)."""
    return F.lower(F.regexp_replace(trim_space(col), r"\s+", " "))
