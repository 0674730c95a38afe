"""On-time delivery (OTD) reports.

The detail classifies each order of a date range by delivery status; the
summary and the scorecards aggregate that classification. All reports take
one explicit ``as_of`` run time, so a re-run gives the same answer.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import DateLike, default_range, in_day_range, midnights_between, month_start, ts_lit
from orderlake.functions.decimals import int_div, percent
from orderlake.functions.status import LATE, ON_TIME, PENDING, clean_label, days_variance, delivery_status, flag, is_cancelled
from orderlake.operators.joins import lookup_join

DETAIL_COLUMNS = [
    "OrderID",
    "CustomerID",
    "CustomerName",
    "OrderDate",
    "PromisedDeliveryDate",
    "ActualDeliveryDate",
    "DeliveryStatus",
    "DaysVariance",
    "TotalAmount",
    "IsOnTime",
]

# Days a report looks back when no start date is given.
DEFAULT_DAYS_BACK = 30


def classify(orders: DataFrame, as_of: DateLike) -> DataFrame:
    """Add DeliveryStatus, DaysVariance and IsOnTime to each order."""
    now = ts_lit(as_of)
    status = delivery_status(F.col("PromisedDeliveryDate"), F.col("ActualDeliveryDate"), now)
    return (
        orders.withColumn("DeliveryStatus", status)
        .withColumn("DaysVariance", days_variance(F.col("PromisedDeliveryDate"), F.col("ActualDeliveryDate"), now))
        .withColumn("IsOnTime", flag(F.col("DeliveryStatus") == ON_TIME))
    )


def _orders_in_range(orders: DataFrame, start, end, customer_id) -> DataFrame:
    rows = orders.filter(in_day_range(F.col("OrderDate"), start, end))
    if customer_id is not None:
        rows = rows.filter(F.col("CustomerID") == F.lit(customer_id).cast("bigint"))
    return rows


def otd_rows(
    orders: DataFrame,
    customers: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    customer_id: int | None = None,
    *,
    as_of: DateLike,
) -> DataFrame:
    """The unsorted detail rows shared by the detail and the summary."""
    start, end = default_range(start, end, as_of, days_back=DEFAULT_DAYS_BACK)
    rows = _orders_in_range(orders, start, end, customer_id)
    named = lookup_join(rows, customers.select("CustomerID", "CustomerName"), "CustomerID")
    return classify(named, as_of).select(*DETAIL_COLUMNS)


def otd_detail(orders, customers, start=None, end=None, customer_id=None, *, as_of) -> DataFrame:
    """One row per order of the range with a known customer, newest first.

    A customer id of 0 is a real filter; only ``None`` means no filter.
    """
    rows = otd_rows(orders, customers, start, end, customer_id, as_of=as_of)
    return rows.orderBy(F.col("OrderDate").desc(), F.col("OrderID"))


def status_counts(status: Column) -> list[Column]:
    return [
        F.sum(flag(status == ON_TIME)).cast("bigint").alias("on_time"),
        F.sum(flag(status == LATE)).cast("bigint").alias("late"),
        F.sum(flag(status == PENDING)).cast("bigint").alias("pending"),
    ]


def _avg_days_late() -> Column:
    late_variance = F.when(F.col("DeliveryStatus") == LATE, F.col("DaysVariance"))
    return int_div(F.sum(late_variance), F.count(late_variance)).cast("int")


def summarize(detail: DataFrame) -> DataFrame:
    """One row: status counts, OTD rate, truncated average lateness and revenue.

    Pending orders stay in the rate's denominator. With no rows the result is
    0 orders and NULL everywhere else.
    """
    status = F.col("DeliveryStatus")
    return detail.agg(
        F.count(F.lit(1)).alias("TotalOrders"),
        F.sum(flag(status == ON_TIME)).cast("bigint").alias("OnTimeOrders"),
        F.sum(flag(status == LATE)).cast("bigint").alias("LateOrders"),
        F.sum(flag(status == PENDING)).cast("bigint").alias("PendingOrders"),
        percent(F.sum(flag(status == ON_TIME)), F.count(F.lit(1))).alias("OTDRate"),
        _avg_days_late().alias("AvgDaysLate"),
        F.sum("TotalAmount").cast("decimal(38,6)").alias("TotalRevenue"),
    )


def otd_summary(orders, customers, start=None, end=None, customer_id=None, *, as_of) -> DataFrame:
    return summarize(otd_rows(orders, customers, start, end, customer_id, as_of=as_of))


class OtdReport(NamedTuple):
    detail: DataFrame
    summary: DataFrame


def otd_report(orders, customers, start=None, end=None, customer_id=None, *, as_of) -> OtdReport:
    """Both result sets of the OTD report over one set of orders and one ``as_of``.

    The caller may ``persist`` the orders when it evaluates both result sets.
    """
    rows = otd_rows(orders, customers, start, end, customer_id, as_of=as_of)
    detail = rows.orderBy(F.col("OrderDate").desc(), F.col("OrderID"))
    return OtdReport(detail, summarize(rows))


def _scorecard(classified: DataFrame, keys: list[str]) -> DataFrame:
    status = F.col("DeliveryStatus")
    return classified.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        *status_counts(status),
    ).withColumn("otd_rate", percent(F.col("on_time"), F.col("total")))


def otd_by_customer(orders, customers, start, end, *, as_of) -> DataFrame:
    """The OTD summary per customer: counts, rate and truncated average lateness."""
    rows = classify(orders.filter(in_day_range(F.col("OrderDate"), start, end)), as_of)
    status = F.col("DeliveryStatus")
    per_customer = rows.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("total"),
        *status_counts(status),
        _avg_days_late().alias("avg_days_late"),
    )
    return per_customer.join(customers.select("CustomerID", "CustomerName"), "CustomerID").select(
        "CustomerID",
        "CustomerName",
        "total",
        "on_time",
        "late",
        "pending",
        percent(F.col("on_time"), F.col("total")).alias("otd_rate"),
        "avg_days_late",
    )


def otd_by_rep(orders, reps, start, end, *, as_of) -> DataFrame:
    """OTD counts and rate per known sales representative, whatever the customer."""
    rows = classify(orders.filter(in_day_range(F.col("OrderDate"), start, end)), as_of)
    per_rep = _scorecard(rows.filter(F.col("SalesRepID").isNotNull()), ["SalesRepID"])
    return per_rep.join(reps.select("SalesRepID", "SalesRepName"), "SalesRepID").select(
        "SalesRepID", "SalesRepName", "total", "on_time", "late", "pending", "otd_rate"
    )


def otd_by_month(orders, *, as_of) -> DataFrame:
    """OTD trend per calendar month of order date, over all orders up to ``as_of``."""
    rows = classify(orders.filter(F.col("OrderDate") <= ts_lit(as_of)), as_of)
    return _scorecard(rows.withColumn("month", month_start(F.col("OrderDate"))), ["month"]).select(
        "month", "total", "on_time", "late", "pending", "otd_rate"
    )


def late_order_backlog(orders, customers, *, as_of) -> DataFrame:
    """Undelivered, not cancelled orders past their promise, most overdue first."""
    now = ts_lit(as_of)
    overdue = orders.filter(
        F.col("ActualDeliveryDate").isNull() & (F.col("PromisedDeliveryDate") < now) & ~is_cancelled(F.col("OrderStatus"))
    )
    named = lookup_join(overdue, customers.select("CustomerID", "CustomerName"), "CustomerID", "left")
    return named.select(
        "OrderID",
        "CustomerID",
        "CustomerName",
        "SalesRepID",
        "PromisedDeliveryDate",
        midnights_between(F.col("PromisedDeliveryDate"), now).cast("int").alias("days_overdue"),
        "TotalAmount",
    ).orderBy(F.col("days_overdue").desc(), F.col("OrderID"))


def pending_orders_due_soon(orders, *, as_of, days: int = 7) -> DataFrame:
    """Undelivered, not cancelled orders promised between ``as_of`` and ``days`` later."""
    now = ts_lit(as_of)
    horizon = now + F.expr(f"INTERVAL {int(days)} DAYS")
    due = orders.filter(
        F.col("ActualDeliveryDate").isNull()
        & F.col("PromisedDeliveryDate").between(now, horizon)
        & ~is_cancelled(F.col("OrderStatus"))
    )
    return due.select(
        "OrderID",
        "CustomerID",
        "SalesRepID",
        "PromisedDeliveryDate",
        midnights_between(now, F.col("PromisedDeliveryDate")).cast("int").alias("days_left"),
        "TotalAmount",
    )


def delivery_date_anomalies(orders, *, as_of) -> DataFrame:
    """One row per order and suspicious-date rule that applies to it."""
    now = ts_lit(as_of)
    order, promised, actual = F.col("OrderDate"), F.col("PromisedDeliveryDate"), F.col("ActualDeliveryDate")
    rules = [
        ("delivered_before_order", actual < order),
        ("promised_before_order", promised < order),
        ("delivered_in_future", actual > now),
        ("ordered_in_future", order > now),
        ("delivered_without_promise", actual.isNotNull() & promised.isNull()),
    ]
    issues = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (
        orders.select("OrderID", F.explode(issues).alias("issue"))
        .filter(F.col("issue").isNotNull())
    )


def delivery_lead_time_percentiles(orders) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of order-to-delivery days per rep.

    The percentile is the smallest value ``v`` with at least ``ceil(q * n)``
    values at or below it. It is found from a histogram of (rep, days) counts,
    so a rep with a huge share of orders never lands whole in one task: the
    histogram is pre-aggregated map-side and has one row per distinct day value.
    """
    delivered = orders.filter(F.col("ActualDeliveryDate").isNotNull() & F.col("SalesRepID").isNotNull())
    lead = midnights_between(F.col("OrderDate"), F.col("ActualDeliveryDate")).cast("int")
    histogram = delivered.groupBy("SalesRepID", lead.alias("lead_days")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("SalesRepID").orderBy("lead_days").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = histogram.withColumn("at_or_below", F.sum("n").over(w)).withColumn(
        "orders", F.sum("n").over(Window.partitionBy("SalesRepID"))
    )
    need50 = F.ceil(F.col("orders") * F.lit(0.5).cast("decimal(2,1)"))
    need90 = F.ceil(F.col("orders") * F.lit(0.9).cast("decimal(2,1)"))
    return cumulative.groupBy("SalesRepID").agg(
        F.first("orders").alias("orders"),
        F.min(F.when(F.col("at_or_below") >= need50, F.col("lead_days"))).alias("p50_days"),
        F.min(F.when(F.col("at_or_below") >= need90, F.col("lead_days"))).alias("p90_days"),
    )


def otd_by_category(orders, details, products, start, end, *, as_of) -> DataFrame:
    """On-time delivery per cleaned product category over a date range.

    An order counts once in every category among its lines (lines of unknown
    products are ignored), so a category's rate reflects the orders that
    carried it. Lines are reduced to distinct (order, category) pairs before
    meeting the orders, so a product on a large share of lines costs one row
    per order.
    """
    categories = (
        details.select("OrderID", "ProductID")
        .join(products.select("ProductID", clean_label(F.col("Category")).alias("category")), "ProductID")
        .select("OrderID", "category")
        .distinct()
    )
    rows = classify(orders.filter(in_day_range(F.col("OrderDate"), start, end)), as_of).select("OrderID", "DeliveryStatus")
    return _scorecard(rows.join(categories, "OrderID"), ["category"]).select(
        "category", "total", "on_time", "late", "pending", "otd_rate"
    )


def late_order_backlog_by_rep(orders, *, as_of) -> DataFrame:
    """Overdue backlog per raw rep id (NULL its own group): orders, amount, oldest and mean days overdue."""
    now = ts_lit(as_of)
    overdue = orders.filter(
        F.col("ActualDeliveryDate").isNull() & (F.col("PromisedDeliveryDate") < now) & ~is_cancelled(F.col("OrderStatus"))
    ).withColumn("days_overdue", midnights_between(F.col("PromisedDeliveryDate"), now))
    return overdue.groupBy("SalesRepID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("TotalAmount").cast("decimal(38,6)").alias("amount"),
        F.max("days_overdue").cast("int").alias("max_days_overdue"),
        int_div(F.sum("days_overdue"), F.count(F.lit(1))).cast("int").alias("avg_days_overdue"),
    )
