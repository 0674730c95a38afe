"""Hand-made cases for the report rules (orders and times below are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake.functions.dates import default_range, sunday_week
from orderlake.plans import delivery, mart, sales
from orderlake.sources.schemas import CUSTOMERS, ORDER_DETAILS, PRODUCTS, SALES_ORDERS, SALES_REPS

D = dt.datetime


def orders_df(spark, rows):
    full = [(r + (None,) * 8)[:8] for r in rows]
    return spark.createDataFrame(full, SALES_ORDERS)


def test_delivery_status_cases(spark):
    as_of = "2024-03-15 12:00:00"
    day = D(2024, 3, 1)
    rows = [
        (1, 1, 0, day, D(2024, 3, 10), D(2024, 3, 8), "Open", Decimal(100)),
        (2, 1, 0, day, D(2024, 3, 10), D(2024, 3, 10), "Open", Decimal(200)),
        (3, 1, 0, day, D(2024, 3, 10), D(2024, 3, 13), "Open", Decimal(300)),
        (4, 1, 0, day, D(2024, 3, 11), None, "Open", Decimal(400)),
        (5, 1, 0, day, D(2024, 3, 20), None, "Open", Decimal(500)),
        (6, 1, 0, day, D(2024, 3, 15), None, "Open", Decimal(600)),
        (7, 1, 0, day, None, None, "Open", Decimal(700)),
        (8, 1, 0, day, None, D(2024, 3, 12), "Open", Decimal(800)),
        (9, 1, 0, day, D(2024, 3, 10), D(2024, 3, 10, 9), "Open", None),
        (10, 99, 0, day, D(2024, 3, 10), None, "Open", Decimal(1)),
        (11, 1, 0, D(2024, 3, 15, 9), D(2024, 3, 10), None, "Open", Decimal(1)),
        (12, None, 0, day, D(2024, 3, 10), None, "Open", Decimal(1)),
    ]
    orders = orders_df(spark, rows)
    customers = spark.createDataFrame([(1, "Acme")], CUSTOMERS)
    detail = {r.OrderID: r for r in delivery.otd_detail(orders, customers, "2024-03-01", "2024-03-15", as_of=as_of).collect()}
    assert sorted(detail) == list(range(1, 10))
    expected = {
        1: ("On-Time", -2), 2: ("On-Time", 0), 3: ("Late", 3), 4: ("Late", 4), 5: ("Pending", -5),
        6: ("Late", 0), 7: ("Pending", None), 8: ("Late", None), 9: ("Late", 0),
    }
    for oid, (status, variance) in expected.items():
        assert (detail[oid].DeliveryStatus, detail[oid].DaysVariance) == (status, variance), oid
        assert detail[oid].IsOnTime == (1 if status == "On-Time" else 0)
    summary = delivery.otd_summary(orders, customers, "2024-03-01", "2024-03-15", as_of=as_of).collect()[0]
    assert tuple(summary) == (9, 2, 5, 2, Decimal("22.22"), 1, Decimal("3600"))


def test_empty_summary_is_zero_and_nulls(spark):
    orders = orders_df(spark, [(1, 1, 0, D(2020, 1, 1), None, None, None, Decimal(1))])
    customers = spark.createDataFrame([(1, "Acme")], CUSTOMERS)
    row = delivery.otd_summary(orders, customers, "2024-01-01", "2024-01-31", as_of="2024-02-01").collect()[0]
    assert tuple(row) == (0, None, None, None, None, None, None)


def test_detail_is_newest_first(spark):
    rows = [(i, 1, 0, D(2024, 3, i % 5 + 1), None, None, None, None) for i in range(1, 20)]
    customers = spark.createDataFrame([(1, "Acme")], CUSTOMERS)
    got = [(r.OrderDate, r.OrderID) for r in delivery.otd_detail(orders_df(spark, rows), customers, "2024-03-01", "2024-03-31", as_of="2024-04-01").collect()]
    assert got == sorted(got, key=lambda x: (-x[0].timestamp(), x[1]))


def test_sales_rules(spark):
    reps = spark.createDataFrame([(0, "House"), (1, "Ann")], SALES_REPS)
    orders = orders_df(
        spark,
        [
            (1, 1, 0, D(2024, 1, 5), None, None, None, Decimal(100)),
            (2, 2, 0, D(2024, 2, 5), None, None, None, Decimal(200)),
            (3, 1, 1, D(2024, 1, 6), None, None, None, Decimal(1)),
            (4, 1, 1, D(2024, 1, 7), None, None, None, Decimal(1)),
            (5, 1, 1, D(2024, 1, 8), None, None, None, Decimal(0)),
            (6, 1, 1, D(2024, 1, 9), None, None, None, None),
        ],
    )
    by_rep = {r.SalesRepID: r for r in sales.sales_by_rep(orders, reps, "2024-01-01", "2024-03-01").collect()}
    assert by_rep[0].DailyAvgRevenue == Decimal("300")
    assert by_rep[1].TotalOrders == 4 and by_rep[1].AvgOrderValue == Decimal("0.666666")
    one = sales.sales_by_rep(orders, reps, "2024-01-01", "2024-03-01", sales_rep_id=0).collect()
    assert [r.SalesRepID for r in one] == [0]


def test_product_revenue_uses_quantity_times_price(spark):
    orders = orders_df(spark, [(1, 1, 0, D(2024, 1, 5), None, None, None, Decimal(1))])
    details = spark.createDataFrame(
        [(1, 7, Decimal(1), Decimal(10), Decimal(999)), (1, 7, Decimal(9), Decimal(20), Decimal(0))], ORDER_DETAILS
    )
    products = spark.createDataFrame([(7, "Bolt", "Parts")], PRODUCTS)
    row = sales.sales_by_product(details, products, orders, "2024-01-01", "2024-01-31").collect()[0]
    assert (row.TotalQuantity, row.TotalRevenue, row.AvgUnitPrice, row.OrderCount) == (
        Decimal(10), Decimal(190), Decimal(15), 1
    )


def test_default_ranges():
    assert default_range(None, None, "2024-03-31 10:00:00", months_back=1) == (dt.date(2024, 2, 29), dt.date(2024, 3, 31))
    assert default_range(None, None, "2024-03-31 10:00:00", days_back=30) == (dt.date(2024, 3, 1), dt.date(2024, 3, 31))


def test_sunday_weeks(spark):
    days = ["2000-01-01", "2000-01-02", "2000-12-31", "2021-01-01", "2024-12-30"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(sunday_week(F.col("d").cast("date")).alias("w"))
    assert [r.w for r in df.collect()] == [1, 2, 54, 1, 53]


def test_calendar_span_and_names(spark):
    cal = mart.date_dimension(spark, as_of="2026-06-30 12:00:00")
    rows = cal.orderBy("DateKey").collect()
    assert len(rows) == 2192 and rows[0].Date == dt.date(2021, 6, 30) and rows[-1].Date == dt.date(2027, 6, 30)
    first = rows[0]
    assert (first.DateKey, first.MonthName, first.DayName, first.IsWeekend, first.IsHoliday) == (
        20210630, "June", "Wednesday", False, False
    )


def test_ranked_reports_are_sorted(spark, sf001):
    from orderlake import runs

    products = [(r.TotalRevenue, r.ProductID) for r in runs.sales_by_product(spark, sf001).collect()]
    non_null = [p for p in products if p[0] is not None]
    assert products[: len(non_null)] == sorted(non_null, key=lambda x: (-x[0], x[1]))
    customers = [(r.TotalSpent, r.CustomerID) for r in runs.sales_by_customer(spark, sf001).collect()]
    non_null = [c for c in customers if c[0] is not None]
    assert customers[: len(non_null)] == sorted(non_null, key=lambda x: (-x[0], x[1]))
    assert all(c[0] is None for c in customers[len(non_null):])


def test_report_entry_points_return_all_result_sets(spark, sf001):
    from orderlake import runs
    from orderlake.sources.tables import Tables

    t = Tables(spark, sf001)
    report = delivery.otd_report(t.sales_orders, t.customers, start="2026-04-01", as_of=runs.RUN_AS_OF)
    assert report.summary.first().TotalOrders == report.detail.count()
    kpis = sales.sales_kpis(
        t.sales_orders, t.sales_reps, t.order_details, t.products, t.customers, sales_rep_id=3, as_of=runs.RUN_AS_OF
    )
    assert {r.SalesRepID for r in kpis.by_rep.collect()} <= {3}
    everyone = sales.sales_by_product(t.order_details, t.products, t.sales_orders, "2026-05-30", "2026-06-30")
    assert kpis.by_product.count() == everyone.count()
    assert kpis.by_customer.count() == sales.sales_by_customer(t.customers, t.sales_orders, "2026-05-30", "2026-06-30").count()
