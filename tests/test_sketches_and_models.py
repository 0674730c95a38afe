"""Approximate answers checked against exact ones, and model quality on held-out orders."""

import math

from pyspark.sql import functions as F

from orderlake import runs
from orderlake.functions.dates import midnights_between, month_start
from orderlake.plans import models
from orderlake.sources.tables import Tables


def test_delay_quantiles_within_rank_error(spark, sf001):
    orders = Tables(spark, sf001).sales_orders
    got = {r.CustomerID: r for r in runs.approx_delivery_delay_quantiles(spark, sf001).collect()}
    rows = orders.filter(
        F.col("ActualDeliveryDate").isNotNull() & F.col("PromisedDeliveryDate").isNotNull() & F.col("CustomerID").isNotNull()
    ).select("CustomerID", midnights_between(F.col("PromisedDeliveryDate"), F.col("ActualDeliveryDate")).alias("d"))
    values = {}
    for r in rows.collect():
        values.setdefault(r.CustomerID, []).append(r.d)
    for cid, vs in values.items():
        n = len(vs)
        assert got[cid].orders == n
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")]:
            v = getattr(got[cid], name)
            lo, hi = sum(x < v for x in vs) + 1, sum(x <= v for x in vs)
            assert v in vs and lo - (0.01 * n + 1) <= q * n <= hi + (0.01 * n + 1)


def test_distinct_customers_estimate(spark, sf001):
    exact = (
        Tables(spark, sf001).sales_orders.filter(F.col("SalesRepID").isNotNull() & F.col("CustomerID").isNotNull())
        .groupBy("SalesRepID", month_start(F.col("OrderDate")).alias("month"))
        .agg(F.count_distinct("CustomerID").alias("n"))
    )
    joined = exact.join(runs.approx_distinct_customers_by_rep(spark, sf001), ["SalesRepID", "month"], "full_outer").collect()
    for r in joined:
        assert r.n is not None and r.customers_est is not None
        assert abs(r.customers_est - r.n) <= (1 if r.n < 20 else round(0.05 * r.n))


def test_top_products(spark, sf001):
    got = runs.approx_top_products(spark, sf001).collect()
    counts = Tables(spark, sf001).order_details.filter(F.col("ProductID").isNotNull()).groupBy("ProductID").count()
    exact = {r.ProductID: r["count"] for r in counts.collect()}
    c10 = sorted(exact.values(), reverse=True)[9]
    assert len(got) == 10 and all(abs(r.lines_est - exact[r.ProductID]) <= 0 for r in got)
    assert all(exact[r.ProductID] >= c10 for r in got)


def test_late_risk_model_beats_chance(spark, sf001):
    scores = runs.late_delivery_risk_model(spark, sf001)
    orders = Tables(spark, sf001).sales_orders
    labels = orders.select("OrderID", (F.col("ActualDeliveryDate") > F.col("PromisedDeliveryDate")).cast("double").alias("label"))
    assert scores.filter((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    assert models.roc_auc(scores, labels) >= 0.60 or scores.count() < 1000


def test_forecast_and_segments_shape(spark, sf001):
    forecast = runs.product_demand_forecast(spark, sf001)
    assert forecast.filter(F.col("forecast_quantity") < 0).count() == 0
    assert forecast.select("weeks_ahead").distinct().count() == 4
    segments = runs.customer_segments_kmeans(spark, sf001)
    assert segments.select("segment").distinct().count() == 4
    assert not math.isnan(segments.agg(F.avg("late_rate")).first()[0])


def test_forecast_matches_least_squares(spark):
    import datetime as dt
    from decimal import Decimal

    import numpy as np

    from orderlake.sources.schemas import ORDER_DETAILS, SALES_ORDERS

    # Order history made up for the test: one product over eight weeks, two weeks without orders.
    as_of = "2024-03-06 12:00:00"  # a Wednesday; the current week starts Monday 2024-03-04
    weekly = {0: 5, 1: 7, 2: 0, 3: 9, 4: 12, 5: 0, 6: 15, 7: 16}
    first_monday = dt.datetime(2024, 1, 8)
    orders, lines = [], []
    for week, qty in weekly.items():
        if qty:
            oid = 100 + week
            orders.append((oid, 1, 1, first_monday + dt.timedelta(days=7 * week + 2), None, None, None, Decimal(1)))
            lines.append((oid, 7, Decimal(qty), Decimal(1), Decimal(qty)))
    got = models.product_demand_forecast(
        spark.createDataFrame(lines, ORDER_DETAILS), spark.createDataFrame(orders, SALES_ORDERS),
        as_of=as_of, history_weeks=8, horizon_weeks=3,
    ).orderBy("weeks_ahead").collect()
    slope, intercept = np.polyfit(np.arange(8), [weekly[w] for w in range(8)], 1)
    expected = [max(0.0, intercept + slope * (7 + h)) for h in (1, 2, 3)]
    assert [r.week_start for r in got] == [dt.date(2024, 3, 4), dt.date(2024, 3, 11), dt.date(2024, 3, 18)]
    assert np.allclose([r.forecast_quantity for r in got], expected)
