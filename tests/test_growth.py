"""Reports whose work must not outgrow the tables: what they store, move and hold at once."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.plans import activity, corrections, products
from orderlake.sources.schemas import ORDER_DETAILS, PRODUCTS, SALES_FACT, SALES_ORDERS, SALES_REPS


def _orders(spark, *rows):
    return spark.createDataFrame([(o, c, rep, day, None, None, "Open", Decimal(9)) for o, c, rep, day in rows], SALES_ORDERS)


def _lines(spark, *rows):
    values = {"Quantity": Decimal(1), "UnitPrice": Decimal(2), "LineTotal": Decimal(2)}
    return spark.createDataFrame([tuple({**values, "OrderID": o, "ProductID": p}.get(f) for f in ORDER_DETAILS.fieldNames()) for o, p in rows], ORDER_DETAILS)


def _sold_in_april(spark):
    """Lines of three products over ten days and the days around them, some of them without product or order, or returned."""
    pick = random.Random(5)
    sold = [(n, pick.choice([1, 1, 2, 3, None]), pick.randint(-3, 14), pick.choice([-1, 0, 1, 1, 4])) for n in range(90)]
    orders = _orders(spark, *[(n, 5, 1, dt.datetime(2026, 4, 1, 23) + dt.timedelta(day)) for n, _, day, _ in sold if n % 9])
    quantities = F.create_map(*[F.lit(x) for n, _, _, quantity in sold for x in (n, quantity)])
    details = _lines(spark, *[(n, product) for n, product, _, _ in sold], (None, 1), (1, 4), (1, 4))
    details = details.withColumn("Quantity", F.coalesce(quantities[F.col("OrderID").cast("int")], F.lit(1)).cast("decimal(19,6)"))
    return details, orders


@pytest.mark.parametrize(("lead", "percent"), [(3, 95), (3, 60), (3, 100), (3, 0), (1, 70), (10, 95)])
def test_reorder_points_of_every_period(spark, lead, percent):
    details, orders = _sold_in_april(spark)
    demand = {}
    for r in details.join(orders, "OrderID").collect():
        day = (r.OrderDate.date() - dt.date(2026, 4, 1)).days
        if r.ProductID is not None and r.Quantity > 0 and 0 <= day < 10:
            demand.setdefault(r.ProductID, [0] * 10)[day] += r.Quantity
    expected = {}
    for product, days in demand.items():
        periods = sorted(sum(days[i : i + lead]) for i in range(11 - lead))
        covered = -(-len(periods) * percent // 100)
        expected[product] = (sum(days), periods[-1], periods[covered - 1] if covered else 0)
    found = products.reorder_points(details, orders, "2026-04-01", "2026-04-10", lead, percent).collect()
    assert {r.ProductID: tuple(r[1:]) for r in found} == expected and len(found) == len(expected) > 2


def test_reorder_points_do_not_repeat_a_day_for_each_period(spark):
    plan = products.reorder_points(*_sold_in_april(spark), "2026-04-01", "2026-04-10", 3)._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence(" not in plan and "collect_list(" not in plan


def test_cube_counts_each_customer_once_without_multiplying_them(spark):
    spring, summer = dt.datetime(2026, 4, 2), dt.datetime(2026, 7, 3)
    orders = _orders(spark, (1, 5, 1, spring), (2, 5, 2, summer), (3, 6, 1, summer), (4, None, None, spring), (5, 5, 1, summer))
    details = _lines(spark, (1, 1), (1, 2), (2, 1), (3, 2), (4, 1), (5, 2), (5, None))
    goods = spark.createDataFrame([(1, "Nut", " tools"), (2, "Pen", "Paper")], PRODUCTS)
    cube = products.sales_cube(details, orders, goods)
    labels = goods.select("ProductID", F.lower(F.trim("Category")).alias("c"))
    rows = details.join(orders, "OrderID").join(labels, "ProductID", "left").select(
        "OrderID", "CustomerID", "SalesRepID", "c", F.trunc("OrderDate", "quarter").alias("q")
    ).collect()
    found = cube.collect()
    for r in found:
        def key(q, c, rep, r=r):
            return (q if r.by_quarter else None, c and c.lower() if r.by_category else None, rep if r.by_rep else None)

        own = [x for x in rows if key(x.q, x.c, x.SalesRepID) == key(r.quarter, r.category, r.SalesRepID)]
        assert (r.lines, r.orders, r.customers) == (len(own), len({x.OrderID for x in own}), len({x.CustomerID for x in own} - {None})), r
    expected = {tuple(v if n >> i & 1 else "all" for i, v in enumerate((x.q, x.c, x.SalesRepID))) for x in rows for n in range(8)}
    assert len(found) == len(expected)
    multiplied = [line for line in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert multiplied and not any("CustomerID" in line for line in multiplied)


def test_cube_keeps_no_sums_by_customer(spark):
    cube = products.sales_cube(_lines(spark, (1, 1)), _orders(spark, (1, 5, 1, dt.datetime(2026, 4, 2))), spark.createDataFrame([(1, "Nut", "Tools")], PRODUCTS))
    plan = cube._jdf.queryExecution().optimizedPlan().toString().splitlines()
    grouped = [line for line in plan if "Aggregate [" in line]
    assert grouped and not any("CustomerID" in line for line in grouped)


def test_cube_of_repeated_and_empty_rows(spark):
    spring = dt.datetime(2026, 4, 2)
    # Order 1 is there twice with other customers, order 2 has no customer or rep, customer 7 has the id of a rep.
    orders = _orders(spark, (1, 5, 7, spring), (1, 6, 7, spring), (2, None, None, spring), (3, 7, 7, spring))
    details = _lines(spark, (1, 1), (1, 1), (1, None), (2, 1), (3, 1), (None, 1), (9, 1)).withColumn("LineTotal", F.when(F.col("OrderID") != 2, F.col("LineTotal")))
    goods = spark.createDataFrame([(1, "Nut", "Tools")], PRODUCTS)
    found = {
        tuple(r[:6]): tuple(int(v) if v is not None else None for v in r[6:])
        for r in products.sales_cube(details, orders, goods).filter("by_quarter = by_category AND by_category = by_rep").collect()
    }
    quarter = dt.date(2026, 4, 1)
    assert found == {
        (False, False, False, None, None, None): (8, 4, 3, 8, 14),
        (True, True, True, quarter, "tools", 7): (5, 3, 3, 5, 10),
        (True, True, True, quarter, None, 7): (2, 2, 2, 2, 4),
        (True, True, True, quarter, "tools", None): (1, 1, 0, 1, None),
    }
    none = products.sales_cube(details.limit(0), orders, goods).collect()
    assert [r for r in none if r.by_quarter or r.by_category or r.by_rep] == []


def test_correction_stores_only_lines_that_differ(spark, scratch):
    day = dt.datetime(2026, 4, 2)
    orders, lines = _orders(spark, (1, 5, 1, day), (2, 6, 1, day)), _lines(spark, (1, 1), (1, 1), (2, None))
    fact = corrections.correct_sales_fact(spark.createDataFrame([], SALES_FACT), orders, lines, f"{scratch}/a", f"{scratch}/run_a", as_of="2026-05-01")
    more = lines.union(_lines(spark, (2, 3)))
    after = corrections.correct_sales_fact(fact, orders, more, f"{scratch}/b", f"{scratch}/run_b", as_of="2026-06-01")
    assert sorted(r.FactID for r in after.collect()) == [1, 2, 3, 4]
    changed = spark.read.parquet(f"{scratch}/run_b/changed").collect()
    assert [(r.OrderID, r.ProductKey, r.wanted, r.had) for r in changed] == [(2, 3, 1, 0)]


def test_customers_of_a_day_take_no_more_room_when_their_ids_are_far_apart(spark, scratch):
    day = dt.datetime(2026, 4, 2)
    ids = [-1, 0, 63, 64, 64, 10**12, None]
    orders = _orders(spark, *[(n, c, 1, day) for n, c in enumerate(ids)], (90, None, 2, day))
    days = activity.store_rep_days(orders, f"{scratch}/days")
    assert days.schema["customers"].dataType == T.LongType()
    reps = spark.createDataFrame([(1, "A"), (2, "B")], SALES_REPS)
    kpis = activity.rep_kpis_by_period(days, reps, [("2026-04-01", "2026-04-30")]).collect()
    assert {r.SalesRepName: (r.TotalOrders, r.UniqueCustomers) for r in kpis} == {"A": (7, 5), "B": (1, 0)}
