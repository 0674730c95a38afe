"""Customer activity per sales representative, by day.

Distinct customers can't be added up over days. One report therefore works
from the days on which customers come and go; the other from a stored table
that keeps the customers of each rep and day as bitmaps, which can be merged
over any range without reading the orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import DateLike, date_lit
from orderlake.functions.decimals import trunc_quotient


def active_customers_rolling(orders: DataFrame, start: DateLike, end: DateLike, days: int = 90) -> DataFrame:
    """Customers with an order in the trailing ``days`` days, per rep and day, and how many were gained and lost that day.

    A customer is gained by an order after a gap, and lost ``days`` days after
    an order with no other in between. Adding both up over the days gives the
    active ones, so nothing is counted over overlapping periods.
    """
    bought = orders.filter(F.col("SalesRepID").isNotNull() & F.col("CustomerID").isNotNull())
    bought = bought.select("SalesRepID", "CustomerID", F.col("OrderDate").cast("date").alias("day")).distinct()
    own = Window.partitionBy("SalesRepID", "CustomerID").orderBy("day")  # a row for each day with an order
    gap_before = F.coalesce(F.date_diff("day", F.lag("day").over(own)) > days, F.lit(True))
    gap_after = F.coalesce(F.date_diff(F.lead("day").over(own), "day") > days, F.lit(True))
    turns = bought.select("SalesRepID", F.when(gap_before, F.col("day")).alias("came"), F.when(gap_after, F.date_add("day", days)).alias("left"))
    moves = turns.select("SalesRepID", F.explode(F.array(
        F.struct(F.col("came").alias("day"), F.lit(1).alias("gained"), F.lit(0).alias("lost")),
        F.struct(F.col("left").alias("day"), F.lit(0).alias("gained"), F.lit(1).alias("lost")),
    )).alias("move")).select("SalesRepID", "move.*")
    # Everything before the first day only counts as what that day starts with.
    eve = F.date_sub(date_lit(start), 1)
    moves = moves.filter(F.col("day") <= date_lit(end)).groupBy("SalesRepID", F.greatest("day", eve).alias("day")).agg(
        F.sum("gained").alias("gained"), F.sum("lost").alias("lost")
    )
    reps = orders.select("SalesRepID").filter(F.col("SalesRepID").isNotNull()).distinct()
    grid = reps.select("SalesRepID", F.explode(F.sequence(eve, date_lit(end))).alias("day"))
    daily = grid.join(moves, ["SalesRepID", "day"], "left").fillna(0, ["gained", "lost"])
    so_far = Window.partitionBy("SalesRepID").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # a row for each day
    return daily.withColumn("active", F.sum(F.col("gained") - F.col("lost")).over(so_far)).filter(F.col("day") > eve).select(
        "SalesRepID", "day", "active", "gained", "lost"
    )


def store_rep_days(orders: DataFrame, path: str) -> DataFrame:
    """Write the totals of each rep and day to ``path``, with the customers as bitmaps; return them read back.

    A bitmap is a 64-bit number for as many customer ids, so a day has a row for
    each such range (``ids``) in use, which is never more than it has orders,
    however many customers there are; orders without a customer have a row of
    their own. The other totals are split over these rows and add up.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("CustomerID").bitwiseAND(F.lit(63)).cast("int"))
    totals = orders.filter(F.col("SalesRepID").isNotNull()).groupBy(
        "SalesRepID", F.col("OrderDate").cast("date").alias("day"), F.shiftright("CustomerID", 6).alias("ids")
    ).agg(
        F.count("OrderID").alias("orders"),
        F.sum("TotalAmount").cast("decimal(38,6)").alias("revenue"),
        F.count("TotalAmount").alias("priced"),
        F.max("OrderDate").alias("last_order"),
        F.bit_or(bit).alias("customers"),
    )
    totals.sortWithinPartitions("day").write.parquet(path)  # readers of a period skip what lies outside it
    return orders.sparkSession.read.schema(totals.schema).parquet(path)


def rep_kpis_by_period(rep_days: DataFrame, reps: DataFrame, periods: list[tuple[DateLike, DateLike]]) -> DataFrame:
    """The KPIs of known reps for each of several periods of whole days, both ends included, from stored daily totals.

    They are defined as in the report of one range: means are truncated at six
    decimals, and the daily mean divides by the distinct day-of-month numbers.
    """
    spans = F.array(*[F.struct(date_lit(a).alias("PeriodStart"), date_lit(b).alias("PeriodEnd")) for a, b in periods])
    first, last = min(a for a, _ in periods), max(b for _, b in periods)
    key = ["PeriodStart", "PeriodEnd", "SalesRepID"]
    rows = rep_days.filter(F.col("day").between(date_lit(first), date_lit(last))).withColumn("span", F.explode(spans))
    rows = rows.select("*", "span.*").filter(F.col("day").between(F.col("PeriodStart"), F.col("PeriodEnd")))
    by_ids = rows.groupBy(*key, "ids").agg(F.bit_count(F.bit_or("customers")).alias("customers"))
    customers = by_ids.groupBy(*key).agg(F.coalesce(F.sum("customers"), F.lit(0)).alias("UniqueCustomers"))
    totals = rows.groupBy(*key).agg(
        F.sum("orders").alias("TotalOrders"),
        F.sum("revenue").cast("decimal(38,6)").alias("TotalRevenue"),
        trunc_quotient(F.sum("revenue"), F.sum("priced")).alias("AvgOrderValue"),
        trunc_quotient(F.sum("revenue"), F.count_distinct(F.dayofmonth("day"))).alias("DailyAvgRevenue"),
        F.max("last_order").alias("LastOrderDate"),
    )
    return totals.join(customers, key).join(reps.select("SalesRepID", "SalesRepName"), "SalesRepID").select(
        *key, "SalesRepName", "TotalOrders", "UniqueCustomers", "TotalRevenue", "AvgOrderValue", "DailyAvgRevenue", "LastOrderDate"
    )
