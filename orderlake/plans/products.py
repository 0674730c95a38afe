"""Product planning: reorder points, and the sales cube by quarter, category and representative."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import DateLike, date_lit, to_date
from orderlake.functions.status import clean_label
from orderlake.operators.joins import lookup_join

# The cube's large sums are dealt over this many times the session's shuffle partitions.
FINER_PARTS = 4


def reorder_points(details: DataFrame, orders: DataFrame, start: DateLike, end: DateLike, lead_days: int = 14, percent: int = 95) -> DataFrame:
    """Per product, the stock that covers ``percent`` % of all periods of ``lead_days`` days from ``start`` to ``end``.

    Lines are added up per product and day first. The demand of overlapping
    periods is then followed from change to change, so a day is not repeated
    for each period that has it. Returned goods don't lower the demand.
    """
    periods = (to_date(end) - to_date(start)).days + 2 - lead_days
    uncovered = periods - -(-periods * percent // 100)  # periods that may need more than the reorder point
    day = F.col("OrderDate").cast("date")
    dated = orders.filter(day.between(date_lit(start), date_lit(end))).select("OrderID", F.date_diff(day, date_lit(start)).alias("day"))
    sold = details.filter(F.col("ProductID").isNotNull() & (F.col("Quantity") > 0)).select("OrderID", "ProductID", "Quantity")
    daily = lookup_join(sold, dated, "OrderID").groupBy("ProductID", "day").agg(F.sum("Quantity").cast("decimal(38,6)").alias("demand"))
    # A day's demand joins the periods at the first one that reaches it and leaves after the one that starts with it.
    changes = F.array(F.greatest(F.col("day") - (lead_days - 1), F.lit(0)), F.col("day") + 1)
    # A fixed number of parts: merged into fewer, the days would outgrow a task once they are sorted.
    parts = int(details.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = daily.repartition(parts, "ProductID").select("ProductID", "demand", F.posexplode(changes).alias("leaves", "period")).filter(F.col("period") < periods)
    # Between two changes all periods have one demand. Of changes at the same period, only the last one has periods.
    by_period = Window.partitionBy("ProductID").orderBy("period")
    runs = steps.select(
        "ProductID",
        F.when(F.col("leaves") == 0, F.col("demand")).alias("once"),
        F.sum(F.when(F.col("leaves") == 0, F.col("demand")).otherwise(-F.col("demand"))).over(by_period).alias("demand"),
        (F.lead("period", 1, periods).over(by_period) - F.col("period")).alias("periods"),
    )
    reached = F.sum("periods").over(Window.partitionBy("ProductID").orderBy(F.desc("demand")))  # periods with this demand or more
    money = "decimal(38,6)"
    return runs.withColumn("reached", reached).groupBy("ProductID").agg(
        F.sum("once").cast(money).alias("year_demand"),
        F.max("demand").cast(money).alias("peak_demand"),
        F.coalesce(F.max(F.when(F.col("reached") > uncovered, F.col("demand"))), F.lit(0)).cast(money).alias("reorder_point"),
    )


def sales_cube(details: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, orders, customers, quantity and revenue for every subset of quarter, cleaned category and rep.

    ``by_quarter``, ``by_category`` and ``by_rep`` tell a total from a group of
    NULLs. An order belongs to one quarter and rep, so distinct orders add up
    once its first category is marked. A customer's first row is marked in each
    group of every subset, so distinct customers add up too, and only the sums
    of each quarter, category and rep go through the cube.
    """
    # Sums per order and per customer have about as many rows as there are lines: many small parts keep each task's share small.
    parts = FINER_PARTS * int(details.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    labels = products.select("ProductID", clean_label(F.col("Category")).alias("category"))
    lines = lookup_join(details.filter(F.col("OrderID").isNotNull()).select("OrderID", "ProductID", "Quantity", "LineTotal"), labels, "ProductID", "left")
    per_category = lines.repartition(parts, "OrderID").groupBy("OrderID", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("quantity"), F.sum("LineTotal").alias("revenue")
    )
    sums = [F.sum("lines").alias("lines"), F.sum("quantity").cast("decimal(38,6)").alias("quantity"), F.sum("revenue").cast("decimal(38,6)").alias("revenue")]
    first = F.row_number().over(Window.partitionBy("OrderID").orderBy("category")) == 1  # a row for each category
    heads = orders.select("OrderID", "CustomerID", "SalesRepID", F.trunc(F.col("OrderDate").cast("date"), "quarter").alias("quarter"))
    dims = ["quarter", "category", "SalesRepID"]
    sold = per_category.withColumn("orders", first.cast("int")).withColumn("in_category", F.lit(1)).join(heads, "OrderID")
    # Sums need no customer, and distinct customers need no sums: apart, the many rows of customers are narrow to move and to sort.
    # ``dealt`` is the customer, or for sums the rep, so that they don't all meet in one task.
    apart = sold.withColumn("is_sum", F.explode(F.array(F.lit(True), F.lit(False)))).filter(F.col("is_sum") | F.col("CustomerID").isNotNull())
    apart = apart.withColumn("dealt", F.when(F.col("is_sum"), F.col("SalesRepID")).otherwise(F.col("CustomerID")))
    measures = ["lines", "quantity", "revenue", "in_category", "orders"]
    per_customer = apart.groupBy(*dims, "is_sum", "dealt").agg(*[F.sum(F.when(F.col("is_sum"), F.col(name))).alias(name) for name in measures])
    # Each order of the dimensions serves the subsets that it starts with, so a customer's rows are sorted three times.
    marks = {}
    for order in (dims, ["category", "SalesRepID", "quarter"], ["SalesRepID", "quarter", "category"]):
        for n in range(len(order)):
            subset = frozenset(order[:n])
            rows = Window.partitionBy("is_sum", "dealt", *order[:n]).orderBy(*order[n:])  # a row for each group at most
            marks.setdefault(subset, (f"first_{len(marks)}", F.row_number().over(rows) == 1))
    marks[frozenset(dims)] = (f"first_{len(marks)}", F.lit(True))
    marked = per_customer.repartition(parts, "dealt").select("*", *[(~F.col("is_sum") & first).cast("int").alias(name) for name, first in marks.values()])
    adding = [*sums, *[F.sum(name).alias(name) for name in ("in_category", "orders", *[name for name, _ in marks.values()])]]
    by = [(F.grouping(d) == 0).alias(name) for d, name in zip(dims, ("by_quarter", "by_category", "by_rep"))]
    cube = marked.groupBy(*dims).agg(*adding).cube(*dims).agg(*by, *adding)
    given = F.concat(*[F.col(name).cast("int").cast("string") for name in ("by_quarter", "by_category", "by_rep")])
    customers = F.coalesce(*[F.when(given == "".join(str(int(d in subset)) for d in dims), F.col(name)) for subset, (name, _) in marks.items()])
    return cube.select(
        "by_quarter", "by_category", "by_rep", *dims, "lines",
        F.when(F.col("by_category"), F.col("in_category")).otherwise(F.col("orders")).alias("orders"),
        customers.alias("customers"), "quantity", "revenue",
    )
