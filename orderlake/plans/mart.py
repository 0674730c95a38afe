"""The BI mart: a date dimension and an incremental sales fact.

The fact copies order lines of recent orders with the order's keys and
total; it reads ``sales_orders`` and ``order_details`` directly (not the ERP
staging tables). Loads only insert: a line whose (OrderID, ProductKey) pair is
already in the fact is skipped, so a later change at the source never
arrives and a line with a NULL product loads again on every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.dates import DateLike, add_months, date_key, date_lit, sunday_week, to_date, ts_lit
from orderlake.functions.status import clean_label, delivery_status, trim_space
from orderlake.operators.joins import lookup_join
from orderlake.operators.loads import (
    ensure_table,
    max_id,
    not_yet_loaded,
    read_target,
    table_exists,
    with_free_ids,
    with_ordered_ids,
)
from orderlake.sources.schemas import DATE_DIM, SALES_FACT

# English month and day names, so labels do not depend on the JVM locale.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# The stored fact is partitioned by month (yyyymm of the order date), so date-bounded BI
# queries read only their months; rows within a file are sorted by customer.
FACT_PARTITION = "OrderMonthKey"
STORED_FACT = T.StructType(SALES_FACT.fields + [T.StructField(FACT_PARTITION, T.IntegerType())])

# Order in which new fact rows receive their ids; the other columns follow from OrderID.
FACT_ORDER = ["OrderID", "ProductKey", "Quantity", "UnitPrice", "LineTotal"]

# Days of order history the incremental fact load looks back.
DEFAULT_LOOKBACK_DAYS = 30


def calendar_span(as_of: DateLike, years_back: int = 5, years_ahead: int = 1) -> tuple[dt.date, dt.date]:
    today = to_date(as_of)
    return add_months(today, -12 * years_back), add_months(today, 12 * years_ahead)


def date_dimension(spark: SparkSession, *, as_of: DateLike, years_back: int = 5, years_ahead: int = 1) -> DataFrame:
    """One row per day from ``years_back`` years before to ``years_ahead`` after ``as_of``, both ends included.

    Weeks start on Sunday and week 1 holds 1 January; no day is a holiday.
    """
    start, end = calendar_span(as_of, years_back, years_ahead)
    days = spark.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end))).alias("Date"))
    d = F.col("Date")
    month_name = F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(d))
    day_name = F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(d))
    return days.select(
        date_key(d).alias("DateKey"),
        d,
        F.year(d).alias("Year"),
        F.quarter(d).alias("Quarter"),
        F.month(d).alias("Month"),
        month_name.alias("MonthName"),
        sunday_week(d).alias("Week"),
        F.dayofyear(d).alias("DayOfYear"),
        F.dayofmonth(d).alias("DayOfMonth"),
        F.dayofweek(d).alias("DayOfWeek"),
        day_name.alias("DayName"),
        F.dayofweek(d).isin(1, 7).alias("IsWeekend"),
        F.lit(False).alias("IsHoliday"),
    )


def fact_rows(orders: DataFrame, details: DataFrame, *, as_of: DateLike, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Fact rows (without FactID) for order lines of orders dated from ``as_of - lookback_days``.

    The cutoff keeps the time of day of ``as_of``; there is no upper bound.
    """
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(lookback_days)} DAYS")
    recent = orders.filter(F.col("OrderDate") >= cutoff).select(
        "OrderID", "CustomerID", "SalesRepID", "OrderDate", "TotalAmount"
    )
    lines = details.select("OrderID", "ProductID", "Quantity", "UnitPrice", "LineTotal")
    return lookup_join(lines, recent, "OrderID").select(
        date_key(F.col("OrderDate")).alias("OrderDateKey"),
        F.col("CustomerID").alias("CustomerKey"),
        F.col("ProductID").alias("ProductKey"),
        F.col("SalesRepID").alias("SalesRepKey"),
        "OrderID",
        "Quantity",
        "UnitPrice",
        "LineTotal",
        F.col("TotalAmount").alias("OrderTotal"),
        ts_lit(as_of).alias("CreatedDate"),
    )


def new_fact_rows(candidates: DataFrame, fact: DataFrame) -> DataFrame:
    """Candidates whose (OrderID, ProductKey) is not in the fact; NULL products never match."""
    loaded = fact.select("OrderID", "ProductKey").filter(F.col("ProductKey").isNotNull())
    return not_yet_loaded(candidates, loaded, ["OrderID", "ProductKey"])


def stage_fact_rows(
    orders: DataFrame,
    details: DataFrame,
    fact_path: str,
    run_folder: str,
    *,
    as_of: DateLike,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """The rows that a load adds to the fact, numbered on from its largest id and written to ``run_folder``."""
    spark = orders.sparkSession
    ensure_table(spark, fact_path, STORED_FACT, partition_by=[FACT_PARTITION])
    fact = read_fact(spark, fact_path)
    candidates = new_fact_rows(fact_rows(orders, details, as_of=as_of, lookback_days=lookback_days), fact)
    numbered = with_ordered_ids(candidates, "FactID", max_id(fact, "FactID"), FACT_ORDER, f"{run_folder}/numbered")
    return numbered.select(*SALES_FACT.fieldNames())


def append_fact_rows(rows: DataFrame, fact_path: str) -> None:
    """Append numbered rows to the stored fact.

    They are not shuffled by month (a busy month would land in one task): each
    task writes its own rows per month, sorted by customer so that readers can
    skip row groups on customer filters.
    """
    month = (F.col("OrderDateKey") / 100).cast("int")
    stored = rows.withColumn(FACT_PARTITION, month).sortWithinPartitions(FACT_PARTITION, "CustomerKey")
    stored.write.mode("append").partitionBy(FACT_PARTITION).parquet(fact_path)


def sales_fact_load(
    orders: DataFrame,
    details: DataFrame,
    fact_path: str,
    run_folder: str,
    *,
    as_of: DateLike,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Append new fact rows with FactID continuing from the largest existing id; return them.

    New rows are numbered in ``FACT_ORDER``, so a re-run assigns the same ids.
    A run that stops amid its append is completed by :func:`complete_fact_load`.
    """
    rows = stage_fact_rows(orders, details, fact_path, run_folder, as_of=as_of, lookback_days=lookback_days)
    append_fact_rows(rows, fact_path)
    return rows


def complete_fact_load(
    orders: DataFrame,
    details: DataFrame,
    fact_path: str,
    run_folder: str,
    *,
    as_of: DateLike,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Add what a load at ``as_of`` that stopped amid its append has not stored; return the added rows.

    The rows of that load are those created at ``as_of``. What it should have
    added follows from the fact without them, and each row is added as often
    as it is missing, so an order and product pair that was cut in two becomes
    whole. The ids that the load left free are used up first. A load that had
    finished is left as it is.
    """
    spark = orders.sparkSession
    ensure_table(spark, fact_path, STORED_FACT, partition_by=[FACT_PARTITION])
    fact = read_fact(spark, fact_path)
    of_load = F.col("CreatedDate").eqNullSafe(ts_lit(as_of))
    earlier, stored = fact.filter(~of_load), fact.filter(of_load)
    wanted = new_fact_rows(fact_rows(orders, details, as_of=as_of, lookback_days=lookback_days), earlier)
    columns = [c for c in SALES_FACT.fieldNames() if c != "FactID"]
    wanted.select(columns).exceptAll(stored.select(columns)).write.parquet(f"{run_folder}/missing")
    missing = spark.read.parquet(f"{run_folder}/missing")
    numbered = with_free_ids(missing, "FactID", max_id(earlier, "FactID"), stored.select("FactID"))
    numbered.select(*SALES_FACT.fieldNames()).write.parquet(f"{run_folder}/numbered")  # before the fact changes
    added = spark.read.schema(SALES_FACT).parquet(f"{run_folder}/numbered")
    append_fact_rows(added, fact_path)
    return added


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The stored fact with its declared columns (the month partition column dropped)."""
    return read_target(spark, fact_path, STORED_FACT).select(*SALES_FACT.fieldNames())


def ensure_date_dimension(spark: SparkSession, path: str, *, as_of: DateLike) -> DataFrame:
    """Create and fill the calendar only when it is missing or empty; return the stored calendar.

    It is written as one file, so an interrupted fill leaves no days and the next run repeats it.
    """
    if not table_exists(spark, path) or read_target(spark, path, DATE_DIM).isEmpty():
        date_dimension(spark, as_of=as_of).coalesce(1).write.mode("append").parquet(path)
    return read_target(spark, path, DATE_DIM)


def bi_mart_load(orders: DataFrame, details: DataFrame, root: str, *, as_of: DateLike, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The whole BI transform under ``root``: calendar once, then the fact increment.

    Returns the whole fact after the run.
    """
    spark = orders.sparkSession
    ensure_date_dimension(spark, f"{root}/date_dim", as_of=as_of)
    run = f"{root}/_runs/{to_date(as_of).strftime('%Y%m%d')}-{dt.datetime.now().strftime('%H%M%S%f')}"
    sales_fact_load(orders, details, f"{root}/sales_fact", run, as_of=as_of, lookback_days=lookback_days)
    return read_fact(spark, f"{root}/sales_fact")


def fact_by_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines, orders, quantity and line revenue per year and month of the calendar."""
    # The calendar has one row per day (a few thousand): a bounded broadcast.
    joined = fact.join(
        F.broadcast(calendar.select("DateKey", "Year", "Month", "MonthName")), F.col("OrderDateKey") == F.col("DateKey")
    )
    return joined.groupBy("Year", "Month", "MonthName").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("OrderID").alias("orders"),
        F.sum("Quantity").cast("decimal(38,6)").alias("quantity"),
        F.sum("LineTotal").cast("decimal(38,6)").alias("revenue"),
    )


def weekday_weekend_revenue(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines and line revenue per day of week, with its name and weekend flag."""
    # The calendar has one row per day (a few thousand): a bounded broadcast.
    joined = fact.join(
        F.broadcast(calendar.select("DateKey", "DayOfWeek", "DayName", "IsWeekend")),
        F.col("OrderDateKey") == F.col("DateKey"),
    )
    return joined.groupBy("DayOfWeek", "DayName", "IsWeekend").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("LineTotal").cast("decimal(38,6)").alias("revenue")
    )


def calendar_daily_sales(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Every calendar day with its number of orders (0 if none) and their revenue (NULL if none)."""
    per_day = orders.groupBy(date_key(F.col("OrderDate")).alias("DateKey")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("TotalAmount").cast("decimal(38,6)").alias("revenue")
    )
    return calendar.join(per_day, "DateKey", "left").select(
        *calendar.columns, F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "revenue"
    )


def flat_sales_extract(
    details: DataFrame, orders: DataFrame, customers: DataFrame, reps: DataFrame, products: DataFrame, path: str, *, as_of: DateLike
) -> DataFrame:
    """Write every order line with the details of its order, customer, rep and product to ``path``; return it read back.

    Lines are never dropped or repeated: what is not found is NULL.
    """
    status = delivery_status(F.col("PromisedDeliveryDate"), F.col("ActualDeliveryDate"), ts_lit(as_of))
    heads = orders.select("OrderID", "OrderDate", "CustomerID", "SalesRepID", status.alias("DeliveryStatus"))
    names = {"CustomerID": (customers, "CustomerName"), "SalesRepID": (reps, "SalesRepName")}
    for key, (table, name) in names.items():
        heads = lookup_join(heads, table.select(key, trim_space(F.col(name)).alias(name)), key, "left")
    items = products.select("ProductID", trim_space(F.col("ProductName")).alias("ProductName"), clean_label(F.col("Category")).alias("Category"))
    flat = lookup_join(lookup_join(details, heads, "OrderID", "left"), items, "ProductID", "left").select(
        "OrderID", "OrderDate", "CustomerID", "CustomerName", "SalesRepID", "SalesRepName", "ProductID", "ProductName", "Category",
        "Quantity", "UnitPrice", "LineTotal", "DeliveryStatus",
    )
    flat.write.parquet(path)
    return details.sparkSession.read.schema(flat.schema).parquet(path)
