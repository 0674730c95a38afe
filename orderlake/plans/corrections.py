"""Bring the insert-only sales fact in line with orders that changed since it was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import DateLike, date_key, ts_lit
from orderlake.operators.joins import broadcast_if_small
from orderlake.operators.loads import max_id, with_surrogate_ids
from orderlake.plans.mart import append_fact_rows, read_fact
from orderlake.sources.schemas import SALES_FACT

# What makes a fact row the copy of an order line; all else comes from the order.
LINE = ["OrderID", "ProductKey", "Quantity", "UnitPrice", "LineTotal"]
# Width of the id ranges that split the copies of one line across tasks.
ID_RANGE = 65536


def _still_wanted(fact: DataFrame, surplus: DataFrame) -> DataFrame:
    """Fact rows with a line left for them; of equal rows too many, those with the smallest ids stay.

    ``surplus`` has each ``line`` with fewer copies ``wanted`` than the fact has. Only rows of those with copies left are ranked.
    """
    # Structs compare their NULL fields as equal.
    rows = fact.select(F.struct(*LINE).alias("line"), "FactID", "CreatedDate", F.floor(F.col("FactID") / ID_RANGE).alias("ids"))
    over = rows.join(surplus.filter("wanted > 0"), "line")
    earlier = Window.partitionBy("line").orderBy("ids").rowsBetween(Window.unboundedPreceding, -1)
    ranges = over.groupBy("line", "ids", "wanted").agg(F.count(F.lit(1)).alias("n"))
    ranges = ranges.select("line", "ids", (F.col("wanted") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("left")).filter("left > 0")
    nth = F.row_number().over(Window.partitionBy("line", "ids").orderBy("FactID"))
    first = over.withColumn("nth", nth).join(ranges, ["line", "ids"]).filter(F.col("nth") <= F.col("left"))
    return rows.join(surplus, "line", "left_anti").select("line.*", "FactID", "CreatedDate").unionByName(first.select("line.*", "FactID", "CreatedDate"))


def correct_sales_fact(fact: DataFrame, orders: DataFrame, details: DataFrame, path: str, run_folder: str, *, as_of: DateLike) -> DataFrame:
    """Write the fact as ``orders`` and ``details`` now want it to ``path``; return it read back.

    There is one row for each line of an existing order, with the order's
    present values. Lines that ``fact`` has keep their id and load time; lines
    it lacks get the next ids and ``as_of``; rows of deleted orders or lines
    go. A second run changes nothing.
    """
    spark = fact.sparkSession
    # Lines that differ and rows that stay both need the orders, which may take a whole change log to work out.
    orders.select(
        "OrderID",
        date_key(F.col("OrderDate")).alias("OrderDateKey"),
        F.col("CustomerID").alias("CustomerKey"),
        F.col("SalesRepID").alias("SalesRepKey"),
        F.col("TotalAmount").alias("OrderTotal"),
    ).write.parquet(f"{run_folder}/orders")
    heads = spark.read.parquet(f"{run_folder}/orders")
    # One count of both sides finds the lines that differ; only these are stored and looked at again.
    # Dealt by order, the rows are moved once for the count and for the join with the orders.
    lines = details.withColumnRenamed("ProductID", "ProductKey").select(*LINE, F.lit(1).alias("wanted"), F.lit(0).alias("had"))
    both = lines.unionByName(fact.select(*LINE, F.lit(0).alias("wanted"), F.lit(1).alias("had")))
    counts = both.repartition("OrderID").groupBy(*LINE).agg(F.sum("wanted").alias("wanted"), F.sum("had").alias("had"))
    differing = counts.withColumn("lacking", F.col("wanted") - F.col("had")).filter("lacking <> 0")
    differing.join(heads, "OrderID").write.parquet(f"{run_folder}/changed")  # numbered by file, so stored first
    changed = spark.read.parquet(f"{run_folder}/changed")
    # Comparing one stored column with 0 lets the reader skip row groups that only have lines of the other kind.
    missing = changed.filter("lacking > 0").select("*", F.explode(F.sequence(F.lit(1), "lacking")).alias("copy"))
    missing = with_surrogate_ids(missing.drop("wanted", "had", "lacking", "copy"), "FactID", max_id(fact, "FactID")).withColumn("CreatedDate", ts_lit(as_of))
    surplus = broadcast_if_small(changed.filter("lacking < 0").select(F.struct(*LINE).alias("line"), "wanted"))
    rows = _still_wanted(fact, surplus).join(heads, "OrderID").unionByName(missing)
    append_fact_rows(rows.select(*SALES_FACT.fieldNames()), path)
    return read_fact(spark, path)
