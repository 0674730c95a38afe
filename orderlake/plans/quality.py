"""Data-quality checks and cleansing of the order and ERP extract tables.

Each check returns the problem rows only, so a clean table gives an empty
result and the checks can gate a load or reconcile report totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import DateLike, midnights_between, ts_lit
from orderlake.functions.decimals import INT, round_quotient, unscaled
from orderlake.functions.status import name_key, order_status, trim_space
from orderlake.operators.joins import lookup_join
from orderlake.operators.prefix import running_max_before
from orderlake.sources.schemas import ORDER_DETAILS, SALES_ORDERS
from orderlake.sources.workspace import materialize

ORDER_FIELDS = [f.name for f in SALES_ORDERS.fields]
LINE_FIELDS = [f.name for f in ORDER_DETAILS.fields]


def conform_sales_orders(orders: DataFrame, customers: DataFrame, *, as_of: DateLike) -> DataFrame:
    """Normalise the status text and tag each row with the first quarantine reason, if any.

    Reasons, first match wins: ``null_customer``, ``unknown_customer``,
    ``future_order`` (dated after ``as_of``), ``null_amount``. Clean rows have
    a NULL reason.
    """
    known = customers.select("CustomerID", F.lit(True).alias("_known"))
    tagged = lookup_join(orders, known, "CustomerID", "left")
    reason = (
        F.when(F.col("CustomerID").isNull(), F.lit("null_customer"))
        .when(F.col("_known").isNull(), F.lit("unknown_customer"))
        .when(F.col("OrderDate") > ts_lit(as_of), F.lit("future_order"))
        .when(F.col("TotalAmount").isNull(), F.lit("null_amount"))
    )
    return tagged.select(
        *[order_status(F.col(c)).alias(c) if c == "OrderStatus" else F.col(c) for c in ORDER_FIELDS],
        reason.alias("reason"),
    )


def write_conformed(conformed: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean rows and quarantined rows to two new tables (existing paths are refused).

    The conformed rows are checkpointed once, so the two writes do not each
    repeat the join with the customers.
    """
    fixed = materialize(conformed)
    fixed.filter(F.col("reason").isNull()).drop("reason").write.parquet(clean_path)
    fixed.filter(F.col("reason").isNotNull()).write.parquet(quarantine_path)


def _key_issue(keys: list[str]) -> Column:
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return F.when(any_null, F.lit("null_key")).when(F.col("rows") > 1, F.lit("repeated_key"))


def key_problems(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that are NULL (in any part) or shared by several rows, with the number of rows."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.withColumn("issue", _key_issue(keys)).filter(F.col("issue").isNotNull())


def source_key_check(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """NULL or repeated keys of the extract, and lines whose header is missing.

    Each table is counted per key once; key issues and orphan lines both come
    from that count.
    """
    header_keys = key_problems(headers.select("DocEntry"), ["DocEntry"]).select(
        F.lit("source_headers").alias("table_name"),
        "DocEntry",
        F.lit(None).cast("int").alias("LineNum"),
        "issue",
        "rows",
    )
    line_counts = lines.groupBy("DocEntry", "LineNum").agg(F.count(F.lit(1)).alias("rows"))
    known = headers.select("DocEntry").distinct().withColumn("_has_header", F.lit(True))
    tagged = line_counts.join(known, "DocEntry", "left")
    issues = F.array(
        _key_issue(["DocEntry", "LineNum"]),
        F.when(F.col("DocEntry").isNotNull() & F.col("_has_header").isNull(), F.lit("orphan_line")),
    )
    line_issues = (
        tagged.select(F.lit("source_lines").alias("table_name"), "DocEntry", "LineNum", F.explode(issues).alias("issue"), "rows")
        .filter(F.col("issue").isNotNull())
    )
    return header_keys.unionByName(line_issues)


class ExtractKeyError(ValueError):
    """The ERP extract has NULL or repeated keys; staging must not run."""


def block_on_key_problems(headers: DataFrame, lines: DataFrame) -> None:
    """Raise :class:`ExtractKeyError` when the extract has a NULL or repeated key.

    Orphan lines do not block: they simply never stage. Only the first
    problem is brought to the driver.
    """
    blocking = source_key_check(headers, lines).filter(F.col("issue").isin("null_key", "repeated_key")).limit(1).collect()
    if blocking:
        raise ExtractKeyError(f"extract blocked: {blocking[0].asDict()}")


def unknown_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders that customer-joined reports drop: NULL or unknown customer."""
    known = customers.select("CustomerID", F.lit(True).alias("_known"))
    tagged = lookup_join(orders, known, "CustomerID", "left")
    reason = F.when(F.col("CustomerID").isNull(), F.lit("null")).when(F.col("_known").isNull(), F.lit("unknown"))
    return tagged.select("OrderID", "CustomerID", reason.alias("reason"), "OrderDate", "TotalAmount").filter(
        F.col("reason").isNotNull()
    )


def orphan_order_lines(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose order does not exist, summarised per missing order id."""
    per_order = details.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("LineTotal").cast("decimal(38,6)").alias("line_total")
    )
    return per_order.join(orders.select("OrderID"), "OrderID", "left_anti")


def orders_without_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Order headers with no line at all.

    The lines' order ids are de-duplicated map-side first, so an order with
    very many lines sends one row per task into the anti-join.
    """
    with_lines = details.select("OrderID").distinct()
    return orders.join(with_lines, "OrderID", "left_anti").select("OrderID", "OrderDate", "TotalAmount")


def order_total_mismatch(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Orders whose header total differs (NULL-aware) from the sum of their line totals."""
    per_order = details.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("LineTotal").cast("decimal(38,6)").alias("lines_total")
    )
    joined = orders.select("OrderID", "TotalAmount").join(per_order, "OrderID")
    return joined.filter(~F.col("TotalAmount").eqNullSafe(F.col("lines_total"))).select(
        "OrderID",
        "TotalAmount",
        "lines",
        "lines_total",
        (F.col("TotalAmount") - F.col("lines_total")).cast("decimal(38,6)").alias("difference"),
    )


def line_total_mismatch(details: DataFrame) -> DataFrame:
    """Lines whose stored total differs from quantity x unit price, with the implied discount.

    The product is exact at 12 decimals up to 25 digits before the point: with
    more than 12 digits before it in a factor, the whole and the fractional part
    of the quantity are multiplied apart, so that no intermediate type has to round.
    """
    lines = details.filter(
        F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull() & F.col("LineTotal").isNotNull()
    )
    part = F.col("Quantity") % F.lit(1)
    whole = (F.col("Quantity") - part).cast("decimal(13,0)") * F.col("UnitPrice")
    apart = (whole.cast("decimal(31,6)") + (part.cast("decimal(7,6)") * F.col("UnitPrice")).cast("decimal(25,12)")).cast("decimal(37,12)")
    expected = F.coalesce(F.col("Quantity").try_cast("decimal(18,6)") * F.col("UnitPrice").try_cast("decimal(18,6)"), apart)
    # The discount is worked out after the filter, and each operand of its division once.
    wrong = lines.withColumn("expected", expected).filter(F.col("LineTotal") != F.col("expected"))
    near = F.col("expected").try_cast("decimal(32,12)")
    # Beyond 20 digits before the point, whole units are more than exact enough for two decimals.
    far = F.col("expected").cast("decimal(26,0)")
    whole_units = F.struct((far - F.col("LineTotal").cast("decimal(13,0)")).cast(INT).alias("less"), far.cast(INT).alias("of"))
    exact = F.struct(unscaled(near - F.col("LineTotal"), 12).alias("less"), unscaled(near, 12).alias("of"))
    parts = wrong.withColumn("part", F.when(near.isNotNull(), exact).otherwise(whole_units))
    parts = parts.withColumns({"less": F.col("part.less") * F.lit(100), "of": F.nullif("part.of", F.lit(0))})
    return parts.select(
        *LINE_FIELDS,
        F.col("expected").cast("decimal(38,12)").alias("expected"),
        (F.col("LineTotal") - F.col("expected")).cast("decimal(38,12)").alias("difference"),
        round_quotient(F.col("less"), F.col("of"), out_scale=2).cast("decimal(38,2)").alias("discount_pct"),
    )


def duplicate_order_lines(details: DataFrame) -> DataFrame:
    """Groups of identical lines (NULL equal to NULL) stored two or more times."""
    return details.groupBy(*LINE_FIELDS).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def duplicate_customer_names(customers: DataFrame) -> DataFrame:
    """Customers whose normalised name is shared by two or more ids."""
    keyed = customers.filter(F.col("CustomerName").isNotNull()).withColumn("name_key", name_key(F.col("CustomerName")))
    groups = keyed.groupBy("name_key").agg(F.count_distinct("CustomerID").alias("group_size")).filter(
        F.col("group_size") >= 2
    )
    return keyed.join(groups, "name_key").select("CustomerID", "CustomerName", "name_key", "group_size")


def document_total_check(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """ERP documents whose total differs from the sum of their extracted lines."""
    per_doc = lines.groupBy("DocEntry").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("LineTotal").cast("decimal(38,6)").alias("lines_total")
    )
    joined = headers.select("DocEntry", "DocTotal").join(per_doc, "DocEntry")
    return joined.filter(~F.col("DocTotal").eqNullSafe(F.col("lines_total"))).select(
        "DocEntry",
        "DocTotal",
        "lines",
        "lines_total",
        (F.col("DocTotal") - F.col("lines_total")).cast("decimal(38,6)").alias("difference"),
    )


def backdated_documents(headers: DataFrame, min_days: int = 7) -> DataFrame:
    """Documents dated more than ``min_days`` before the latest date of any lower-numbered document.

    The running maximum over document numbers is computed per key range with
    the earlier ranges' maxima carried in, so it scales with the extract.
    """
    with_prior = running_max_before(
        headers.select("DocEntry", "DocDate"), [F.col("DocEntry").asc()], F.col("DocDate"), "prior_max"
    )
    late: Column = F.col("prior_max") > F.col("DocDate") + F.expr(f"INTERVAL {int(min_days)} DAYS")
    return with_prior.filter(late).select(
        "DocEntry",
        "DocDate",
        "prior_max",
        midnights_between(F.col("DocDate"), F.col("prior_max")).cast("int").alias("days_back"),
    )


def surviving_customers(customers: DataFrame) -> DataFrame:
    """Every customer id with the smallest id of the same normalised name, and its own name with tidy white space.

    Customers without a name, or with a blank one, survive as themselves.
    """
    name = F.regexp_replace(trim_space(F.col("CustomerName")), r"\s+", " ")
    keyed = customers.select("CustomerID", name.alias("CustomerName"), F.nullif(name_key(F.col("CustomerName")), F.lit("")).alias("name_key"))
    groups = keyed.filter(F.col("name_key").isNotNull()).groupBy("name_key").agg(F.min("CustomerID").alias("first_id"))
    return lookup_join(keyed, groups, "name_key", "left").select(
        "CustomerID", F.coalesce("first_id", "CustomerID").alias("SurvivingID"), "CustomerName"
    )


def customer_master_merge(customers: DataFrame, orders: DataFrame, map_path: str, orders_path: str) -> DataFrame:
    """Merge customers entered more than once, move their orders to the surviving id and total them.

    Writes the map of ids to ``map_path`` and all orders, with surviving ids, to ``orders_path``.
    """
    spark = customers.sparkSession
    surviving_customers(customers).write.parquet(map_path)
    ids = spark.read.parquet(map_path)
    moved = lookup_join(orders, ids.select("CustomerID", "SurvivingID"), "CustomerID", "left")
    moved = moved.withColumn("CustomerID", F.coalesce("SurvivingID", "CustomerID"))
    moved.select(*ORDER_FIELDS).write.parquet(orders_path)
    totals = spark.read.schema(SALES_ORDERS).parquet(orders_path).groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("TotalAmount").cast("decimal(38,6)").alias("revenue"),
        F.max("OrderDate").alias("last_order"),
    )
    own_name = F.max(F.when(F.col("CustomerID") == F.col("SurvivingID"), F.col("CustomerName")))
    masters = ids.groupBy("SurvivingID").agg(own_name.alias("CustomerName"), F.count(F.lit(1)).alias("merged_ids"))
    return masters.withColumnRenamed("SurvivingID", "CustomerID").join(totals, "CustomerID", "left").select(
        "CustomerID", "CustomerName", "merged_ids", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "revenue", "last_order"
    )
