"""Sales KPIs by representative, product and customer, and sales trend reports.

Aggregations run before joins to descriptive tables wherever the join only
filters unknown ids and adds names: the partial (map-side) aggregate then
absorbs hot keys such as one very large customer or product, and the join
sees one row per entity instead of one per order line.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import default_range, in_day_range, midnights_between, month_start, ts_lit
from orderlake.functions.decimals import round_quotient, trunc_quotient, unscaled
from orderlake.functions.status import clean_label
from orderlake.operators.joins import lookup_join
from orderlake.operators.prefix import running_totals
from orderlake.sources.workspace import materialize

# Calendar months a KPI report looks back when no start date is given.
DEFAULT_MONTHS_BACK = 1
# Products of one order that are paired with each other in one task.
PAIR_BLOCK = 1000

REP_COLUMNS = [
    "SalesRepID",
    "SalesRepName",
    "TotalOrders",
    "UniqueCustomers",
    "TotalRevenue",
    "AvgOrderValue",
    "DailyAvgRevenue",
    "LastOrderDate",
]


def _money_sum(col: str | Column) -> Column:
    return F.sum(col).cast("decimal(38,6)")


def _mean(col: str) -> Column:
    """Mean of the non-NULL values, truncated toward zero at six decimals."""
    return trunc_quotient(F.sum(col), F.count(col))


def sales_by_rep(orders, reps, start, end, sales_rep_id=None) -> DataFrame:
    """KPIs per representative with orders in the range.

    DailyAvgRevenue divides revenue by the number of distinct day-of-month
    numbers (1 to 31) among the rep's order dates, not by distinct dates, so
    over several months it is overstated; this is the report's definition.
    """
    rows = orders.filter(in_day_range(F.col("OrderDate"), start, end) & F.col("SalesRepID").isNotNull())
    if sales_rep_id is not None:
        rows = rows.filter(F.col("SalesRepID") == F.lit(sales_rep_id).cast("bigint"))
    per_rep = rows.groupBy("SalesRepID").agg(
        F.count("OrderID").alias("TotalOrders"),
        F.count_distinct("CustomerID").alias("UniqueCustomers"),
        _money_sum("TotalAmount").alias("TotalRevenue"),
        _mean("TotalAmount").alias("AvgOrderValue"),
        trunc_quotient(F.sum("TotalAmount"), F.count_distinct(F.dayofmonth("OrderDate"))).alias("DailyAvgRevenue"),
        F.max("OrderDate").alias("LastOrderDate"),
    )
    return per_rep.join(reps.select("SalesRepID", "SalesRepName"), "SalesRepID").select(*REP_COLUMNS)


def sales_by_product(details, products, orders, start, end) -> DataFrame:
    """Quantity, line revenue (quantity x unit price), mean unit price and orders per product.

    Revenue multiplies each line at Spark's ``decimal(38,11)`` product scale,
    rounding half away from zero, and ignores the stored LineTotal; the
    average price is not weighted by quantity.
    """
    in_range = orders.filter(in_day_range(F.col("OrderDate"), start, end)).select("OrderID")
    lines = lookup_join(details.filter(F.col("ProductID").isNotNull()), in_range, "OrderID", "left_semi")
    per_product = lines.groupBy("ProductID").agg(
        F.sum("Quantity").cast("decimal(38,6)").alias("TotalQuantity"),
        F.sum(F.col("Quantity") * F.col("UnitPrice")).cast("decimal(38,11)").alias("TotalRevenue"),
        _mean("UnitPrice").alias("AvgUnitPrice"),
        F.count_distinct("OrderID").alias("OrderCount"),
    )
    return (
        per_product.join(products.select("ProductID", "ProductName", "Category"), "ProductID")
        .select("ProductID", "ProductName", "Category", "TotalQuantity", "TotalRevenue", "AvgUnitPrice", "OrderCount")
        .orderBy(F.col("TotalRevenue").desc_nulls_last(), F.col("ProductID"))
    )


def sales_by_customer(customers, orders, start, end) -> DataFrame:
    """Orders, spend, mean order value and last purchase per known customer, highest spend first."""
    rows = orders.filter(in_day_range(F.col("OrderDate"), start, end) & F.col("CustomerID").isNotNull())
    per_customer = rows.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("OrderCount"),
        _money_sum("TotalAmount").alias("TotalSpent"),
        _mean("TotalAmount").alias("AvgOrderValue"),
        F.max("OrderDate").alias("LastPurchaseDate"),
    )
    return (
        per_customer.join(customers.select("CustomerID", "CustomerName"), "CustomerID")
        .select("CustomerID", "CustomerName", "OrderCount", "TotalSpent", "AvgOrderValue", "LastPurchaseDate")
        .orderBy(F.col("TotalSpent").desc_nulls_last(), F.col("CustomerID"))
    )


class SalesKpis(NamedTuple):
    by_rep: DataFrame
    by_product: DataFrame
    by_customer: DataFrame


def sales_kpis(orders, reps, details, products, customers, start=None, end=None, sales_rep_id=None, *, as_of) -> SalesKpis:
    """The three KPI result sets over one range; the rep filter applies to the first only."""
    start, end = default_range(start, end, as_of, months_back=DEFAULT_MONTHS_BACK)
    return SalesKpis(
        sales_by_rep(orders, reps, start, end, sales_rep_id),
        sales_by_product(details, products, orders, start, end),
        sales_by_customer(customers, orders, start, end),
    )


def monthly_sales_by_rep(orders) -> DataFrame:
    """Orders and revenue per raw rep id (NULL its own group) and calendar month."""
    return orders.groupBy("SalesRepID", month_start(F.col("OrderDate")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), _money_sum("TotalAmount").alias("revenue")
    )


def rep_ranking_monthly(orders, reps, top: int = 3) -> DataFrame:
    """The top reps by revenue per month; ties share a rank and the next rank skips."""
    known = orders.join(reps.select("SalesRepID"), "SalesRepID", "left_semi")
    per_month = (
        known.groupBy(month_start(F.col("OrderDate")).alias("month"), "SalesRepID")
        .agg(_money_sum("TotalAmount").alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc())
    return (
        per_month.withColumn("rank", F.rank().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("month", "SalesRepID", "revenue", "rank")
    )


def running_revenue_ytd(orders) -> DataFrame:
    """Daily revenue per rep and its running total from 1 January of the same year."""
    daily = (
        orders.filter(F.col("SalesRepID").isNotNull())
        .groupBy("SalesRepID", F.col("OrderDate").cast("date").alias("day"))
        .agg(F.coalesce(_money_sum("TotalAmount"), F.lit(0).cast("decimal(38,6)")).alias("daily_revenue"))
    )
    w = (
        Window.partitionBy("SalesRepID", F.year("day"))
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("ytd_revenue", F.sum("daily_revenue").over(w).cast("decimal(38,6)"))


def moving_average_daily_revenue(orders, window_days: int = 7) -> DataFrame:
    """Daily company revenue over every calendar day, with a trailing moving average.

    Days are generated from the first to the last order date. After the
    daily aggregate there is one row per calendar day, so the trailing window
    runs over a table bounded by the length of the history, not by the number
    of orders.
    """
    # One row per day: checkpointed so the bounds and the join do not re-read the orders.
    daily = materialize(
        orders.groupBy(F.col("OrderDate").cast("date").alias("day")).agg(
            F.sum("TotalAmount").cast("decimal(38,6)").alias("amount")
        )
    )
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(daily, "day", "left").withColumn(
        "revenue", F.coalesce(F.col("amount"), F.lit(0).cast("decimal(38,6)"))
    )
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_no).rangeBetween(-(window_days - 1), 0)
    total = F.sum("revenue").over(w)
    return filled.select(
        "day",
        "revenue",
        trunc_quotient(total, F.lit(window_days)).alias("avg_7d"),
    )


def year_over_year_sales(orders) -> DataFrame:
    """Monthly revenue next to the same month one year earlier, with growth in percent."""
    # One row per month: checkpointed so the self-join does not re-read the orders.
    monthly = materialize(
        orders.groupBy(month_start(F.col("OrderDate")).alias("month")).agg(_money_sum("TotalAmount").alias("revenue"))
    )
    prior = monthly.select(F.add_months("month", 12).alias("month"), F.col("revenue").alias("prior_revenue"))
    joined = monthly.join(prior, "month", "left")
    growth = round_quotient(
        (F.col("revenue") - F.col("prior_revenue")) * F.lit(100),
        F.nullif(F.col("prior_revenue"), F.lit(0)),
        num_scale=6,
        den_scale=6,
        out_scale=2,
    )
    return joined.select("month", "revenue", "prior_revenue", growth.cast("decimal(38,2)").alias("growth_pct"))


def category_revenue(details, products) -> DataFrame:
    """Lines, quantity and line revenue per cleaned category (trimmed, lower-cased)."""
    per_product = details.groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").alias("quantity"),
        F.sum("LineTotal").alias("revenue"),
    )
    labelled = per_product.join(products.select("ProductID", clean_label(F.col("Category")).alias("category")), "ProductID")
    return labelled.groupBy("category").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast("decimal(38,6)").alias("quantity"),
        F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
    )


def top_products_per_category(details, products, top: int = 5) -> DataFrame:
    """The highest-revenue products of each cleaned category, ties by ProductID."""
    per_product = (
        details.groupBy("ProductID")
        .agg(F.sum("LineTotal").cast("decimal(38,6)").alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    labelled = per_product.join(
        products.select("ProductID", "ProductName", clean_label(F.col("Category")).alias("category")), "ProductID"
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("ProductID"))
    return (
        labelled.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("category", "rank", "ProductID", "ProductName", "revenue")
    )


def abc_product_classification(details) -> DataFrame:
    """ABC class per product by cumulative share of line revenue (A to 80%, B to 95%).

    Products are ranked by revenue descending, ties by id; the running totals
    are computed per range partition, so no task holds every product.
    """
    per_product = (
        details.filter(F.col("ProductID").isNotNull())
        .groupBy("ProductID")
        .agg(F.sum("LineTotal").cast("decimal(38,6)").alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    ranked = running_totals(
        per_product,
        [F.col("revenue").desc(), F.col("ProductID").asc()],
        {"rank": F.lit(1).cast("bigint"), "cum": F.col("revenue")},
    )
    # cum / total <= 0.80, compared exactly as cum * 100 <= total * 80.
    cum, total = F.col("cum") * F.lit(100), F.col("cum_total")
    cls = (
        F.when(cum <= total * F.lit(80), F.lit("A"))
        .when(cum <= total * F.lit(95), F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return ranked.select("ProductID", "revenue", F.col("rank").cast("int").alias("rank"), cls.alias("class"))


def customer_rfm(orders, customers, *, as_of) -> DataFrame:
    """Recency, frequency and monetary values per customer with 1-to-5 scores.

    A value's rank is 1 plus the number of customers with a strictly worse
    value, and the score is ``1 + floor(5 * (rank - 1) / n)``; customers with
    no monetary value get no monetary score and are not counted in its ``n``.

    The customer profile is aggregated once and checkpointed. The three
    metrics are then stacked into one (metric, key) histogram, keyed so that
    a smaller key is worse, and a single distributed running total gives every
    value's count of strictly worse customers.
    """
    now = ts_lit(as_of)
    past = orders.filter((F.col("OrderDate") <= now) & F.col("CustomerID").isNotNull())
    profile = materialize(
        past.groupBy("CustomerID").agg(
            midnights_between(F.max("OrderDate"), now).cast("int").alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            _money_sum("TotalAmount").alias("monetary"),
        ).join(customers.select("CustomerID"), "CustomerID", "left_semi")
    )
    key = "decimal(38,6)"
    stacked = F.array(
        F.struct(F.lit("r").alias("metric"), (-F.col("recency_days")).cast(key).alias("key")),
        F.struct(F.lit("f").alias("metric"), F.col("frequency").cast(key).alias("key")),
        F.struct(F.lit("m").alias("metric"), F.col("monetary").cast(key).alias("key")),
    )
    long = profile.select("CustomerID", F.explode(stacked).alias("s")).select("CustomerID", "s.*").filter(
        F.col("key").isNotNull()
    )
    histogram = long.groupBy("metric", "key").agg(F.count(F.lit(1)).alias("n"))
    cumulative = running_totals(histogram, [F.col("metric").asc(), F.col("key").asc()], {"cum": F.col("n")}, grand_totals=False)
    per_metric = histogram.groupBy("metric").agg(F.sum("n").alias("metric_n"))
    # Three rows, one per metric: a bounded single-partition window and broadcast.
    starts = per_metric.withColumn(
        "before", F.coalesce(F.sum("metric_n").over(Window.orderBy("metric").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    worse = F.col("cum") - F.col("n") - F.col("before")
    scores = cumulative.join(F.broadcast(starts), "metric").select(
        "metric", "key", (F.floor(F.lit(5) * worse / F.col("metric_n")) + 1).cast("int").alias("score")
    )
    per_customer = long.join(scores, ["metric", "key"]).groupBy("CustomerID").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("score"))).alias(f"{m}_score") for m in ("r", "f", "m")]
    )
    return profile.join(per_customer, "CustomerID").select(
        "CustomerID", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def customer_cohort_retention(orders) -> DataFrame:
    """Monthly cohorts by first order month and how many order again k months later.

    After the distinct (customer, month) step each customer has at most one
    row per month, so the cohort is a window minimum over a bounded group, and
    the cohort size is the count at offset 0 (every member is active in its
    own first month): one pass over the orders, no self-join.
    """
    active = (
        orders.filter(F.col("CustomerID").isNotNull())
        .select("CustomerID", month_start(F.col("OrderDate")).alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn("cohort", F.min("month").over(Window.partitionBy("CustomerID")))
    counts = (
        with_cohort.withColumn("month_offset", F.months_between("month", "cohort").cast("int"))
        .groupBy("cohort", "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    sized = counts.withColumn(
        "cohort_size", F.max(F.when(F.col("month_offset") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    )
    return sized.select(
        "cohort",
        "month_offset",
        "cohort_size",
        "active",
        round_quotient(F.col("active"), F.col("cohort_size"), out_scale=4).cast("decimal(7,4)").alias("retention"),
    )


def rep_customer_overlap(orders) -> DataFrame:
    """Customers served by two or more reps, with the top rep and its share of orders."""
    pairs = (
        orders.filter(F.col("CustomerID").isNotNull() & F.col("SalesRepID").isNotNull())
        .groupBy("CustomerID", "SalesRepID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_customer = pairs.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("reps"),
        F.sum("n").alias("orders"),
        # Most orders first, then the smaller rep id: max of (n, -rep).
        F.max(F.struct(F.col("n"), (-F.col("SalesRepID")).alias("neg_rep"))).alias("top"),
    )
    return per_customer.filter(F.col("reps") >= 2).select(
        "CustomerID",
        "reps",
        F.col("orders").cast("bigint").alias("orders"),
        (-F.col("top.neg_rep")).alias("top_rep"),
        round_quotient(F.col("top.n"), F.col("orders"), out_scale=4).cast("decimal(7,4)").alias("top_share"),
    )


def customer_reorder_gap(orders, customers, *, as_of, factor: int = 3) -> DataFrame:
    """Known customers whose time since their last order exceeds ``factor`` times their median reorder gap.

    Gaps are days between a customer's consecutive distinct order dates (orders
    up to ``as_of``); the median is the nearest-rank median of those gaps.
    Customers need at least two order dates. After the distinct step a
    customer has one row per calendar day at most, so the per-customer
    window is bounded by the length of the history, however many orders a
    large customer places.
    """
    now = ts_lit(as_of)
    dated = orders.filter((F.col("OrderDate") <= now) & F.col("CustomerID").isNotNull())
    days = dated.groupBy("CustomerID", F.col("OrderDate").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("n_orders"))
    days = days.join(customers.select("CustomerID"), "CustomerID", "left_semi")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(Window.partitionBy("CustomerID").orderBy("day"))))
    histogram = gaps.filter(F.col("gap").isNotNull()).groupBy("CustomerID", "gap").agg(F.count(F.lit(1)).alias("n"))
    cumulative = histogram.withColumn(
        "at_or_below", F.sum("n").over(Window.partitionBy("CustomerID").orderBy("gap").rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("gaps", F.sum("n").over(Window.partitionBy("CustomerID")))
    median = cumulative.groupBy("CustomerID").agg(
        F.min(F.when(F.col("at_or_below") >= F.ceil(F.col("gaps") / 2), F.col("gap"))).cast("int").alias("median_gap_days")
    )
    profile = days.groupBy("CustomerID").agg(F.sum("n_orders").alias("orders"), F.max("day").alias("last_order_date"))
    since = F.datediff(F.to_date(now), F.col("last_order_date")).cast("int")
    overdue = (
        profile.join(median, "CustomerID")
        .withColumn("days_since_last", since)
        .filter(F.col("days_since_last") > F.col("median_gap_days") * F.lit(factor))
    )
    return lookup_join(overdue, customers.select("CustomerID", "CustomerName"), "CustomerID").select(
        "CustomerID", "CustomerName", "orders", "last_order_date", "median_gap_days", "days_since_last"
    )


def price_volume_effects(details: DataFrame, orders: DataFrame, prior: tuple, current: tuple) -> DataFrame:
    """Per product, how much of its change in revenue between two periods came from quantity and how much from price.

    A period is its first moment and the first one after it. Quantity is
    valued at the prior mean price; without sales in both periods the whole
    change counts as quantity.
    """
    when = F.col("OrderDate")
    before, now = ((when >= ts_lit(a)) & (when < ts_lit(b)) for a, b in (prior, current))
    dated = orders.filter(before | now).select("OrderID", now.alias("is_now"))
    lines = details.filter(F.col("ProductID").isNotNull() & F.col("LineTotal").isNotNull()).join(dated, "OrderID")

    def total(column: str, wanted: Column) -> Column:
        return F.coalesce(F.sum(F.when(wanted, F.col(column))), F.lit(0)).cast("decimal(38,6)")

    sums = lines.groupBy("ProductID").agg(
        total("Quantity", ~F.col("is_now")).alias("prior_quantity"),
        total("Quantity", F.col("is_now")).alias("quantity"),
        total("LineTotal", ~F.col("is_now")).alias("prior_revenue"),
        total("LineTotal", F.col("is_now")).alias("revenue"),
    )
    more, old_revenue, old_quantity = (
        unscaled(c, 6) for c in (F.col("quantity") - F.col("prior_quantity"), F.col("prior_revenue"), F.col("prior_quantity"))
    )
    cents = round_quotient(more * old_revenue, old_quantity * F.lit(10_000), out_scale=0)
    change = F.col("revenue") - F.col("prior_revenue")
    both = (F.col("quantity") > 0) & (F.col("prior_quantity") > 0)
    volume = F.when(both, (cents / F.lit(100)).cast("decimal(38,6)")).otherwise(change).cast("decimal(38,6)")
    return sums.withColumn("volume_effect", volume).withColumn("price_effect", (change - F.col("volume_effect")).cast("decimal(38,6)"))


def products_bought_together(details: DataFrame, least: int = 10) -> DataFrame:
    """Pairs of products that at least ``least`` orders hold together, with confidence both ways and lift.

    Products in fewer orders than that can be in no such pair and are left
    out before orders are paired with themselves. The products of a very large
    order are dealt into blocks, and its blocks are paired by separate tasks.
    """
    held = materialize(details.filter(F.col("ProductID").isNotNull()).select("OrderID", "ProductID").distinct())
    n_orders = held.agg(F.count_distinct("OrderID")).first()[0]
    counts = held.groupBy("ProductID").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    common = held.join(counts.select("ProductID"), "ProductID", "left_semi")
    large = common.groupBy("OrderID").agg(F.ceil(F.count(F.lit(1)) / PAIR_BLOCK).cast("int").alias("blocks")).filter("blocks > 1")
    dealt = common.join(large, "OrderID", "left").fillna(1, ["blocks"])
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("ProductID"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    one = dealt.select("OrderID", F.col("own").alias("a"), F.col("met").alias("b"), "ProductID")
    others = dealt.select("OrderID", F.col("met").alias("a"), F.col("own").alias("b"), F.col("ProductID").alias("OtherProductID"))
    pairs = one.join(others, ["OrderID", "a", "b"]).filter(F.col("ProductID") < F.col("OtherProductID")).groupBy("ProductID", "OtherProductID").agg(
        F.count(F.lit(1)).alias("orders_together")
    ).filter(F.col("orders_together") >= least)
    found = pairs.join(counts, "ProductID").join(counts.select(F.col("ProductID").alias("OtherProductID"), F.col("n").alias("other_n")), "OtherProductID")
    together, n, other_n = (F.col(c).cast("decimal(19,0)") for c in ("orders_together", "n", "other_n"))
    return found.select(
        "ProductID",
        "OtherProductID",
        "orders_together",
        round_quotient(together, n, out_scale=4).cast("decimal(7,4)").alias("confidence"),
        round_quotient(together, other_n, out_scale=4).cast("decimal(7,4)").alias("confidence_back"),
        round_quotient(together * F.lit(n_orders), n * other_n, out_scale=4).alias("lift"),
    )
