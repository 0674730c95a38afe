"""Approximate aggregates for dashboards over the whole order history.

They use Spark's mergeable sketches (quantile summaries, HyperLogLog++),
which combine map-side like any aggregate, so a hot customer or rep costs no
more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import midnights_between, month_start

# Quantile sketch accuracy: rank error at most orders / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_delivery_delay_quantiles(orders: DataFrame) -> DataFrame:
    """Per customer: exact order count and approximate quartiles and 95th percentile of delay days."""
    delivered = orders.filter(
        F.col("ActualDeliveryDate").isNotNull() & F.col("PromisedDeliveryDate").isNotNull() & F.col("CustomerID").isNotNull()
    )
    delay = midnights_between(F.col("PromisedDeliveryDate"), F.col("ActualDeliveryDate")).cast("int")
    q = F.percentile_approx(delay, [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    per_customer = delivered.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return per_customer.select(
        "CustomerID",
        "orders",
        *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(["q25", "q50", "q75", "q95"])],
    )


def approx_distinct_customers_by_rep(orders: DataFrame) -> DataFrame:
    """Estimated distinct customers per rep and calendar month."""
    rows = orders.filter(F.col("SalesRepID").isNotNull() & F.col("CustomerID").isNotNull())
    return rows.groupBy("SalesRepID", month_start(F.col("OrderDate")).alias("month")).agg(
        F.approx_count_distinct("CustomerID", DISTINCT_RSD).cast("bigint").alias("customers_est")
    )


def approx_top_products(details: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products on most order lines, with their line counts.

    Counting per product is one partially aggregated pass with one output row
    per product, so it is exact at the cost of an estimate; ``orderBy().limit``
    is a distributed top-k (each task keeps ``k`` rows).
    """
    counts = details.filter(F.col("ProductID").isNotNull()).groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("lines_est")
    )
    return counts.orderBy(F.col("lines_est").desc(), F.col("ProductID")).limit(k)
