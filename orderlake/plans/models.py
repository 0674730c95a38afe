"""Predictive jobs on the order history, built on Spark ML.

Features are plain DataFrame expressions and aggregates over the training
period only; fitting and scoring run as distributed Spark ML stages.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import DateLike, midnights_between, ts_lit, week_start
from orderlake.functions.status import LATE, delivery_status
from orderlake.operators.joins import lookup_join

RISK_FEATURES = [
    "lead_days",
    "short_lead",
    "order_hour",
    "weekday",
    "month",
    "log_amount",
    "amount_missing",
    "customer_late_rate",
    "customer_orders_log",
    "rep_late_rate",
    "known_customer",
    "rep_missing",
]

# Promises this many days or less after the order count as short.
SHORT_LEAD_DAYS = 5
# Weight, in orders, of the overall late rate in the smoothed per-entity rates.
RATE_PRIOR = 10.0


def _late_label() -> F.Column:
    return (F.col("ActualDeliveryDate") > F.col("PromisedDeliveryDate")).cast("double")


def risk_features(orders: DataFrame, customers: DataFrame, training: DataFrame, *, own_label_out: bool = False) -> DataFrame:
    """Order features plus per-customer and per-rep late rates learned from ``training`` only.

    Rates are smoothed toward the overall training rate with a prior of
    ``RATE_PRIOR`` orders. With ``own_label_out`` (for the training rows
    themselves) each row's own outcome is returned as ``label`` and taken out
    of its rates; otherwise ``label`` is NULL.
    """
    labelled = training.withColumn("label", _late_label())
    # The overall training rate is one aggregate value.
    overall = labelled.agg(F.avg("label")).first()[0]
    p = F.lit(float(overall) if overall is not None else 0.0)
    prior = F.lit(RATE_PRIOR)
    own = _late_label() if own_label_out else F.lit(None).cast("double")

    def sums(key: str) -> DataFrame:
        return labelled.filter(F.col(key).isNotNull()).groupBy(key).agg(
            F.sum("label").alias(f"_{key}_late"), F.count(F.lit(1)).cast("double").alias(f"_{key}_n")
        )

    amount = F.col("TotalAmount").cast("double")
    lead = midnights_between(F.col("OrderDate"), F.col("PromisedDeliveryDate")).cast("double")
    base = orders.select(
        "OrderID",
        "CustomerID",
        "SalesRepID",
        own.alias("_own"),
        lead.alias("lead_days"),
        (lead <= SHORT_LEAD_DAYS).cast("double").alias("short_lead"),
        F.hour("OrderDate").cast("double").alias("order_hour"),
        F.dayofweek("OrderDate").cast("double").alias("weekday"),
        F.month("OrderDate").cast("double").alias("month"),
        F.coalesce(F.signum(amount) * F.log1p(F.abs(amount)), F.lit(0.0)).alias("log_amount"),
        F.col("TotalAmount").isNull().cast("double").alias("amount_missing"),
        F.col("SalesRepID").isNull().cast("double").alias("rep_missing"),
    )
    # One row for each customer, so that the orders meet them once.
    about = customers.select("CustomerID", F.lit(1.0).alias("known_customer")).join(sums("CustomerID"), "CustomerID", "full_outer")
    joined = lookup_join(lookup_join(base, about, "CustomerID", "left"), sums("SalesRepID"), "SalesRepID", "left")

    def rate(key: str) -> F.Column:
        late = F.coalesce(F.col(f"_{key}_late"), F.lit(0.0)) - F.coalesce(F.col("_own"), F.lit(0.0))
        n = F.coalesce(F.col(f"_{key}_n"), F.lit(0.0)) - F.when(F.col("_own").isNotNull(), 1.0).otherwise(0.0)
        return (late + prior * p) / (n + prior), F.log1p(F.greatest(n, F.lit(0.0)))

    customer_rate, customer_n = rate("CustomerID")
    rep_rate, _ = rate("SalesRepID")
    return joined.select(
        "OrderID",
        "lead_days",
        "short_lead",
        "order_hour",
        "weekday",
        "month",
        "log_amount",
        "amount_missing",
        customer_rate.alias("customer_late_rate"),
        customer_n.alias("customer_orders_log"),
        rep_rate.alias("rep_late_rate"),
        F.coalesce("known_customer", F.lit(0.0)).alias("known_customer"),
        "rep_missing",
        F.col("_own").alias("label"),
    )


def late_delivery_risk_model(
    orders: DataFrame,
    customers: DataFrame,
    model_path: str,
    *,
    train_before: DateLike,
    score_from: DateLike,
    score_to: DateLike,
    seed: int = 7,
) -> DataFrame:
    """Fit a logistic regression on delivered orders dated before ``train_before`` and
    score delivered orders dated ``score_from`` to ``score_to`` (00:00, inclusive).

    The fitted pipeline and its feature list are saved under ``model_path``.
    No scored order's outcome reaches the training set or the rate features.
    """
    both = orders.filter(F.col("ActualDeliveryDate").isNotNull() & F.col("PromisedDeliveryDate").isNotNull())
    training = both.filter(F.col("OrderDate") < ts_lit(train_before))
    scored = both.filter(F.col("OrderDate").between(ts_lit(score_from), ts_lit(score_to)))
    train_set = risk_features(training, customers, training, own_label_out=True)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )
    model = pipeline.fit(train_set)
    model.write().save(f"{model_path}/pipeline")
    spark = orders.sparkSession
    spark.createDataFrame([(json.dumps({"features": RISK_FEATURES, "seed": seed}),)], "spec string").coalesce(1).write.text(
        f"{model_path}/features"
    )
    scored_features = risk_features(scored, customers, training)
    predictions = PipelineModel.load(f"{model_path}/pipeline").transform(scored_features)
    return predictions.select("OrderID", vector_to_array("probability")[1].alias("p_late"))


def product_demand_forecast(details: DataFrame, orders: DataFrame, *, as_of: DateLike, history_weeks: int = 26, horizon_weeks: int = 4) -> DataFrame:
    """Weekly ordered quantity per product for the next ``horizon_weeks`` weeks.

    A least-squares line is fitted per product over the last ``history_weeks``
    whole weeks (Monday start), weeks without orders counting as zero; the
    fit uses only sums per product, so it is a plain aggregate. Forecasts
    below zero are cut to zero.
    """
    this_week = week_start(ts_lit(as_of))
    first_week = F.date_sub(this_week, 7 * history_weeks)
    week = week_start(F.col("OrderDate"))
    in_history = (F.col("OrderDate") >= first_week.cast("timestamp_ntz")) & (F.col("OrderDate") < this_week.cast("timestamp_ntz"))
    lines = details.filter(F.col("ProductID").isNotNull()).join(
        orders.filter(in_history).select("OrderID", week.alias("week")), "OrderID"
    )
    t = (F.datediff(F.col("week"), first_week) / 7).cast("double")
    per_product = lines.groupBy("ProductID").agg(
        F.sum(F.col("Quantity").cast("double")).alias("sy"),
        F.sum(t * F.col("Quantity").cast("double")).alias("sty"),
    )
    n = float(history_weeks)
    mean_t = (n - 1) / 2
    var_t = sum((i - mean_t) ** 2 for i in range(history_weeks))
    slope = (F.col("sty") - F.lit(mean_t) * F.col("sy")) / F.lit(var_t)
    mean_y = F.col("sy") / F.lit(n)
    horizon = F.sequence(F.lit(1), F.lit(horizon_weeks))
    return per_product.select("ProductID", mean_y.alias("mean_y"), slope.alias("slope"), F.explode(horizon).alias("h")).select(
        "ProductID",
        F.date_add(this_week, (F.col("h") - 1) * 7).alias("week_start"),
        F.col("h").alias("weeks_ahead"),
        F.greatest(F.lit(0.0), F.col("mean_y") + F.col("slope") * (F.lit(n - 1 - mean_t) + F.col("h"))).alias(
            "forecast_quantity"
        ),
    )


SEGMENT_FEATURES = ["log_orders", "log_spend", "recency_days", "late_rate"]


def customer_segments_kmeans(orders: DataFrame, customers: DataFrame, *, as_of: DateLike, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of known customers by frequency, spend, recency and lateness."""
    now = ts_lit(as_of)
    past = orders.filter((F.col("OrderDate") <= now) & F.col("CustomerID").isNotNull())
    status = delivery_status(F.col("PromisedDeliveryDate"), F.col("ActualDeliveryDate"), now)
    profile = past.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("TotalAmount"), F.lit(0)).cast("double").alias("spend"),
        midnights_between(F.max("OrderDate"), now).cast("double").alias("recency_days"),
        F.avg((status == LATE).cast("double")).alias("late_rate"),
    ).join(customers.select("CustomerID"), "CustomerID", "left_semi")
    feats = profile.select(
        "*",
        F.log1p("orders").alias("log_orders"),
        (F.signum("spend") * F.log1p(F.abs("spend"))).alias("log_spend"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "CustomerID", F.col("segment").cast("int").alias("segment"), "orders", "spend", "recency_days", "late_rate"
    )


def roc_auc(scores: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``p_late`` against ``label`` (for model checks)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    joined = scores.join(labels, "OrderID").select(F.col("p_late").alias("rawPrediction"), F.col("label").cast("double"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(joined)

