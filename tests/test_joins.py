"""The lookup join equals a plain join (skewed rows made up for the test)."""

import pytest
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup_join


@pytest.fixture(scope="module")
def skewed(spark):
    # One key holds a third of the fact rows; some keys are NULL or missing from the dimension.
    facts = spark.range(0, 30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 101 == 1, F.lit(None)).otherwise(F.col("id") % 500).alias("k"),
        F.col("id").alias("v"),
    )
    dim = spark.range(0, 400).select(F.col("id").alias("k"), (F.col("id") * 10).alias("name"))
    return facts, dim


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffled_join_equals_plain_join(skewed, how, spark):
    facts, dim = skewed
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got, want = lookup_join(facts, dim, "k", how), facts.join(dim, "k", how)
        assert got.columns == want.columns
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_rows_without_key_are_dealt_over_tasks(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        facts = spark.range(10_000).select(F.lit(None).cast("long").alias("k"), "id")
        dim = spark.range(10).select(F.col("id").alias("k"), F.lit("x").alias("name"))
        sizes = lookup_join(facts, dim, "k", "left").groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in sizes) == 10_000 and max(r["count"] for r in sizes) < 5_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_side_is_broadcast(skewed, how):
    facts, dim = skewed
    got = lookup_join(facts, dim, "k", how)
    assert "BroadcastHashJoin" in got._jdf.queryExecution().executedPlan().toString()
    want = facts.join(dim, "k", how)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
