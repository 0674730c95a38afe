"""Loads into targets kept in buckets of their keys."""

import pytest

from orderlake.operators.buckets import append_to_buckets, bucketed_table, not_in_buckets
from orderlake.operators.loads import KeyCheckError

KEY = ["doc", "line"]


@pytest.mark.parametrize("partitions", ["4", "50"])  # fewer and more than there are buckets
def test_stored_rows_are_not_shuffled(spark, scratch, partitions):
    settings = {"spark.sql.shuffle.partitions": partitions, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    rows = spark.range(1000).selectExpr("id div 3 AS doc", "cast(id % 3 AS int) AS line", "id AS value")
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        table = bucketed_table(spark, f"{scratch}/it's", rows.schema, KEY, 8)
        append_to_buckets(rows.filter("value < 700"), table, f"{scratch}/run1", KEY, 8)
        new = not_in_buckets(rows, table, KEY)
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
        append_to_buckets(new, table, f"{scratch}/run2", KEY, 8)
        spark.sql(f"DROP TABLE {table}")  # another session starts without the name; the files stay
        assert bucketed_table(spark, f"{scratch}/it's", rows.schema, KEY, 8) == table
        assert sorted(r.value for r in spark.table(table).collect()) == list(range(1000))
        assert not_in_buckets(rows, table, KEY).isEmpty()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_repeated_key_leaves_the_target_alone(spark, scratch):
    rows = spark.sql("SELECT 1L AS doc, 1 AS line, 5L AS value UNION ALL SELECT 1L, 1, 6L")
    table = bucketed_table(spark, f"{scratch}/target", rows.schema, KEY, 4)
    with pytest.raises(KeyCheckError):
        append_to_buckets(rows, table, f"{scratch}/run", KEY, 4)
    assert spark.table(table).isEmpty()
