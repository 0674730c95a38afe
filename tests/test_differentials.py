"""Differentials between snapshots stored with checksums."""

import pytest
from pyspark.sql import functions as F

from orderlake.operators.changelog import state_at
from orderlake.plans import differentials
from orderlake.plans.history import snapshot_diff
from orderlake.sources.tables import Tables


@pytest.fixture()
def small_buckets(monkeypatch):
    monkeypatch.setattr(differentials, "KEY_RANGE", 16)
    monkeypatch.setattr(differentials, "BUCKETS", 64)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_only_changed_buckets_are_read(spark, sf001, scratch, small_buckets):
    base = Tables(spark, sf001).sales_orders
    ids = [r.OrderID for r in base.select("OrderID").orderBy("OrderID").limit(40).collect()]
    gone, moved, swapped = ids[0], ids[1], ids[39]
    current = (
        base.filter(F.col("OrderID") != gone)
        .withColumn("CustomerID", F.when(F.col("OrderID") == moved, F.lit(None)).otherwise(F.col("CustomerID")))
        # A value that moves into the next column of its type, which leaves a NULL behind.
        .withColumn("PromisedDeliveryDate", F.when(F.col("OrderID") == swapped, F.lit(None)).otherwise(F.col("PromisedDeliveryDate")))
    )
    differentials.store_with_checksums(base, f"{scratch}/base")
    differentials.store_with_checksums(current, f"{scratch}/current")
    expected = {(i // 16) % 64 for i in (gone, moved, swapped)}
    assert set(differentials.changed_buckets(spark, f"{scratch}/base", f"{scratch}/current")) <= expected
    diff = differentials.stored_snapshot_diff(spark, f"{scratch}/base", f"{scratch}/current")
    assert _rows(diff) == _rows(snapshot_diff(base, current)) and diff.count() >= 2
    assert "PartitionFilters: [key_bucket" in diff._jdf.queryExecution().toString()


def test_states_of_the_change_log(spark, sf001, scratch, small_buckets):
    changes = Tables(spark, sf001).order_changes
    old, new = state_at(changes, "2026-01-01"), state_at(changes, "2026-04-01")
    differentials.store_with_checksums(old, f"{scratch}/old")
    differentials.store_with_checksums(new, f"{scratch}/new")
    assert _rows(differentials.stored_snapshot_diff(spark, f"{scratch}/old", f"{scratch}/new")) == _rows(snapshot_diff(old, new))
    assert differentials.stored_snapshot_diff(spark, f"{scratch}/new", f"{scratch}/new").isEmpty()


def test_empty_snapshot(spark, sf001, scratch):
    orders = Tables(spark, sf001).sales_orders
    differentials.store_with_checksums(orders.limit(0), f"{scratch}/none")
    differentials.store_with_checksums(orders, f"{scratch}/all")
    assert differentials.stored_snapshot_diff(spark, f"{scratch}/none", f"{scratch}/all").filter("change = 'I'").count() == orders.count()
