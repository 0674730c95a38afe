"""Laws of the change-log operators over the sf0.01 change log."""

from pyspark.sql import functions as F

from orderlake.functions.dates import ts_lit
from orderlake.plans import history
from orderlake.sources.tables import Tables
from orderlake.streaming import order_state


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_diff_applied_to_base_gives_current(spark, sf001):
    changes = Tables(spark, sf001).order_changes
    base, current = history.state_at(changes, "2026-01-01"), history.state_at(changes, "2026-04-01")
    diff = history.snapshot_diff(base, current)
    assert set(r.change for r in diff.select("change").distinct().collect()) <= {"I", "U", "D"}
    assert same(history.apply_diff(base, diff), current)


def test_retention_keeps_later_restores(spark, sf001):
    changes = Tables(spark, sf001).order_changes
    base, kept = history.retention_split(changes, as_of="2026-06-30 12:00:00")
    at = "2026-06-15 00:00:00"
    restored = history.restore_as_of(base, None, kept, since="2026-05-31 11:59:59.999999", at=at)
    assert same(restored, history.state_at(changes, at))


def test_merge_twice_changes_nothing(spark, sf001):
    changes = Tables(spark, sf001).order_changes
    target = history.state_at(changes, "2026-06-01")
    batch = changes.filter(F.col("ts") > ts_lit("2026-06-01"))
    once = history.merge_order_changes(target, batch)
    assert same(history.merge_order_changes(once, batch), once)
    assert same(once, history.state_at(changes, "2030-01-01"))


def test_stream_state_equals_batch_state(spark, sf001, scratch):
    q = order_state.start_order_state(order_state.change_stream(spark, sf001), f"{scratch}/u", f"{scratch}/cp")
    q.awaitTermination()
    streamed = order_state.current_orders(spark, f"{scratch}/u")
    assert same(streamed, history.state_at(Tables(spark, sf001).order_changes, "2100-01-01"))


def test_segments_do_not_depend_on_session_zone(spark):
    from orderlake.plans.history import segment_start

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2026-03-08 02:31:59",), ("2026-01-01 23:59:59",)], "t string")
        got = [r.s for r in df.select(segment_start(F.col("t").cast("timestamp_ntz")).cast("string").alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2026-03-08 02:30:00", "2026-01-01 23:45:00"]


def test_seq_conflicts_and_sequence_issues(spark):
    import datetime as dt
    from decimal import Decimal

    from orderlake.sources.schemas import ORDER_CHANGES

    t = dt.datetime(2026, 1, 1)
    # Change rows made up for the test: a conflicting seq, a repeated copy, a clock running behind.
    rows = [
        (1, t, "I", 7, 1, 1, t, None, None, "Open", Decimal(1)),
        (1, t, "I", 7, 1, 1, t, None, None, "Open", Decimal(1)),
        (2, t + dt.timedelta(hours=2), "U", 7, 1, 1, t, None, None, "Open", Decimal(2)),
        (3, t + dt.timedelta(hours=1), "U", 7, 1, 1, t, None, None, None, None),
        (4, t, "D", 8, None, None, None, None, None, None, None),
        (5, t, "I", 9, 1, 1, t, None, None, "Open", Decimal(1)),
        (5, t, "I", 9, 1, 1, t, None, None, "Open", Decimal(9)),
        (6, t, "I", 7, 1, 1, t, None, None, "Open", Decimal(1)),
    ]
    got = sorted((r.seq, r.issue) for r in history.change_log_validation(spark.createDataFrame(rows, ORDER_CHANGES)).collect())
    assert got == [(3, "ts_behind"), (4, "delete_missing"), (5, "seq_conflict"), (6, "insert_existing"), (6, "ts_behind")]


def test_existence_is_carried_over_ranges_of_the_log(spark, sf001, monkeypatch):
    changes = Tables(spark, sf001).order_changes
    whole = history.change_log_validation(changes).collect()
    monkeypatch.setattr(history, "SEQ_BUCKET", 50)
    assert sorted(map(tuple, history.change_log_validation(changes).collect())) == sorted(map(tuple, whole))


def test_conflicting_seqs_are_split_off(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from orderlake.sources.schemas import ORDER_CHANGES

    t = dt.datetime(2026, 1, 1)
    # Change rows made up for the test: seq 2 has two different versions, seq 1 a repeated copy.
    rows = [
        (1, t, "I", 7, 1, 1, t, None, None, "Open", Decimal(1)),
        (1, t, "I", 7, 1, 1, t, None, None, "Open", Decimal(1)),
        (2, t, "U", 7, 1, 1, t, None, None, "Open", Decimal(2)),
        (2, t, "U", 7, 1, 1, t, None, None, "Open", Decimal(3)),
    ]
    clean = history.quarantine_seq_conflicts(spark.createDataFrame(rows, ORDER_CHANGES), f"{scratch}/q")
    assert sorted(r.seq for r in clean.collect()) == [1, 1]
    assert sorted(r.TotalAmount for r in spark.read.parquet(f"{scratch}/q").collect()) == [Decimal(2), Decimal(3)]


def test_snapshot_replaces_only_its_day(spark, sf001, scratch):
    orders = Tables(spark, sf001).sales_orders
    root = f"{scratch}/snapshots"
    history.snapshot_full(orders, root, as_of="2026-06-30 12:00:00")
    history.snapshot_full(orders, root, as_of="2026-06-30 18:00:00")
    history.snapshot_full(orders.limit(10), root, as_of="2026-07-01 02:00:00")
    stored = history.read_snapshots(spark, root).groupBy("snapshot").count()
    assert {r.snapshot: r["count"] for r in stored.collect()} == {"20260630": orders.count(), "20260701": 10}


def test_archive_second_run_appends_nothing(spark, sf001, scratch):
    changes = Tables(spark, sf001).order_changes
    first = history.change_log_archive(changes, f"{scratch}/archive", f"{scratch}/run1")
    assert first.count() == changes.select("seq").distinct().count()
    assert history.change_log_archive(changes, f"{scratch}/archive", f"{scratch}/run2").count() == 0


def test_conflicting_seqs_stay_out_of_the_archive(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from orderlake.sources.schemas import ORDER_CHANGES

    t = dt.datetime(2026, 1, 1)
    # Change rows made up for the test: seq 2 has two different versions.
    rows = [(seq, t, "I", seq, 1, 1, t, None, None, "Open", Decimal(amount)) for seq, amount in [(1, 1), (1, 1), (2, 2), (2, 3)]]
    history.change_log_archive(spark.createDataFrame(rows, ORDER_CHANGES), f"{scratch}/a", f"{scratch}/run")
    assert [r.seq for r in spark.read.parquet(f"{scratch}/a").collect()] == [1]


def test_unfinished_snapshot_is_not_read(spark, sf001, scratch):
    import os

    orders = Tables(spark, sf001).sales_orders.limit(10)
    history.snapshot_full(orders, f"{scratch}/s", as_of="2026-06-30 12:00:00")
    os.makedirs(f"{scratch}/s/snapshot=20260630/version=99999999999999999999/_temporary")
    os.makedirs(f"{scratch}/s/snapshot=20260701/version=99999999999999999999/_temporary")
    assert history.read_snapshots(spark, f"{scratch}/s").count() == 10


def test_interrupted_calendar_fill_is_repeated(spark, scratch):
    import os

    from orderlake.plans import mart

    os.makedirs(f"{scratch}/date_dim/_temporary")
    days = mart.ensure_date_dimension(spark, f"{scratch}/date_dim", as_of="2026-06-30").count()
    assert days > 2_000
    assert mart.ensure_date_dimension(spark, f"{scratch}/date_dim", as_of="2026-06-30").count() == days


def test_restore_picks_newest_backups_before_the_target(spark, sf001, scratch):
    changes = Tables(spark, sf001).order_changes
    full, diffs = f"{scratch}/full", f"{scratch}/diffs"
    for day in ("2026-01-01", "2026-02-01", "2026-04-01"):
        history.snapshot_full(history.state_at(changes, day), full, as_of=day)
    base = history.state_at(changes, "2026-02-01")
    for at in ("2026-02-10 06:00:00", "2026-02-20 06:00:00"):
        history.write_diff(history.snapshot_diff(base, history.state_at(changes, at)), diffs, "20260201", at)
    late = changes.filter(F.col("ts") > ts_lit("2026-02-10 06:00:00"))  # enough only from the first differential on
    for at, log in (("2026-02-15 12:00:00", late), ("2026-01-20 00:00:00", changes), ("2026-03-15 00:00:00", late)):
        assert same(history.restore_from_backups(spark, full, diffs, log, at=at), history.state_at(changes, at))


def test_unfinished_retention_leaves_the_log_whole(spark, sf001, scratch):
    import os

    changes = Tables(spark, sf001).order_changes
    history.history_retention(changes, scratch, as_of="2026-05-01")
    base, kept = history.read_history(spark, scratch)
    os.makedirs(f"{scratch}/base/version=99999999999999999999")  # a run that ended between its two writes
    assert history.read_history(spark, scratch)[1].count() == kept.count()
    history.history_retention(kept, scratch, as_of="2026-06-30", base=base)
    again, rest = history.read_history(spark, scratch)
    assert rest.count() < kept.count()
    assert same(history.merge_order_changes(again, rest), history.state_at(changes, "2100-01-01"))
