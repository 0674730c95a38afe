"""The backup policy against states worked out directly from the change log."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.functions.dates import ts_lit
from orderlake.plans import backups, history
from orderlake.plans.backups import BackupPolicy
from orderlake.sources.schemas import ORDER_CHANGES
from orderlake.sources.tables import Tables

STARTED, AS_OF = "2026-04-01 00:00:00", "2026-06-30 12:00:00"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def stored(spark, data_dir, tmp_path_factory):
    changes = Tables(spark, f"{data_dir}/sf0.01").order_changes
    root = str(tmp_path_factory.mktemp("policy")) + "/backups"
    backups.run_backup_policy(changes, root, started=STARTED, as_of=AS_OF)
    return changes, root


def test_schedule():
    kept = BackupPolicy().kept(dt.datetime(2026, 4, 1), dt.datetime(2026, 6, 30, 12))
    assert Counter(k for k, *_ in kept) == {"full": 30, "differential": 122, "log": 30 * 96 + 37}
    assert min(at for _, at, _ in kept) == dt.datetime(2026, 5, 31, 3)
    first = min((at, since) for kind, at, since in kept if kind == "differential")
    assert first == (dt.datetime(2026, 5, 31, 6), dt.datetime(2026, 5, 31, 2))  # its full backup has expired
    early = BackupPolicy().kept(dt.datetime(2026, 4, 1, 5), dt.datetime(2026, 4, 1, 12))
    assert {k for k, *_ in early} == {"log"}


def test_counts_equal_direct_states(spark, stored):
    changes, root = stored
    catalog = {(r.kind, r.label): r for r in backups.read_catalog(spark, root).collect()}
    for label, base, at in [("20260601", None, "2026-06-01 02:00"), ("20260630", None, "2026-06-30 02:00")]:
        state = history.state_at(changes, at)
        assert rows(backups.read_backup(spark, root, "full", label)) == rows(state)
        assert catalog["full", label].row_count == state.count()
    for label, base, at in [("20260531_060000", "2026-05-31 02:00", "2026-05-31 06:00"), ("20260615_000000", "2026-06-14 02:00", "2026-06-15"), ("20260630_120000", "2026-06-30 02:00", "2026-06-30 12:00")]:
        diff = history.snapshot_diff(history.state_at(changes, base), history.state_at(changes, at))
        assert rows(backups.read_backup(spark, root, "differential", label)) == rows(diff)
        assert catalog["differential", label].row_count == diff.count()
    per_log = Counter(r.row_count for (kind, _), r in catalog.items() if kind == "log")
    recent = changes.filter((F.col("ts") > ts_lit("2026-05-31 02:45")) & (F.col("ts") <= ts_lit(AS_OF)))
    assert sum(n * k for n, k in per_log.items()) == recent.select("seq").distinct().count()


def test_restore_chain(spark, stored):
    changes, root = stored
    steps = backups.with_restore_steps(backups.read_catalog(spark, root), "2026-06-15 13:20:00").filter("restore_step IS NOT NULL")
    labels = [(r.kind, r.label) for r in steps.orderBy("restore_step").collect()]
    assert labels == [("full", "20260615"), ("differential", "20260615_120000"), *[("log", f"20260615_{t}00") for t in ("1215", "1230", "1245", "1300", "1315", "1330")]]
    for at in ("2026-06-15 13:20:00", "2026-06-20 02:30:00", "2026-06-21 06:00:00"):
        assert rows(backups.restore_from_policy(spark, root, at)) == rows(history.state_at(changes, at))
    with pytest.raises(ValueError, match="expired"):
        backups.read_backup(spark, root, "full", "20260531")


def test_changes_at_the_moment_of_a_backup(spark, tmp_path):
    t = dt.datetime(2026, 1, 5, 2)
    # Changes made up for the test: at the very time of a backup, repeated, undone and entered again.
    log = [(1, "I", 0), (2, "U", 0), (3, "D", 0), (4, "I", 0), (5, "U", 240), (5, "U", 240), (6, "U", 241), (7, "D", 600), (8, "I", 1200), (9, "D", 1200)]
    table = [(seq, t + dt.timedelta(minutes=m), op, 1, None if op == "D" else m, None, None, None, None, None, None) for seq, op, m in log]
    backups.run_backup_policy(spark.createDataFrame(table, ORDER_CHANGES), f"{tmp_path}/b", started="2026-01-05", as_of="2026-01-06 12:00:00")
    got = {(r.kind, r.label): r.row_count for r in backups.read_catalog(spark, f"{tmp_path}/b").collect() if r.row_count}
    logs = {"20260105_020000": 4, "20260105_060000": 1, "20260105_061500": 1, "20260105_120000": 1, "20260105_220000": 2}
    assert got == {("full", "20260105"): 1, ("differential", "20260105_060000"): 1, **{("differential", f"2026010{d}"): 1 for d in ("5_120000", "5_180000", "6_000000")}, **{("log", k): n for k, n in logs.items()}}


def test_no_changes(spark, tmp_path):
    catalog = backups.run_backup_policy(spark.createDataFrame([], ORDER_CHANGES), f"{tmp_path}/b", started="2026-01-05", as_of="2026-01-06")
    assert catalog.filter("row_count != 0").count() == 0 and catalog.count() > 90
