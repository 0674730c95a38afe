"""Table history for the orders table: snapshots, differentials, a change-log
archive, point-in-time restore, retention, merge and version history.

The change log (``seq``, ``ts``, ``op`` and the order columns) is the source
of truth. Identical repeated rows share a ``seq`` and count once; the change
that decides a key's state is the one with the largest ``(ts, seq)``.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.dates import DateLike, day_label, midnight, to_date, to_datetime, ts_lit
from orderlake.operators.changelog import KEY, apply_changes, latest_changes, state_at, state_from_changes
from orderlake.operators.loads import not_yet_loaded, table_exists
from orderlake.operators.neighbors import last_before, with_neighbors
from orderlake.sources.schemas import ORDER_CHANGES, ORDER_PAYLOAD, SALES_ORDERS
from orderlake.sources.workspace import list_folders, materialize

ORDER_FIELDS = [f.name for f in SALES_ORDERS.fields]
# Width of the sequence-number ranges that split one order's changes across tasks.
SEQ_BUCKET = 65536
CHANGE_FIELDS = [f.name for f in ORDER_CHANGES.fields]
# How a differential's label writes its time.
DIFF_TIME = "%Y%m%d_%H%M%S"


def snapshot_label(as_of: DateLike) -> str:
    return to_date(as_of).strftime("%Y%m%d")


def _new_version() -> str:
    """A version name that sorts in write order."""
    return f"{time.time_ns():020d}"


def _latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest version whose write was finished."""
    names = [n for n in list_folders(spark, folder) if n.startswith("version=") and table_exists(spark, f"{folder}/{n}/_SUCCESS")]
    return max(names).split("=", 1)[1] if names else None


def snapshot_full(orders: DataFrame, root: str, *, as_of: DateLike) -> DataFrame:
    """Write today's full copy of the orders under ``snapshot=yyyymmdd``; return it read back.

    Each run adds a new version inside the day's partition and readers take
    the latest, so a second run on the same day replaces that day's copy for
    every reader while nothing already written is deleted; other days are
    untouched.
    """
    label = snapshot_label(as_of)
    orders.select(*ORDER_FIELDS).write.parquet(f"{root}/snapshot={label}/version={_new_version()}")
    return read_snapshot(orders.sparkSession, root, label)


def read_snapshot(spark: SparkSession, root: str, label: str) -> DataFrame:
    """The latest version of one day's snapshot, with its ``snapshot`` label."""
    version = _latest_version(spark, f"{root}/snapshot={label}")
    return spark.read.schema(SALES_ORDERS).parquet(f"{root}/snapshot={label}/version={version}").withColumn(
        "snapshot", F.lit(label)
    )


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every day's snapshot."""
    days = sorted(n.split("=", 1)[1] for n in list_folders(spark, root) if n.startswith("snapshot="))
    frames = [read_snapshot(spark, root, day) for day in days if _latest_version(spark, f"{root}/snapshot={day}")]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def snapshot_diff(base: DataFrame, current: DataFrame, key: str = KEY) -> DataFrame:
    """Rows inserted (I), updated (U) or deleted (D) from ``base`` to ``current``.

    Columns are compared NULL-safely; payload comes from ``current`` for I and
    U and from ``base`` for D. Applying the diff to ``base`` gives ``current``.
    """
    payload = [c for c in base.columns if c != key]
    b = base.select(key, F.struct(*payload).alias("b"))
    c = current.select(key, F.struct(*payload).alias("c"))
    joined = b.join(c, key, "full_outer")
    same = F.lit(True)
    for p in payload:
        same = same & F.col(f"b.{p}").eqNullSafe(F.col(f"c.{p}"))
    change = (
        F.when(F.col("b").isNull(), F.lit("I"))
        .when(F.col("c").isNull(), F.lit("D"))
        .when(~same, F.lit("U"))
    )
    tagged = joined.withColumn("change", change).filter(F.col("change").isNotNull())
    row = F.when(F.col("change") == "D", F.col("b")).otherwise(F.col("c"))
    return tagged.select("change", key, row.alias("r")).select("change", key, *[F.col(f"r.{p}").alias(p) for p in payload])


def write_diff(diff: DataFrame, root: str, base_label: str, at: DateLike) -> DataFrame:
    """Store the differential from a full snapshot to ``at`` under ``base=<its label>/at=<yyyymmdd_hhmmss>``; return it read back.

    Like snapshots, each write adds a version and readers take the latest.
    """
    label = to_datetime(at).strftime(DIFF_TIME)
    diff.write.parquet(f"{root}/base={base_label}/at={label}/version={_new_version()}")
    return read_diff(diff.sparkSession, root, base_label, label)


def read_diff(spark: SparkSession, root: str, base_label: str, label: str) -> DataFrame:
    """The latest version of one differential of a base snapshot."""
    folder = f"{root}/base={base_label}/at={label}"
    return spark.read.parquet(f"{folder}/version={_latest_version(spark, folder)}")


def apply_diff(base: DataFrame, diff: DataFrame, key: str = KEY) -> DataFrame:
    """``base`` with a differential applied: D and U rows replace or remove, I and U rows add."""
    payload = [c for c in base.columns if c != key]
    kept = base.join(diff.select(key), key, "left_anti")
    return kept.unionByName(diff.filter(F.col("change") != "D").select(key, *payload))


def segment_start(ts, minutes: int = 15):
    """Start of the ``minutes``-long segment aligned to midnight that holds ``ts``."""
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    offset = (F.floor(minute_of_day / minutes) * minutes).cast("int")
    return midnight(ts) + F.make_dt_interval(F.lit(0), F.lit(0), offset)


def archive_rows(changes: DataFrame, archived_seqs: DataFrame | None, minutes: int = 15) -> DataFrame:
    """Change rows not yet archived, each ``seq`` once, with their segment and day label.

    A ``seq`` whose rows differ is left out: see :func:`quarantine_seq_conflicts`.
    """
    row = F.struct(*CHANGE_FIELDS[1:])
    per_seq = changes.groupBy("seq").agg(F.min(row).alias("r"), F.max(row).alias("top"))
    fresh = per_seq.filter(F.col("r").eqNullSafe(F.col("top"))).select("seq", "r.*")
    if archived_seqs is not None:
        fresh = not_yet_loaded(fresh, archived_seqs, ["seq"])
    return fresh.select(
        *CHANGE_FIELDS,
        segment_start(F.col("ts"), minutes).alias("segment_start"),
        day_label(F.col("ts")).alias("day"),
    )


def change_log_archive(changes: DataFrame, archive_root: str, run_root: str, minutes: int = 15) -> DataFrame:
    """Append unarchived change rows to the archive, partitioned by day.

    The new rows are first written to ``run_root`` and appended from there, so
    the result does not depend on re-reading the archive it changes. Returns
    the appended rows.
    """
    spark = changes.sparkSession
    existing = _read_or_none(spark, archive_root)
    fresh = archive_rows(changes, existing, minutes)
    fresh.write.parquet(run_root)
    appended = spark.read.parquet(run_root)
    appended.write.mode("append").partitionBy("day").parquet(archive_root)
    return spark.read.parquet(run_root)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
            return None
        raise


def restore_as_of(base: DataFrame, diff: DataFrame | None, changes: DataFrame, since: DateLike, at: DateLike) -> DataFrame:
    """The orders table at ``at``: full snapshot, then its differential, then changes in ``(since, at]``.

    ``since`` is the time the differential (or, without one, the full
    snapshot) describes.
    """
    state = apply_diff(base, diff) if diff is not None else base
    later = changes.filter((F.col("ts") > ts_lit(since)) & (F.col("ts") <= ts_lit(at)))
    return apply_changes(state.select(*ORDER_FIELDS), later)


def restore_from_backups(spark: SparkSession, full_root: str, diff_root: str, changes: DataFrame, *, at: DateLike) -> DataFrame:
    """The orders table at ``at``, from the newest stored full snapshot and its newest differential that are not later.

    A snapshot names its day only, so one of the day of ``at`` itself is not
    used, and without a differential all changes since its midnight are
    applied again, which alters nothing in a snapshot taken later that day.
    """
    target = to_datetime(at)
    days = [n.split("=", 1)[1] for n in list_folders(spark, full_root) if n.startswith("snapshot=")]
    days = [d for d in days if d < snapshot_label(target) and _latest_version(spark, f"{full_root}/snapshot={d}")]
    if not days:
        raise ValueError(f"no full snapshot before the day of {target}")
    base_folder = f"{diff_root}/base={max(days)}"
    times = [n.split("=", 1)[1] for n in list_folders(spark, base_folder) if n.startswith("at=")]
    times = [t for t in times if t <= target.strftime(DIFF_TIME) and _latest_version(spark, f"{base_folder}/at={t}")]
    base = read_snapshot(spark, full_root, max(days)).drop("snapshot")
    if not times:
        return restore_as_of(base, None, changes, since=dt.datetime.strptime(max(days), "%Y%m%d"), at=target)
    diff = read_diff(spark, diff_root, max(days), max(times))
    return restore_as_of(base, diff, changes, since=dt.datetime.strptime(max(times), DIFF_TIME), at=target)


def retention_split(changes: DataFrame, *, as_of: DateLike, days: int = 30, base: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Fold changes older than ``as_of - days`` into ``base``, if any; keep the rest (each ``seq`` once)."""
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    old = changes.filter(F.col("ts") < cutoff)
    kept = changes.filter(F.col("ts") >= cutoff).dropDuplicates(["seq"])
    return state_from_changes(old) if base is None else apply_changes(base.select(*ORDER_FIELDS), old), kept


def history_retention(changes: DataFrame, root: str, *, as_of: DateLike, days: int = 30, base: DataFrame | None = None) -> DataFrame:
    """Write the new base and then the kept changes as a new version under ``root``; return the base.

    :func:`read_history` goes by the kept changes, so it drops the folded ones
    only once both writes have succeeded. The next run passes in what it returns.
    """
    version = _new_version()
    folded, kept = retention_split(changes, as_of=as_of, days=days, base=base)
    folded.write.parquet(f"{root}/base/version={version}")
    kept.write.parquet(f"{root}/changes/version={version}")
    return read_history(changes.sparkSession, root)[0]


def read_history(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The base and the later changes of the newest finished retention run."""
    version = _latest_version(spark, f"{root}/changes")
    return (
        spark.read.schema(SALES_ORDERS).parquet(f"{root}/base/version={version}"),
        spark.read.schema(ORDER_CHANGES).parquet(f"{root}/changes/version={version}"),
    )


def merge_order_changes(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a change batch into the current-state table (latest ``(ts, seq)`` wins)."""
    return apply_changes(target.select(*ORDER_FIELDS), batch)


def order_history_versions(changes: DataFrame) -> DataFrame:
    """One row per insert or update: its validity interval up to the order's next change.

    The next change is found per (order, day) with day edges carried across,
    so an order with a very long history is not sorted in one task.
    """
    # Checkpointed: the neighbour search reads the deduplicated log twice.
    distinct = materialize(changes.select(*CHANGE_FIELDS).dropDuplicates(["seq"]))
    with_next = with_neighbors(distinct, KEY, ["ts", "seq"], F.col("ts").cast("date"), ["ts"], previous=False)
    return with_next.filter(F.col("op") != "D").select(
        KEY,
        "seq",
        F.col("ts").alias("valid_from"),
        F.col("next_ts").alias("valid_to"),
        F.col("next_ts").isNull().alias("is_current"),
        *ORDER_PAYLOAD,
    )


def change_log_validation(changes: DataFrame) -> DataFrame:
    """Problems of the change log, one row per ``seq`` and issue.

    ``seq_conflict``: rows share a seq but differ. ``ts_behind``: earlier ts
    than the same order's change with the next lower seq. ``update_missing``,
    ``delete_missing``: U or D while the order does not exist by seq order;
    ``insert_existing``: I while it does.
    """
    # Identical copies agree on every column, so a seq conflicts exactly when
    # its smallest and largest rows differ: one aggregate, one shuffle.
    row = F.struct(*CHANGE_FIELDS[1:])
    # Checkpointed: conflicts and the sequence checks (two branches) all read it.
    per_seq = materialize(
        changes.groupBy("seq").agg(F.min(row).alias("r"), F.max(row).alias("top"), F.min(KEY).alias("_first_key"))
    )
    conflicts = per_seq.filter(~F.col("r").eqNullSafe(F.col("top"))).select(
        "seq", F.col("_first_key").alias(KEY), F.lit("seq_conflict").alias("issue")
    )
    ordered = per_seq.select("seq", "r.ts", "r.op", f"r.{KEY}")
    # Only inserts and deletes say whether an order exists; updates change nothing about that.
    entry = F.when(F.col("op").isin("I", "D"), F.col("op"))
    with_prev = last_before(ordered, KEY, ["seq"], F.floor(F.col("seq") / F.lit(SEQ_BUCKET)), {"_prev_ts": F.col("ts"), "_entry": entry})
    exists_before = F.coalesce(F.col("_entry") == "I", F.lit(False))
    issue = F.array(
        F.when(F.col("ts") < F.col("_prev_ts"), F.lit("ts_behind")),
        F.when((F.col("op") == "U") & ~exists_before, F.lit("update_missing")),
        F.when((F.col("op") == "D") & ~exists_before, F.lit("delete_missing")),
        F.when((F.col("op") == "I") & exists_before, F.lit("insert_existing")),
    )
    sequence = with_prev.select("seq", KEY, F.explode(issue).alias("issue")).filter(F.col("issue").isNotNull())
    return conflicts.unionByName(sequence)


def split_seq_conflicts(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split change rows into those safe to archive or apply and those whose seq conflicts.

    A seq conflicts when its rows differ in any column; all rows of such a seq
    go to the second frame, to be quarantined away from the archive.
    """
    row = F.struct(*CHANGE_FIELDS[1:])
    conflicting = (
        changes.groupBy("seq")
        .agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
        .filter(~F.col("lo").eqNullSafe(F.col("hi")))
        .select("seq")
    )
    return changes.join(conflicting, "seq", "left_anti"), changes.join(conflicting, "seq", "left_semi")


def quarantine_seq_conflicts(changes: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the rows of conflicting seqs to ``quarantine_path``; return the remaining rows."""
    clean, conflicting = split_seq_conflicts(changes)
    conflicting.select(*CHANGE_FIELDS).write.parquet(quarantine_path)
    return clean


def snapshot_diff_between(changes: DataFrame, base_at: DateLike, current_at: DateLike) -> DataFrame:
    """The differential between the states of the change log at two times.

    Both states come out of one aggregation per order (the latest change up
    to each time), so the log is scanned and shuffled once and no join is
    needed. The result equals :func:`snapshot_diff` of the two states.
    """
    row = F.struct("ts", "seq", "op", *ORDER_PAYLOAD)
    both = changes.groupBy(KEY).agg(
        F.max(F.when(F.col("ts") <= ts_lit(base_at), row)).alias("b"),
        F.max(F.when(F.col("ts") <= ts_lit(current_at), row)).alias("c"),
    )
    in_base = F.col("b").isNotNull() & (F.col("b.op") != "D")
    in_current = F.col("c").isNotNull() & (F.col("c.op") != "D")
    same = F.lit(True)
    for p in ORDER_PAYLOAD:
        same = same & F.col(f"b.{p}").eqNullSafe(F.col(f"c.{p}"))
    change = (
        F.when(~in_base & in_current, F.lit("I"))
        .when(in_base & ~in_current, F.lit("D"))
        .when(in_base & in_current & ~same, F.lit("U"))
    )
    tagged = both.withColumn("change", change).filter(F.col("change").isNotNull())
    source = F.when(F.col("change") == "D", F.col("b")).otherwise(F.col("c"))
    return tagged.select("change", KEY, source.alias("r")).select(
        "change", KEY, *[F.col(f"r.{p}").alias(p) for p in ORDER_PAYLOAD]
    )


def otd_against_first_promise(changes: DataFrame, *, as_of: DateLike) -> DataFrame:
    """Delivered orders per rep, on time by their current promise and by the first one made.

    The first promise is the earliest non-NULL one since the order was last
    entered. Both it and the current state come from aggregates per order.
    """
    log = changes.filter(F.col("ts") <= ts_lit(as_of))
    place = F.struct("ts", "seq")
    orders = log.groupBy(KEY).agg(
        F.max(F.struct("ts", "seq", "op", "SalesRepID", "PromisedDeliveryDate", "ActualDeliveryDate")).alias("now"),
        F.max(F.when(F.col("op") == "I", place)).alias("entered"),
    ).filter((F.col("now.op") != "D") & F.col("now.ActualDeliveryDate").isNotNull())
    promises = log.filter(F.col("PromisedDeliveryDate").isNotNull()).select(KEY, place.alias("place"), "PromisedDeliveryDate")
    first = (
        promises.join(orders.select(KEY, "entered"), KEY)
        .filter(F.col("entered").isNull() | (F.col("place") >= F.col("entered")))
        .groupBy(KEY)
        .agg(F.min(F.struct("place", "PromisedDeliveryDate")).alias("first"))
    )
    delivered, current, promised = F.col("now.ActualDeliveryDate"), F.col("now.PromisedDeliveryDate"), F.col("first.PromisedDeliveryDate")
    by_current, by_first = (F.coalesce(delivered <= p, F.lit(False)) for p in (current, promised))
    return orders.join(first, KEY, "left").groupBy(F.col("now.SalesRepID").alias("SalesRepID")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(current > promised).alias("postponed"),
        F.count_if(by_current).alias("on_time_current"),
        F.count_if(by_first).alias("on_time_first"),
        F.count_if(by_current & ~by_first).alias("hidden_late"),
    )


__all__ = [
    "apply_diff",
    "change_log_archive",
    "change_log_validation",
    "history_retention",
    "latest_changes",
    "merge_order_changes",
    "order_history_versions",
    "otd_against_first_promise",
    "restore_as_of",
    "restore_from_backups",
    "read_history",
    "snapshot_diff",
    "snapshot_diff_between",
    "snapshot_full",
    "read_snapshot",
    "read_snapshots",
    "read_diff",
    "split_seq_conflicts",
    "quarantine_seq_conflicts",
    "state_at",
    "write_diff",
]
