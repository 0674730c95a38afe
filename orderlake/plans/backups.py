"""The backup policy of the orders table: scheduled backups, their expiry, and what a restore needs.

Thousands of backups overlap almost entirely, so none of them is a copy. The
store holds every change once, with the time of the order's next change; a full
backup is the changes in force at its time, a differential the difference of
two such states, and a log backup the changes of its interval. A catalog lists
the backups with their row counts, which come from one pass over the changes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.dates import DateLike, day_label, midnight, to_datetime, ts_lit
from orderlake.operators.changelog import KEY
from orderlake.operators.neighbors import with_neighbors
from orderlake.plans.history import CHANGE_FIELDS, DIFF_TIME, ORDER_FIELDS, restore_as_of, snapshot_diff, snapshot_label
from orderlake.sources.schemas import ORDER_CHANGES, ORDER_PAYLOAD, TS
from orderlake.sources.workspace import materialize

DAY_MINUTES = 24 * 60
CATALOG = "kind string, taken_at timestamp_ntz, since timestamp_ntz, label string, row_count bigint"
STORED_CHANGES = T.StructType([*ORDER_CHANGES.fields, T.StructField("replaced_at", TS), T.StructField("day", T.StringType())])


@dataclass(frozen=True)
class BackupPolicy:
    """When backups are taken, in minutes after midnight or between runs, and how long they stay."""

    full_at: int = 2 * 60
    differential_every: int = 6 * 60
    log_every: int = 15
    cleanup_at: int = 3 * 60
    keep_days: int = 30

    def times(self, kind: str, after: dt.datetime, until: dt.datetime) -> list[dt.datetime]:
        """Scheduled times of a kind of backup in ``(after, until]``."""
        first, every = {"full": (self.full_at, DAY_MINUTES), "differential": (0, self.differential_every), "log": (0, self.log_every)}[kind]
        minutes = range(first, DAY_MINUTES, every)
        days = [after.date() + dt.timedelta(days=d) for d in range((until.date() - after.date()).days + 1)]
        times = [dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=m) for day in days for m in minutes]
        return [t for t in times if after < t <= until]

    def oldest_kept(self, as_of: dt.datetime) -> dt.datetime:
        """Backups taken before this time were removed by the last cleanup."""
        cleanup = dt.datetime.combine(as_of.date(), dt.time()) + dt.timedelta(minutes=self.cleanup_at)
        return cleanup - dt.timedelta(days=self.keep_days + (cleanup > as_of))

    def kept(self, started: dt.datetime, as_of: dt.datetime) -> list[tuple[str, dt.datetime, dt.datetime | None]]:
        """Kind and time of every backup kept at ``as_of``, and the earlier backup that it builds on.

        A differential builds on the latest earlier full backup, kept or not, and
        is not taken before there is one; a log backup follows the one before it.
        """
        before_start = started - dt.timedelta(microseconds=1)
        fulls = self.times("full", before_start, as_of)
        found = [("full", t, None) for t in fulls]
        found += [("differential", t, max(f for f in fulls if f < t)) for t in self.times("differential", min(fulls, default=as_of), as_of)]
        logs = self.times("log", before_start, as_of)
        found += [("log", t, previous) for previous, t in zip([started, *logs], logs, strict=False)]
        return [b for b in found if b[1] >= self.oldest_kept(as_of)]


def next_run(ts: Column, every: int, offset: int = 0) -> Column:
    """The first scheduled time at or after ``ts``: every ``every`` minutes, from ``offset`` minutes after midnight."""
    shifted = ts - F.make_dt_interval(mins=F.lit(offset))
    minutes = F.hour(shifted) * 60 + F.minute(shifted) + F.when(F.extract(F.lit("SECOND"), shifted) > 0, 1).otherwise(0)
    return midnight(shifted) + F.make_dt_interval(mins=(F.ceil(minutes / every) * every + offset).cast("int"))


def _full_counts(log: DataFrame, times: DataFrame, policy: BackupPolicy) -> DataFrame:
    """Orders that exist at each full backup: those entered before it less those deleted."""
    exists, existed = F.col("op") != "D", F.coalesce(F.col("previous.op") != "D", F.lit(False))
    steps = log.groupBy(next_run(F.col("ts"), DAY_MINUTES, policy.full_at).alias("taken_at")).agg(F.sum(exists.cast("int") - existed.cast("int")).alias("step"))
    steps = steps.unionByName(times.select("taken_at", F.lit(0).cast("bigint").alias("step"))).groupBy("taken_at").agg(F.sum("step").alias("step"))
    total = F.sum("step").over(Window.orderBy("taken_at"))  # a row for each day
    return steps.select(F.lit("full").alias("kind"), "taken_at", total.alias("row_count"))


def _differential_counts(log: DataFrame, policy: BackupPolicy) -> DataFrame:
    """Orders that differ from the latest full backup at each differential after it.

    Per order and full backup, one aggregate gives the state at the full backup
    and at every differential up to the next; only orders changed in between appear.
    """
    day = dt.timedelta(days=1)
    one = dt.datetime(2000, 1, 1) + dt.timedelta(minutes=policy.full_at)
    base = next_run(F.col("ts"), DAY_MINUTES, policy.full_at) - F.make_dt_interval(days=F.lit(1))
    row = F.struct("ts", "seq", "op", *ORDER_PAYLOAD)
    taken = [F.col("base") + F.make_dt_interval(mins=F.lit((t - one) // dt.timedelta(minutes=1))) for t in policy.times("differential", one, one + day)]
    states = log.withColumn("base", base).groupBy(KEY, "base").agg(
        F.min(F.struct("ts", "seq", "previous")).getField("previous").alias("old"),
        F.array(*[F.max(F.when(F.col("ts") <= t, row)) for t in taken]).alias("states"),
    )
    each = states.select("old", F.explode(F.arrays_zip(F.array(*taken).alias("taken_at"), F.col("states").alias("new"))).alias("at")).select("old", "at.*")
    was, now = (F.coalesce(F.col(f"{s}.op") != "D", F.lit(False)) for s in ("old", "new"))
    alike = F.lit(True)
    for p in ORDER_PAYLOAD:
        alike = alike & F.col(f"old.{p}").eqNullSafe(F.col(f"new.{p}"))
    changed = F.col("new").isNotNull() & ((was != now) | (was & now & ~alike))
    return each.filter(changed).groupBy(F.lit("differential").alias("kind"), "taken_at").agg(F.count(F.lit(1)).alias("row_count"))


def run_backup_policy(changes: DataFrame, root: str, *, started: DateLike, as_of: DateLike, policy: BackupPolicy | None = None) -> DataFrame:
    """Store the backups that the policy keeps at ``as_of``, having run since ``started``; return their catalog.

    Expired backups are in neither the catalog nor the store: it is written
    anew under ``root``, which must not exist, and a change that only they
    need is left out.
    """
    spark, policy = changes.sparkSession, policy or BackupPolicy()
    backups = policy.kept(to_datetime(started), to_datetime(as_of))
    rows = [(kind, at, since, snapshot_label(at) if kind == "full" else at.strftime(DIFF_TIME), 0) for kind, at, since in backups]
    catalog = spark.createDataFrame(rows, CATALOG)
    oldest = min([since or at for _, at, since in backups], default=to_datetime(as_of))

    distinct = materialize(changes.filter(F.col("ts") <= ts_lit(as_of)).select(*CHANGE_FIELDS).dropDuplicates(["seq"]))
    state = distinct.withColumn("state", F.struct("op", *ORDER_PAYLOAD))
    log = with_neighbors(state, KEY, ["ts", "seq"], F.col("ts").cast("date"), ["ts", "state"])
    # Checkpointed: the store and the three counts read it.
    log = materialize(log.select(*CHANGE_FIELDS, F.col("next_ts").alias("replaced_at"), F.col("prev_state").alias("previous")))

    needed = (F.col("ts") > ts_lit(oldest)) | ((F.col("op") != "D") & F.coalesce(F.col("replaced_at") > ts_lit(oldest), F.lit(True)))
    day = F.when(F.col("ts") > ts_lit(oldest), day_label(F.col("ts"))).otherwise("before")
    log.filter(needed).select(*CHANGE_FIELDS, "replaced_at", day.alias("day")).write.partitionBy("day").parquet(f"{root}/changes")

    recent = log.filter(F.col("ts") > ts_lit(oldest))
    logged = recent.groupBy(F.lit("log").alias("kind"), next_run(F.col("ts"), policy.log_every).alias("taken_at")).agg(F.count(F.lit(1)).alias("row_count"))
    counts = _full_counts(log, catalog.filter("kind = 'full'"), policy).unionByName(_differential_counts(recent, policy)).unionByName(logged)
    # A row for each backup: bounded by the schedule.
    counted = catalog.drop("row_count").join(counts, ["kind", "taken_at"], "left").fillna(0, ["row_count"])
    counted.select(*catalog.columns).coalesce(1).write.parquet(f"{root}/catalog")
    return read_catalog(spark, root)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The kept backups: ``kind``, ``taken_at``, the time ``since`` which a differential or log backup holds changes, ``label``, ``row_count``."""
    return spark.read.schema(CATALOG).parquet(f"{root}/catalog")


def read_backup(spark: SparkSession, root: str, kind: str, label: str) -> DataFrame:
    """One backup: the orders (full), the tagged differences (differential) or the change rows (log)."""
    found = read_catalog(spark, root).filter((F.col("kind") == kind) & (F.col("label") == label)).first()
    if not found:
        raise ValueError(f"no {kind} backup {label}: never taken, or expired")
    stored = spark.read.schema(STORED_CHANGES).parquet(f"{root}/changes")
    if kind == "log":
        days = [snapshot_label(found.since), snapshot_label(found.taken_at)]
        return stored.filter(F.col("day").isin(days) & (F.col("ts") > ts_lit(found.since)) & (F.col("ts") <= ts_lit(found.taken_at))).select(*CHANGE_FIELDS)

    def orders_at(at: dt.datetime) -> DataFrame:
        in_force = (F.col("ts") <= ts_lit(at)) & F.coalesce(F.col("replaced_at") > ts_lit(at), F.lit(True))
        return stored.filter(in_force & (F.col("op") != "D")).select(*ORDER_FIELDS)

    return orders_at(found.taken_at) if kind == "full" else snapshot_diff(orders_at(found.since), orders_at(found.taken_at))


def with_restore_steps(catalog: DataFrame, at: DateLike) -> DataFrame:
    """Add ``restore_step``, which numbers in order of use the backups that restore the orders as of ``at``.

    These are the latest full backup up to then, the latest differential on top
    of it, and the log backups from there to the first that reaches ``at``.
    """
    target = ts_lit(at)
    past = F.when(F.col("taken_at") <= target, F.col("taken_at"))
    everything = Window.partitionBy()  # a row for each backup
    full = F.max(F.when(F.col("kind") == "full", past)).over(everything)
    differential = F.max(F.when(F.col("kind") == "differential", past)).over(everything)
    marked = catalog.withColumn("_full", full).withColumn("_start", F.greatest("_full", F.when(differential > full, differential)))
    used = (
        F.when(F.col("kind") == "full", F.col("taken_at") == F.col("_full"))
        .when(F.col("kind") == "differential", (F.col("taken_at") == F.col("_start")) & (F.col("_start") > F.col("_full")))
        .otherwise((F.col("taken_at") > F.col("_start")) & (F.col("since") < target))
    )
    step = F.row_number().over(Window.partitionBy(used).orderBy("taken_at", "kind"))
    return marked.withColumn("restore_step", F.when(used, step)).drop("_full", "_start")


def restore_from_policy(spark: SparkSession, root: str, at: DateLike) -> DataFrame:
    """The orders as of ``at``, from the backups that :func:`with_restore_steps` names."""
    steps = with_restore_steps(read_catalog(spark, root), at).filter("restore_step IS NOT NULL").orderBy("restore_step").collect()  # within a day
    if not steps or steps[0].kind != "full":
        raise ValueError(f"no full backup up to {at}")
    base = read_backup(spark, root, "full", steps[0].label)
    diffs, logs = ([s for s in steps if s.kind == kind] for kind in ("differential", "log"))
    diff = read_backup(spark, root, "differential", diffs[0].label) if diffs else None
    since = (diffs or steps)[0].taken_at
    changes = spark.read.schema(STORED_CHANGES).parquet(f"{root}/changes").filter(F.col("day").isin(sorted({snapshot_label(t) for s in logs for t in (s.since, s.taken_at)})))
    return restore_as_of(base, diff, changes.select(*CHANGE_FIELDS), since=since, at=at)
