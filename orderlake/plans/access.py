"""Access analytics: effective permissions from roles and grants, and audit-log reports.

Permission rule: a grant row covers an object when its schema is equal and
its object is NULL (the whole schema) or equal; it covers an action when its
action is equal or ``CONTROL``. An action is allowed when some role of the
user has a covering GRANT and none has a covering DENY. Names in grants
compare exactly; logins in the audit log compare ignoring case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.dates import DateLike, date_lit, ts_lit
from orderlake.operators.joins import broadcast_if_small
from orderlake.operators.loads import max_id, table_exists, with_ordered_ids
from orderlake.operators.sessions import sessionize
from orderlake.sources.schemas import ACCESS_AUDIT
from orderlake.sources.workspace import materialize

# The actions a permission can allow; CONTROL implies all of them.
ACTIONS = ("SELECT", "INSERT", "UPDATE", "DELETE", "EXECUTE")
WRITE_ACTIONS = ("INSERT", "UPDATE", "DELETE")

# The stored audit table: the audit columns, the lower-cased login and the day partition.
STORED_AUDIT = T.StructType([*ACCESS_AUDIT.fields, T.StructField("login", T.StringType()), T.StructField("day", T.DateType())])


def role_action_grants(grants: DataFrame) -> DataFrame:
    """Grant rows with CONTROL expanded to every action, repeated rows removed."""
    actions = F.array(*[F.lit(a) for a in ACTIONS])
    expanded = F.when(F.col("Action") == "CONTROL", actions).otherwise(F.array(F.col("Action")))
    return grants.select(
        "RoleName", "Effect", F.explode(expanded).alias("Action"), "SchemaName", "ObjectName"
    ).distinct()


def _role_object_rights(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Per role, object and action: whether a GRANT and whether a DENY covers it."""
    g = role_action_grants(grants).alias("g")
    o = objects.alias("o")
    cover = (F.col("g.SchemaName") == F.col("o.SchemaName")) & (
        F.col("g.ObjectName").isNull() | (F.col("g.ObjectName") == F.col("o.ObjectName"))
    )
    covered = g.join(o, cover)
    return covered.groupBy("g.RoleName", "o.SchemaName", "o.ObjectName", "g.Action").agg(
        F.max(F.col("g.Effect") == "GRANT").alias("granted"),
        F.max(F.col("g.Effect") == "DENY").alias("denied"),
    )


def _role_sets(members: DataFrame) -> DataFrame:
    """Each user with the set of roles that the user holds."""
    return members.groupBy("Username").agg(F.array_sort(F.collect_set("RoleName")).alias("roles"))


def _role_set_rights(role_sets: DataFrame, grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Per distinct set of roles, object and action that some grant covers: ``granted`` and ``denied`` over all its roles."""
    return (
        role_sets.select("roles").distinct().select("roles", F.explode("roles").alias("RoleName"))
        .join(_role_object_rights(grants, objects), "RoleName")
        .groupBy("roles", "SchemaName", "ObjectName", "Action")
        .agg(F.max("granted").alias("granted"), F.max("denied").alias("denied"))
    )


def _object_actions(objects: DataFrame) -> DataFrame:
    actions = F.explode(F.array(*[F.lit(a) for a in ACTIONS])).alias("Action")
    return objects.select("SchemaName", "ObjectName").distinct().select("SchemaName", "ObjectName", actions)


def permission_flags(members: DataFrame, grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Per distinct user, object and action: ``granted`` and ``denied`` over all the user's roles.

    Many users hold the same roles, so the grid of objects and actions is
    worked out once for each distinct set of roles and then given to its users.
    """
    holders = _role_sets(members)
    key = ["roles", "SchemaName", "ObjectName", "Action"]
    grid = holders.select("roles").distinct().crossJoin(_object_actions(objects))
    grid = grid.join(_role_set_rights(holders, grants, objects), key, "left").select(
        *key, *[F.coalesce(c, F.lit(False)).alias(c) for c in ("granted", "denied")]
    )
    return holders.join(grid, "roles").drop("roles")


def effective_permissions(members: DataFrame, grants: DataFrame, objects: DataFrame) -> DataFrame:
    """``Allowed`` per user, object and action."""
    flags = permission_flags(members, grants, objects)
    return flags.select(
        "Username", "SchemaName", "ObjectName", "Action", (F.col("granted") & ~F.col("denied")).alias("Allowed")
    )


def object_access_list(members: DataFrame, grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Per object and action: users allowed, and users with a grant blocked only by a deny.

    Counted over sets of roles weighted by their users, so the work does not
    grow with users times objects.
    """
    holders = _role_sets(members)
    users = holders.groupBy("roles").agg(F.count(F.lit(1)).alias("users"))
    key = ["SchemaName", "ObjectName", "Action"]
    counts = _role_set_rights(holders, grants, objects).filter("granted").join(users, "roles").groupBy(*key).agg(
        F.sum(F.when(F.col("denied"), 0).otherwise(F.col("users"))).alias("users_allowed"),
        F.sum(F.when(F.col("denied"), F.col("users")).otherwise(0)).alias("users_denied"),
    )
    return _object_actions(objects).join(counts, key, "left").fillna(0, ["users_allowed", "users_denied"])


def denied_access_attempts(audit: DataFrame, members: DataFrame, grants: DataFrame) -> DataFrame:
    """Audit events whose action the user's roles do not allow on that object.

    Each distinct (login, schema, object, action) seen in the log is checked
    once against the user's covering grants, then the events are matched to
    those decisions, so heavy service accounts cost one decision per object.
    """
    events = audit.filter(F.upper("Action").isin(*ACTIONS) & F.col("ObjectName").isNotNull()).select(
        "AuditID",
        "Username",
        "SchemaName",
        "ObjectName",
        F.upper("Action").alias("Action"),
        "Timestamp",
        F.lower("Username").alias("login"),
    )
    accesses = events.select("login", "SchemaName", "ObjectName", "Action").distinct()
    user_grants = (
        members.select(F.lower("Username").alias("login"), "RoleName")
        .distinct()
        .join(role_action_grants(grants), "RoleName")
        .select("login", "Effect", "Action", "SchemaName", F.col("ObjectName").alias("grant_object"))
    )
    covering = accesses.join(user_grants, ["login", "SchemaName", "Action"]).filter(
        F.col("grant_object").isNull() | (F.col("grant_object") == F.col("ObjectName"))
    )
    # Checkpointed: the size check and the anti-join both read it, and it is small.
    allowed = materialize(
        covering.groupBy("login", "SchemaName", "ObjectName", "Action")
        .agg(F.max(F.col("Effect") == "GRANT").alias("g"), F.max(F.col("Effect") == "DENY").alias("d"))
        .filter(F.col("g") & ~F.col("d"))
        .select("login", "SchemaName", "ObjectName", "Action")
    )
    # The allowed combinations are few (logins x objects x actions actually used); once
    # size-checked they are broadcast, so the events are filtered without a shuffle.
    return events.join(broadcast_if_small(allowed), ["login", "SchemaName", "ObjectName", "Action"], "left_anti").select(
        "AuditID", "Username", "SchemaName", "ObjectName", "Action", "Timestamp"
    )


def store_audit(events: DataFrame, path: str) -> None:
    """Add events to the stored audit table, laid out for its two lookups.

    It has a partition for each day, and within it the events lie by
    lower-cased ``login``, with a Bloom filter for each row group. A range of
    days therefore opens only their files, and a login only the row groups that
    may hold it.
    """
    rows = events.select(*ACCESS_AUDIT.fieldNames(), F.lower("Username").alias("login"), F.col("Timestamp").cast("date").alias("day"))
    placed = rows.repartitionByRange("day", "login", "AuditID").sortWithinPartitions("day", "login", "AuditID")
    placed.write.mode("append").partitionBy("day").option("parquet.bloom.filter.enabled#login", "true").parquet(path)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """The stored audit table with its ``login`` and ``day``."""
    return spark.read.schema(STORED_AUDIT).parquet(path)


def audit_lookup_user(stored: DataFrame, username: str) -> DataFrame:
    """Events of one login in the stored audit table, compared ignoring case."""
    return stored.filter(F.col("login") == F.lower(F.lit(username))).select(*ACCESS_AUDIT.fieldNames())


def audit_lookup_range(stored: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Events with ``start <= Timestamp < end`` in the stored audit table."""
    days = F.col("day").between(date_lit(start), date_lit(end))
    return stored.filter(days & (F.col("Timestamp") >= ts_lit(start)) & (F.col("Timestamp") < ts_lit(end))).select(*ACCESS_AUDIT.fieldNames())


def audit_activity_daily(audit: DataFrame) -> DataFrame:
    """Events and distinct objects per day, lower-cased login and upper-cased action."""
    return (
        audit.filter(F.col("Timestamp").isNotNull())
        .groupBy(
            F.col("Timestamp").cast("date").alias("day"),
            F.lower("Username").alias("Username"),
            F.upper("Action").alias("Action"),
        )
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("SchemaName", "ObjectName").alias("objects"),
        )
    )


def _login_activity(audit: DataFrame, as_of: DateLike | None = None) -> DataFrame:
    rows = audit.select(F.lower("Username").alias("login"), "Timestamp")
    last = F.col("Timestamp") if as_of is None else F.when(F.col("Timestamp") <= ts_lit(as_of), F.col("Timestamp"))
    return rows.groupBy("login").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("Timestamp").alias("first_seen"),
        F.max(last).alias("last_seen"),
    )


def unmapped_audit_users(audit: DataFrame, members: DataFrame) -> DataFrame:
    """Logins in the audit log that hold no role."""
    known = members.select(F.lower("Username").alias("login"))
    return (
        _login_activity(audit)
        .join(known, "login", "left_anti")
        .select(F.col("login").alias("Username"), "events", "first_seen", "last_seen")
    )


def dormant_privileged_users(
    members: DataFrame, grants: DataFrame, objects: DataFrame, audit: DataFrame, *, as_of: DateLike, days: int = 90
) -> DataFrame:
    """Users allowed to change data who have not touched the database for ``days`` days."""
    holders = _role_sets(members)
    writing = (
        _role_set_rights(holders, grants, objects)
        .filter(F.col("Action").isin(*WRITE_ACTIONS) & F.col("granted") & ~F.col("denied"))
        .groupBy("roles")
        .agg(F.count_distinct("SchemaName", "ObjectName").alias("write_objects"))
    )
    writers = holders.join(writing, "roles").select("Username", "write_objects")
    seen = _login_activity(audit, as_of).select("login", "last_seen")
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    joined = writers.join(seen, F.lower(writers["Username"]) == seen["login"], "left")
    return joined.filter(F.col("last_seen").isNull() | (F.col("last_seen") <= cutoff)).select(
        "Username", "write_objects", "last_seen"
    )


def audit_duplicate_events(audit: DataFrame) -> DataFrame:
    """Groups of events equal in every column but AuditID (NULL equal to NULL)."""
    others = [c for c in audit.columns if c != "AuditID"]
    return (
        audit.groupBy(*others)
        .agg(F.min("AuditID").alias("AuditID"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("AuditID", "copies")
    )


def audit_sessions(audit: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per login: a gap longer than ``gap_minutes`` starts a new one."""
    events = audit.filter(F.col("Timestamp").isNotNull()).withColumn("Username", F.lower("Username"))
    tagged = sessionize(events, "Username", "Timestamp", gap_minutes * 60)
    return tagged.groupBy("Username", "session_start").agg(
        F.max("Timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("SchemaName", "ObjectName").alias("objects"),
    )


def audit_append(events: DataFrame, audit_path: str, run_folder: str, *, as_of: DateLike) -> DataFrame:
    """Append access events to the stored audit table; return the appended rows.

    A missing Timestamp becomes ``as_of``; each event gets a new AuditID above
    the largest stored one, with no gaps, numbered in the order of its columns.
    Events logged twice stay two rows.
    """
    spark = events.sparkSession
    start_after = max_id(read_audit(spark, audit_path), "AuditID") if table_exists(spark, audit_path) else 0
    fields = [f.name for f in ACCESS_AUDIT.fields if f.name != "AuditID"]
    filled = events.select(
        *[F.coalesce(F.col(c), ts_lit(as_of)).alias(c) if c == "Timestamp" else F.col(c) for c in fields]
    )
    numbered = with_ordered_ids(filled, "AuditID", start_after, fields, f"{run_folder}/numbered").select(*ACCESS_AUDIT.fieldNames())
    store_audit(numbered, audit_path)
    return numbered


# Working hours of the business day; access outside them, or at weekends, is reported.
WORKDAY_START_HOUR = 7
WORKDAY_END_HOUR = 19


def after_hours_access(audit: DataFrame) -> DataFrame:
    """Access outside working hours or at weekends, per lower-cased login and day.

    ``events`` counts such audit rows; ``objects`` counts distinct non-NULL
    (schema, object) pairs; ``writes`` counts INSERT, UPDATE and DELETE among
    them (action compared upper-cased).
    """
    ts = F.col("Timestamp")
    outside = (F.hour(ts) < WORKDAY_START_HOUR) | (F.hour(ts) >= WORKDAY_END_HOUR) | F.dayofweek(ts).isin(1, 7)
    rows = audit.filter(ts.isNotNull() & outside)
    return rows.groupBy(F.lower("Username").alias("Username"), ts.cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("SchemaName", "ObjectName").alias("objects"),
        F.count(F.when(F.upper("Action").isin(*WRITE_ACTIONS), 1)).alias("writes"),
    )


def grant_usage_review(grants: DataFrame, members: DataFrame, audit: DataFrame, *, as_of: DateLike, days: int = 90) -> DataFrame:
    """How the members of a role used each of its grants in the last ``days`` days; unused grants show 0, 0 and NULL.

    The log is first reduced to one row per login, object and action, so busy
    accounts cost no more than others in the joins.
    """
    key = ["RoleName", "Action", "SchemaName", "ObjectName"]
    recent = (F.col("Timestamp") > ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("Timestamp") <= ts_lit(as_of))
    used = audit.filter(recent & F.col("Action").isNotNull()).groupBy(
        F.lower("Username").alias("login"), "SchemaName", F.col("ObjectName").alias("used_object"), F.upper("Action").alias("used_action")
    ).agg(F.count(F.lit(1)).alias("n"), F.max("Timestamp").alias("last"))
    holders = members.select("RoleName", F.lower("Username").alias("login")).distinct()
    by_role = used.join(holders, "login").alias("u")
    granted = grants.filter(F.col("Effect") == "GRANT").select(*key).distinct().alias("g")
    covered = (
        (F.col("g.RoleName") == F.col("u.RoleName"))
        & (F.col("g.SchemaName") == F.col("u.SchemaName"))
        & (F.col("g.ObjectName").isNull() | (F.col("g.ObjectName") == F.col("used_object")))
        & ((F.col("g.Action") == "CONTROL") | (F.col("g.Action") == F.col("used_action")))
    )
    usage = granted.join(by_role, covered, "left").groupBy(*[f"g.{c}" for c in key]).agg(
        F.count_distinct("login").alias("active_members"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("events"),
        F.max("last").alias("last_used"),
    )
    per_role = holders.groupBy("RoleName").agg(F.count(F.lit(1)).alias("members"))
    return usage.join(per_role, "RoleName", "left").select(
        *key, F.coalesce("members", F.lit(0)).cast("bigint").alias("members"), "active_members", "events", "last_used"
    )


def least_privilege_roles(members: DataFrame, grants: DataFrame, objects: DataFrame, audit: DataFrame, *, as_of: DateLike, days: int = 90) -> DataFrame:
    """Per login, the smallest role that allows every right it used in the last ``days`` days.

    A right is an action on an object. The role and its size are NULL when
    nothing was used or no single role is enough. Rights are worked out per
    role and per set of roles, never for users times objects, and the log is
    first reduced to one row per login and right.
    """
    right = ["SchemaName", "ObjectName", "Action"]
    allowed = F.col("granted") & ~F.col("denied") & F.col("Action").isin(*ACTIONS)
    holders = _role_sets(members)
    held = materialize(_role_set_rights(holders, grants, objects).filter(allowed).select("roles", *right))
    recent = (F.col("Timestamp") > ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("Timestamp") <= ts_lit(as_of))
    events = audit.filter(recent).select(F.lower("Username").alias("login"), "SchemaName", "ObjectName", F.upper("Action").alias("Action")).distinct()
    used = events.join(holders.withColumn("login", F.lower("Username")), "login").join(held, ["roles", *right]).select("Username", *right)
    used = materialize(used)
    role_rights = _role_object_rights(grants, objects).filter(allowed).select("RoleName", *right)
    sizes = role_rights.groupBy("RoleName").agg(F.count(F.lit(1)).alias("role_rights"))
    n_used = used.groupBy("Username").agg(F.count(F.lit(1)).alias("rights_used"))
    covered = used.join(role_rights, right).groupBy("Username", "RoleName").agg(F.count(F.lit(1)).alias("rights_used"))
    enough = covered.join(n_used, ["Username", "rights_used"]).join(sizes, "RoleName")
    best = enough.groupBy("Username").agg(F.min(F.struct("role_rights", "RoleName")).alias("best"))
    n_held = held.groupBy("roles").agg(F.count(F.lit(1)).alias("rights_held"))
    result = holders.join(n_held, "roles", "left").join(n_used, "Username", "left").join(best, "Username", "left")
    return result.fillna(0, ["rights_held", "rights_used"]).select("Username", "rights_held", "rights_used", "best.RoleName", "best.role_rights")
