"""Permission rules on a small catalog made up for the tests (role names and logins are invented)."""

import datetime as dt

from orderlake.plans import access
from orderlake.sources.schemas import ACCESS_AUDIT, DB_OBJECTS, PERMISSION_GRANTS, ROLE_MEMBERS

GRANTS = [
    ("ReadOnly", "GRANT", "SELECT", "dbo", None),
    ("ReadOnly", "DENY", "INSERT", "dbo", None),
    ("ReadOnly", "DENY", "UPDATE", "dbo", None),
    ("ReadOnly", "DENY", "DELETE", "dbo", None),
    ("Reporting", "GRANT", "SELECT", "dbo", None),
    ("Reporting", "GRANT", "EXECUTE", "dbo", "report"),
    ("Admin", "GRANT", "CONTROL", "dbo", None),
]
OBJECTS = [("dbo", "orders"), ("dbo", "report"), ("audit", "log")]
MEMBERS = [("ann", "ReadOnly"), ("bob", "Admin"), ("cy", "Admin"), ("cy", "ReadOnly"), ("dee", "Reporting"), ("eve", "Nobody")]


def frames(spark):
    return (
        spark.createDataFrame(MEMBERS, ROLE_MEMBERS),
        spark.createDataFrame(GRANTS, PERMISSION_GRANTS),
        spark.createDataFrame(OBJECTS, DB_OBJECTS),
    )


def allowed(spark):
    rows = access.effective_permissions(*frames(spark)).collect()
    return {(r.Username, r.ObjectName, r.Action): r.Allowed for r in rows}


def test_grid_is_complete(spark):
    got = allowed(spark)
    assert len(got) == 5 * 3 * 5


def test_rules(spark):
    got = allowed(spark)
    assert got[("ann", "orders", "SELECT")] and not got[("ann", "orders", "INSERT")]
    assert not got[("ann", "orders", "EXECUTE")]
    assert all(got[("bob", o, a)] for o in ("orders", "report") for a in access.ACTIONS)
    assert not any(got[("bob", "log", a)] for a in access.ACTIONS)
    cy = {a for a in access.ACTIONS if got[("cy", "orders", a)]}
    assert cy == {"SELECT", "EXECUTE"}
    assert got[("dee", "report", "EXECUTE")] and not got[("dee", "orders", "EXECUTE")]
    assert not any(v for (u, _, _), v in got.items() if u == "eve")


def test_object_access_list_counts(spark):
    rows = {(r.ObjectName, r.Action): (r.users_allowed, r.users_denied) for r in access.object_access_list(*frames(spark)).collect()}
    assert rows[("orders", "SELECT")] == (4, 0)
    assert rows[("orders", "INSERT")] == (1, 1)
    assert rows[("log", "SELECT")] == (0, 0)


def test_denied_attempts_match_logins_ignoring_case(spark):
    members, grants, _ = frames(spark)
    t = dt.datetime(2026, 6, 1, 9)
    audit = spark.createDataFrame(
        [
            (1, "ANN", "db", "dbo", "orders", "select", t, None, None),
            (2, "ann", "db", "dbo", "orders", "INSERT", t, None, None),
            (3, "zed", "db", "dbo", "orders", "SELECT", t, None, None),
            (4, "Bob", "db", "dbo", "elsewhere", "DELETE", t, None, None),
            (5, "ann", "db", "dbo", None, "DELETE", t, None, None),
            (6, "ann", "db", "dbo", "orders", "ALTER", t, None, None),
        ],
        ACCESS_AUDIT,
    )
    got = sorted((r.AuditID, r.Action) for r in access.denied_access_attempts(audit, members, grants).collect())
    assert got == [(2, "INSERT"), (3, "SELECT")]


def test_many_objects(spark):
    members, grants, _ = frames(spark)
    objects = spark.range(10_050).selectExpr("'dbo' AS SchemaName", "concat('t', id) AS ObjectName")
    got = access.effective_permissions(members.where("Username = 'ann'"), grants, objects)
    assert got.groupBy("Action", "Allowed").count().where("Allowed").collect() == [("SELECT", True, 10_050)]
