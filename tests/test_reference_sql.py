"""Every report with reference SQL matches DuckDB over the sf0.01 tables and the odd-rows tables."""

import pytest

from compare import compare, duck
from orderlake import runs
from orderlake.plans.sql import reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, sf001, con, name):
    ok, msg = compare(getattr(runs, name)(spark, sf001), con, SQL[name])
    assert ok, msg


@pytest.fixture(scope="module")
def odd_con(data_dir):
    return duck(f"{data_dir}/odd")


@pytest.mark.parametrize("name", sorted(SQL))
def test_odd_rows_match_reference(spark, data_dir, odd_con, name):
    ok, msg = compare(getattr(runs, name)(spark, f"{data_dir}/odd"), odd_con, SQL[name])
    assert ok, msg


ZONE_SENSITIVE = ["otd_detail", "audit_sessions", "audit_activity_daily", "audit_window_counts_stream",
                  "moving_average_daily_revenue", "weekday_weekend_revenue", "order_history_versions"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_do_not_depend_on_session_zone(spark, sf001, con, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ok, msg = compare(getattr(runs, name)(spark, sf001), con, SQL[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ok, msg
