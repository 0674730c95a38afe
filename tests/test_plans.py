"""Physical-plan checks: filters reach the scan, no Python UDF in the report plans."""

from orderlake import runs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(runs.otd_detail(spark, sf001))
    assert "PushedFilters" in plan and "OrderDate" in plan.split("PushedFilters")[1][:400]


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_no_run_uses_python_per_row(spark, sf001):
    import inspect

    names = [
        n for n, fn in inspect.getmembers(runs, inspect.isfunction)
        if fn.__module__ == runs.__name__ and not n.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "root"]
    ]
    for name in names:
        plan = plan_of(getattr(runs, name)(spark, sf001))
        assert not any(op in plan for op in PYTHON_OPERATORS), name


def test_columns_are_pruned(spark, sf001):
    plan = plan_of(runs.monthly_sales_by_rep(spark, sf001))
    assert "ReadSchema: struct<SalesRepID:bigint,OrderDate:timestamp_ntz,TotalAmount:decimal(19,6)>" in plan


def test_audit_range_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(runs.audit_lookup_range(spark, sf001))
    pushed = plan.split("PushedFilters")[1][:300]
    assert "GreaterThanOrEqual(Timestamp" in pushed and "LessThan(Timestamp" in pushed
    days = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "day" in days and "2026-06-01" in days and "2026-06-08" in days


def test_login_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(runs.audit_lookup_user(spark, sf001))
    assert f"EqualTo(login,{runs.LOOKUP_LOGIN.lower()})" in plan.split("PushedFilters")[1][:300]


def test_fact_month_filter_prunes_partitions(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from orderlake.plans import mart
    from orderlake.sources.tables import Tables

    t = Tables(spark, sf001)
    mart.bi_mart_load(t.sales_orders, t.order_details, scratch, as_of=runs.RUN_AS_OF)
    stored = spark.read.parquet(f"{scratch}/sales_fact").filter(F.col(mart.FACT_PARTITION) == 202606)
    plan = plan_of(stored)
    assert "PartitionFilters: [isnotnull(OrderMonthKey" in plan and "= 202606" in plan
    assert stored.count() == mart.read_fact(spark, f"{scratch}/sales_fact").filter(F.col("OrderDateKey") >= 20260601).filter(F.col("OrderDateKey") < 20260701).count()
