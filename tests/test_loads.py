"""Insert-only loads: key checks, re-runs, surrogate ids (rows are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.operators.loads import KeyCheckError, with_surrogate_ids
from orderlake.plans import mart, staging
from orderlake.sources.schemas import ORDER_DETAILS, SALES_FACT, SALES_ORDERS, SOURCE_HEADERS, SOURCE_LINES, STAGED_HEADERS

D = dt.datetime
AS_OF = "2024-03-15 12:00:00"


def headers(spark, rows):
    return spark.createDataFrame([(e, e + 100, "C1", "Acme", d, None, Decimal(1), "O") for e, d in rows], SOURCE_HEADERS)


def test_header_cutoff_and_rerun(spark, scratch):
    src = headers(spark, [(1, D(2024, 3, 13, 23, 59)), (2, D(2024, 3, 14)), (3, D(2024, 4, 1))])
    path = f"{scratch}/staged_headers"
    first = staging.stage_order_headers(src, path, as_of=AS_OF)
    assert sorted(r.DocEntry for r in first.collect()) == [2, 3]
    assert first.first().ExtractedDate == D(2024, 3, 15, 12)
    second = staging.stage_order_headers(src, path, as_of=AS_OF)
    assert second.count() == 0
    assert spark.read.schema(STAGED_HEADERS).parquet(path).count() == 2


def test_repeated_header_key_fails_and_writes_nothing(spark, scratch):
    src = headers(spark, [(5, D(2024, 3, 14)), (5, D(2024, 3, 15))])
    path = f"{scratch}/staged_headers"
    with pytest.raises(KeyCheckError):
        staging.stage_order_headers(src, path, as_of=AS_OF)
    assert spark.read.schema(STAGED_HEADERS).parquet(path).count() == 0


def test_lines_follow_staged_headers(spark, scratch):
    hp, lp = f"{scratch}/h", f"{scratch}/l"
    staging.stage_order_headers(headers(spark, [(1, D(2024, 3, 14))]), hp, as_of=AS_OF)
    lines = spark.createDataFrame(
        [(1, 0, "P1", "bolt", Decimal(1), Decimal(2), Decimal(2)), (9, 0, "P2", "nut", Decimal(1), Decimal(2), Decimal(2))],
        SOURCE_LINES,
    )
    got = staging.stage_order_lines(lines, hp, lp, as_of=AS_OF).collect()
    assert [(r.DocEntry, r.ItemDescription, r.UnitPrice) for r in got] == [(1, "bolt", Decimal(2))]
    assert staging.stage_order_lines(lines, hp, lp, as_of=AS_OF).count() == 0


def test_fact_load_rules(spark, scratch):
    orders = spark.createDataFrame(
        [
            (1, 10, 3, D(2024, 2, 14), None, None, None, Decimal(50)),
            (2, 10, 3, D(2024, 2, 14, 12), None, None, None, Decimal(60)),
        ],
        SALES_ORDERS,
    )
    lines = spark.createDataFrame(
        [
            (1, 7, Decimal(1), Decimal(1), Decimal(1)),
            (2, 7, Decimal(1), Decimal(1), Decimal(1)),
            (2, 7, Decimal(2), Decimal(1), Decimal(2)),
            (2, None, Decimal(1), Decimal(1), Decimal(1)),
        ],
        ORDER_DETAILS,
    )
    fact = f"{scratch}/fact"
    first = mart.sales_fact_load(orders, lines, fact, f"{scratch}/run1", as_of=AS_OF).collect()
    assert sorted(r.FactID for r in first) == [1, 2, 3]
    assert {r.OrderID for r in first} == {2}
    assert {r.OrderDateKey for r in first} == {20240214}
    later = spark.createDataFrame([(2, 7, Decimal(5), Decimal(1), Decimal(5))], ORDER_DETAILS).unionByName(lines)
    second = mart.sales_fact_load(orders, later, fact, f"{scratch}/run2", as_of=AS_OF).collect()
    assert [(r.FactID, r.ProductKey) for r in second] == [(4, None)]


@pytest.mark.parametrize("stored", [[], [2], [3, 4, 7], [1, 2, 3, 4, 5, 6, 7, 8, 9]])
def test_stopped_fact_load_is_completed(spark, scratch, stored):
    orders = spark.createDataFrame([(i, 10, 3, D(2024, 3, 1), None, None, None, Decimal(50)) for i in (1, 2, 3)], SALES_ORDERS)
    line = (Decimal(1), None, Decimal(1))
    before = spark.createDataFrame([(1, 7, *line), (1, None, *line)], ORDER_DETAILS)
    lines = spark.createDataFrame([(1, 7, *line), (1, None, *line), *[(2, 7, *line)] * 4, (2, 7, Decimal(2), None, None), (2, None, *line), (2, None, *line), (3, 8, *line)], ORDER_DETAILS)
    fact, early = f"{scratch}/fact", "2024-03-02"
    mart.sales_fact_load(orders, before, fact, f"{scratch}/early", as_of=early)
    rows = mart.stage_fact_rows(orders, lines, fact, f"{scratch}/stopped", as_of=AS_OF)
    assert sorted(r.FactID for r in rows.collect()) == list(range(3, 12))
    mart.append_fact_rows(rows.filter(F.col("FactID").isin([2 + i for i in stored])), fact)
    added = mart.complete_fact_load(orders, lines, fact, f"{scratch}/again", as_of=AS_OF)
    assert added.count() == 9 - len(stored)
    whole = mart.read_fact(spark, fact)
    own = whole.filter(F.col("CreatedDate") == F.lit(AS_OF).cast("timestamp_ntz"))
    assert own.drop("FactID").exceptAll(rows.drop("FactID")).count() == 0 and own.count() == 9
    assert sorted(r.FactID for r in whole.collect()) == list(range(1, 12))
    assert mart.complete_fact_load(orders, lines, fact, f"{scratch}/third", as_of=AS_OF).count() == 0


def test_surrogate_ids_are_contiguous(spark, scratch):
    spark.range(0, 5000, numPartitions=7).write.parquet(f"{scratch}/rows")
    fixed = spark.read.parquet(f"{scratch}/rows")
    ids = [r.FactID for r in with_surrogate_ids(fixed, "FactID", 41).select("FactID").collect()]
    assert sorted(ids) == list(range(42, 5042))


def test_bi_mart_second_run_keeps_calendar(spark, scratch):
    orders = spark.createDataFrame([(1, 10, 3, D(2024, 3, 14), None, None, None, Decimal(1))], SALES_ORDERS)
    lines = spark.createDataFrame([(1, 7, Decimal(1), Decimal(1), Decimal(1))], ORDER_DETAILS)
    root = f"{scratch}/mart"
    assert mart.bi_mart_load(orders, lines, root, as_of=AS_OF).count() == 1
    cal_files = sorted(p.name for p in __import__("pathlib").Path(f"{root}/date_dim").glob("*.parquet"))
    assert mart.bi_mart_load(orders, lines, root, as_of="2024-03-16 12:00:00").count() == 1
    assert sorted(p.name for p in __import__("pathlib").Path(f"{root}/date_dim").glob("*.parquet")) == cal_files
    assert spark.read.schema(SALES_FACT).parquet(f"{root}/sales_fact").agg(F.max("FactID")).first()[0] == 1


def test_extract_with_repeated_keys_is_blocked(spark, scratch):
    from orderlake.plans.quality import ExtractKeyError

    src = headers(spark, [(5, D(2024, 3, 14)), (5, D(2024, 3, 15))])
    lines = spark.createDataFrame([], SOURCE_LINES)
    with pytest.raises(ExtractKeyError):
        staging.erp_extract(src, lines, f"{scratch}/h", f"{scratch}/l", as_of=AS_OF)
    assert not __import__("os").path.exists(f"{scratch}/h")


def test_fact_load_with_nothing_new(spark, scratch):
    orders = spark.createDataFrame([(1, 10, 3, D(2024, 3, 14), None, None, None, Decimal(1))], SALES_ORDERS)
    lines = spark.createDataFrame([(1, 7, Decimal(1), Decimal(1), Decimal(1))], ORDER_DETAILS)
    fact = f"{scratch}/fact"
    assert mart.sales_fact_load(orders, lines, fact, f"{scratch}/r1", as_of=AS_OF).count() == 1
    assert mart.sales_fact_load(orders, lines, fact, f"{scratch}/r2", as_of=AS_OF).count() == 0
    assert mart.read_fact(spark, fact).count() == 1


def test_staging_coverage_counts_per_day(spark, scratch):
    src = headers(spark, [(1, D(2024, 3, 1)), (2, D(2024, 3, 14)), (3, D(2024, 3, 14))])
    lines = spark.createDataFrame(
        [(e, n, "P", "x", Decimal(1), Decimal(1), Decimal(1)) for e, n in [(1, 0), (2, 0), (2, 1), (3, 0), (9, 0)]],
        SOURCE_LINES,
    )
    staging.erp_extract(src, lines, f"{scratch}/h", f"{scratch}/l", as_of=AS_OF)
    staged_h, staged_l = staging.staged_tables(spark, f"{scratch}/h", f"{scratch}/l")
    got = {r.day: tuple(r)[1:] for r in staging.staging_coverage_daily(src, lines, staged_h, staged_l).collect()}
    assert got == {dt.date(2024, 3, 1): (1, 0, 1, 1, 0), dt.date(2024, 3, 14): (2, 2, 0, 3, 3)}
