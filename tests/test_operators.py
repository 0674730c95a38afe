"""Distributed operators against brute-force versions on small, odd inputs made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from orderlake.operators.prefix import running_max_before, running_totals
from orderlake.operators.sessions import sessionize


def test_running_totals_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([5, 5, 7, 1, 0, -2])) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: (r.cum, r.cum_total) for r in running_totals(df, [F.col("v").desc(), F.col("k").asc()], {"cum": F.col("v")}).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    total, acc = sum(v for _, v in rows), 0
    for k, v in ordered:
        acc += v
        assert got[k] == (acc, total)


def test_running_max_before(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 1000)) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.prior for r in running_max_before(df, [F.col("k")], F.col("v"), "prior").collect()}
    best = None
    for k, v in rows:
        assert got[k] == best
        best = v if best is None else max(best, v)


def test_sessionize_matches_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1, 22, 0)
    rows = []
    for user in ["a", "b", "c"]:
        t = base
        for _ in range(80):
            t = t + dt.timedelta(minutes=rng.choice([0, 1, 29, 30, 31, 45, 120, 600]))
            rows.append((user, t))
    rows.append(("a", rows[5][1]))  # an exact repeat of an event time
    df = spark.createDataFrame(rows, "u string, ts timestamp_ntz")
    got = sorted((r.u, r.ts, r.session_start) for r in sessionize(df, "u", "ts", 1800).collect())
    expected = []
    for user in ["a", "b", "c"]:
        times = sorted(t for u, t in rows if u == user)
        start, prev = None, None
        for t in times:
            if prev is None or t - prev > dt.timedelta(minutes=30):
                start = t
            expected.append((user, t, start))
            prev = t
    assert got == sorted(expected)


def test_neighbors_match_brute_force(spark):
    from orderlake.operators.neighbors import with_neighbors

    rng = random.Random(17)
    rows = [(rng.choice([1, 1, 1, 2, 3]), seq, rng.randint(0, 40)) for seq in range(400)]
    df = spark.createDataFrame(rows, "k long, seq long, v long")
    got = {
        r.seq: (r.prev_v, r.next_v)
        for r in with_neighbors(df, "k", ["seq"], F.floor(F.col("seq") / 37), ["v"]).collect()
    }
    for key in {1, 2, 3}:
        mine = sorted((s, v) for k, s, v in rows if k == key)
        for i, (s, _) in enumerate(mine):
            prev = mine[i - 1][1] if i > 0 else None
            nxt = mine[i + 1][1] if i + 1 < len(mine) else None
            assert got[s] == (prev, nxt)


def test_running_totals_with_sampled_ranges_and_ties(spark):
    """Big enough that range boundaries are sampled; many tied rows."""
    df = spark.range(0, 300_000, numPartitions=12).select((F.col("id") % 997).alias("k"), F.lit(1).alias("one"))
    got = running_totals(df, [F.col("k").asc()], {"n": F.col("one")}, grand_totals=False)
    stats = got.agg(F.count("*").alias("rows"), F.count_distinct("n").alias("ids"), F.min("n"), F.max("n")).first()
    assert tuple(stats) == (300_000, 300_000, 1, 300_000)


def test_ordered_ids_are_reproducible(spark):
    from orderlake.operators.loads import with_ordered_ids

    df = spark.range(0, 50_000, numPartitions=9).select((F.col("id") % 101).alias("a"), (F.col("id") % 7).alias("b"))
    first = with_ordered_ids(df, "id", 10, ["a", "b"]).select("a", "b", "id")
    second = with_ordered_ids(df.repartition(5), "id", 10, ["a", "b"]).select("a", "b", "id")
    def per_key(d):
        spans = d.groupBy("a", "b").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).collect()
        return {(r.a, r.b): (r.lo, r.hi) for r in spans}

    assert per_key(first) == per_key(second)
    assert first.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first() == (11, 50_010, 50_000)


def test_sessionize_keeps_tied_events_together(spark):
    rng = random.Random(23)
    base = dt.datetime(2024, 1, 1, 23, 10)
    times, t = [], base
    for _ in range(60):
        t = t + dt.timedelta(minutes=rng.choice([0, 5, 30, 31, 59, 61, 180]))
        times.append(t)
    # Every event repeated five times, as re-sent log lines would be (made up for the test).
    rows = [("svc", x) for x in times for _ in range(5)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "u string, ts timestamp_ntz").repartition(7)
    got = sessionize(df, "u", "ts", 1800).groupBy("session_start").agg(F.count("*").alias("n")).collect()
    starts, prev = [], None
    for x in sorted(set(times)):
        if prev is None or x - prev > dt.timedelta(minutes=30):
            starts.append(x)
        prev = x
    assert sorted(r.session_start for r in got) == starts
    assert all(r.n % 5 == 0 for r in got)
