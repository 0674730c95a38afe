"""Streaming jobs resumed from their checkpoints give the batch answers.

Each test splits a real table into two arrivals (the split itself is made up
for the test): the first run drains the first part, the second run resumes
from the same checkpoint after the rest has arrived.
"""

from pyspark.sql import functions as F

from compare import compare, duck
from orderlake.plans import history
from orderlake.plans.sql import reference_sql
from orderlake.sources.tables import Tables
from orderlake.streaming import audit_monitor, order_state, sync


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_order_state_resumes_with_late_rows(spark, sf001, scratch):
    changes = Tables(spark, sf001).order_changes
    src = f"{scratch}/src/order_changes.parquet"
    # Odd sequence numbers arrive first, the even (partly older) ones later.
    changes.filter(F.col("seq") % 2 == 1).repartition(3).write.parquet(f"{src}/part=1")
    first = order_state.start_order_state(order_state.change_stream(spark, f"{scratch}/src", 1), f"{scratch}/u", f"{scratch}/cp")
    first.awaitTermination()
    changes.filter(F.col("seq") % 2 == 0).repartition(3).write.parquet(f"{src}/part=2")
    second = order_state.start_order_state(order_state.change_stream(spark, f"{scratch}/src", 1), f"{scratch}/u", f"{scratch}/cp")
    second.awaitTermination()
    assert same(order_state.current_orders(spark, f"{scratch}/u"), history.state_at(changes, "2100-01-01"))


def test_audit_monitor_resumes(spark, sf001, scratch):
    audit = Tables(spark, sf001).access_audit
    src = f"{scratch}/src/access_audit.parquet"
    middle = audit.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY AuditID)")).first()[0]
    audit.filter(F.col("AuditID") <= middle).repartition(2).write.parquet(f"{src}/part=1")
    def run():
        stream = audit_monitor.audit_stream(spark, f"{scratch}/src", 1)
        audit_monitor.start_audit_monitor(stream, f"{scratch}/w", f"{scratch}/cp").awaitTermination()

    run()
    audit.filter(F.col("AuditID") > middle).repartition(2).write.parquet(f"{src}/part=2")
    run()
    ok, msg = compare(
        audit_monitor.current_counts(spark, f"{scratch}/w", f"{scratch}/cp"),
        duck(sf001),
        reference_sql()["audit_window_counts_stream"],
    )
    assert ok, msg


def test_sync_replay_appends_nothing(spark, sf001, scratch):
    t = Tables(spark, sf001)
    out = f"{scratch}/sync"
    batch = sync.sync_batch(t.source_lines, f"{out}/h", f"{out}/l", clock=lambda: "2026-06-30 12:00:00")
    batch(t.source_headers, 0)
    lines = spark.read.parquet(f"{out}/l").count()
    headers = spark.read.parquet(f"{out}/h").count()
    batch(t.source_headers, 0)
    assert spark.read.parquet(f"{out}/l").count() == lines
    assert spark.read.parquet(f"{out}/h").count() == headers


def test_sync_result_does_not_depend_on_batch_split(spark, sf001, scratch):
    from orderlake.plans import staging

    t = Tables(spark, sf001)
    as_of = "2026-06-30 12:00:00"
    # The headers split into several files, so the stream sees several batches (split made up for the test).
    t.source_headers.repartition(5).write.parquet(f"{scratch}/src/source_headers.parquet")
    stream = sync.header_stream(spark, f"{scratch}/src", 1)
    query = sync.incremental_sync(
        stream, t.source_lines, f"{scratch}/sh", f"{scratch}/sl", f"{scratch}/cp", clock=lambda: as_of
    )
    query.awaitTermination()
    assert len(query.recentProgress) >= 5
    staging.erp_extract(t.source_headers, t.source_lines, f"{scratch}/bh", f"{scratch}/bl", as_of=as_of)
    streamed_h, streamed_l = staging.staged_tables(spark, f"{scratch}/sh", f"{scratch}/sl")
    batch_h, batch_l = staging.staged_tables(spark, f"{scratch}/bh", f"{scratch}/bl")
    assert same(streamed_h, batch_h) and same(streamed_l, batch_l)


def test_documents_and_lines_do_not_depend_on_arrival(spark, sf001, scratch):
    from orderlake.plans import staging
    from orderlake.sources.tables import stream_table
    from orderlake.streaming import documents

    t = Tables(spark, sf001)
    as_of = "2026-06-30 12:00:00"
    # Half of the lines and of the headers arrive first, the other halves after a restart (split made up for the test).
    for part in (0, 1):
        for name, column in (("source_headers", "DocEntry"), ("source_lines", "LineNum")):
            getattr(t, name).filter(F.col(column) % 2 == part).repartition(2).write.parquet(f"{scratch}/src/{name}.parquet/part={part}")
        headers, lines = (stream_table(spark, f"{scratch}/src", name, 1) for name in ("source_headers", "source_lines"))
        documents.start_assembly(headers, lines, f"{scratch}/documents", f"{scratch}/cp1").awaitTermination()
        sync.stage_line_stream(headers, lines, f"{scratch}/staged", f"{scratch}/cp2", as_of=as_of).awaitTermination()
    ok, msg = compare(documents.current_documents(spark, f"{scratch}/documents"), duck(sf001), reference_sql()["document_assembly_stream"])
    assert ok, msg
    staging.erp_extract(t.source_headers, t.source_lines, f"{scratch}/bh", f"{scratch}/bl", as_of=as_of)
    assert same(spark.read.parquet(f"{scratch}/staged"), spark.read.parquet(f"{scratch}/bl"))
