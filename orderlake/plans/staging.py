"""Incremental, insert-only staging of ERP order documents (headers and lines).

Headers dated from midnight of the day before the run are staged unless
their DocEntry is already staged; lines of any staged header are staged
unless their (DocEntry, LineNum) is. Staged rows are never updated, so a
later change at the source does not arrive, and a header back-dated before
the lookback is never staged. The steps can be re-run after a failure: the
anti-joins skip what an earlier run wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import DateLike, to_date, ts_lit
from orderlake.operators.buckets import append_to_buckets, bucketed_table, not_in_buckets
from orderlake.operators.joins import lookup_join
from orderlake.operators.loads import append_checked, ensure_table, not_yet_loaded, read_target, stamp
from orderlake.plans.quality import block_on_key_problems
from orderlake.sources.schemas import STAGED_HEADERS, STAGED_LINES

# Days before the run date from which headers are extracted (from midnight).
DEFAULT_LOOKBACK_DAYS = 1

HEADER_COLUMNS = [f.name for f in STAGED_HEADERS.fields if f.name != "ExtractedDate"]


def header_cutoff(as_of: DateLike, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> dt.date:
    return to_date(as_of) - dt.timedelta(days=lookback_days)


def new_headers(source_headers: DataFrame, staged: DataFrame, *, as_of: DateLike, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Source headers dated from the cutoff, not yet staged, stamped with the run time."""
    recent = source_headers.filter(F.col("DocDate") >= ts_lit(header_cutoff(as_of, lookback_days)))
    fresh = not_yet_loaded(recent, staged, ["DocEntry"]).select(*HEADER_COLUMNS)
    return stamp(fresh, "ExtractedDate", as_of)


def staged_lines(lines: DataFrame, as_of: DateLike) -> DataFrame:
    """Source lines with the columns of the staging schema, stamped with the run time."""
    renamed = lines.select(
        "DocEntry",
        "LineNum",
        "ItemCode",
        F.col("Dscription").alias("ItemDescription"),
        "Quantity",
        F.col("Price").alias("UnitPrice"),
        "LineTotal",
    )
    return stamp(renamed, "ExtractedDate", as_of)


def new_lines(source_lines: DataFrame, headers: DataFrame, staged: DataFrame, *, as_of: DateLike) -> DataFrame:
    """Lines of staged headers whose (DocEntry, LineNum) is not staged, in the staging schema."""
    candidates = lookup_join(source_lines, headers.select("DocEntry"), "DocEntry", "left_semi")
    return staged_lines(not_yet_loaded(candidates, staged, ["DocEntry", "LineNum"]), as_of)


def _run_folder(target: str) -> str:
    return f"{target}_runs/{uuid.uuid4().hex[:12]}"


def stage_order_headers(
    source_headers: DataFrame, headers_path: str, *, as_of: DateLike, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Append new headers to the staged header table (created if missing); return them.

    Fails and writes nothing if a new DocEntry is NULL or repeated.
    """
    spark = source_headers.sparkSession
    ensure_table(spark, headers_path, STAGED_HEADERS)
    staged = read_target(spark, headers_path, STAGED_HEADERS)
    rows = new_headers(source_headers, staged, as_of=as_of, lookback_days=lookback_days)
    return append_checked(rows, headers_path, _run_folder(headers_path), STAGED_HEADERS, keys=["DocEntry"])


def stage_order_lines(source_lines: DataFrame, headers_path: str, lines_path: str, *, as_of: DateLike) -> DataFrame:
    """Append new lines of staged headers (read after the header step); return them."""
    spark = source_lines.sparkSession
    ensure_table(spark, lines_path, STAGED_LINES)
    headers = read_target(spark, headers_path, STAGED_HEADERS)
    staged = read_target(spark, lines_path, STAGED_LINES)
    rows = new_lines(source_lines, headers, staged, as_of=as_of)
    return append_checked(rows, lines_path, _run_folder(lines_path), STAGED_LINES, keys=["DocEntry", "LineNum"])


def stage_lines_in_buckets(source_lines: DataFrame, headers: DataFrame, lines_path: str, *, as_of: DateLike, buckets: int = 1024) -> DataFrame:
    """As :func:`stage_order_lines`, into a target kept in buckets of its keys; return the whole target.

    For targets far larger than a run's lines: what is staged already is never shuffled.
    """
    key = ["DocEntry", "LineNum"]
    target = bucketed_table(source_lines.sparkSession, lines_path, STAGED_LINES, key, buckets)
    candidates = lookup_join(source_lines, headers.select("DocEntry"), "DocEntry", "left_semi")
    append_to_buckets(staged_lines(not_in_buckets(candidates, target, key), as_of), target, _run_folder(lines_path), key, buckets)
    return source_lines.sparkSession.table(target)


def erp_extract(
    source_headers: DataFrame,
    source_lines: DataFrame,
    headers_path: str,
    lines_path: str,
    *,
    as_of: DateLike,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    stop_after_headers: bool = False,
) -> None:
    """The whole extract: headers first, then lines of every staged header.

    The extract is checked first; NULL or repeated keys block the run before
    anything is written.
    """
    block_on_key_problems(source_headers, source_lines)
    stage_order_headers(source_headers, headers_path, as_of=as_of, lookback_days=lookback_days)
    if not stop_after_headers:
        stage_order_lines(source_lines, headers_path, lines_path, as_of=as_of)


def staged_tables(spark: SparkSession, headers_path: str, lines_path: str) -> tuple[DataFrame, DataFrame]:
    return read_target(spark, headers_path, STAGED_HEADERS), read_target(spark, lines_path, STAGED_LINES)


def staging_coverage_daily(source_headers: DataFrame, source_lines: DataFrame, staged_headers: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Per document date: source headers and lines against what the staging tables hold.

    Shows how much the one-day lookback leaves unstaged (back-dated documents,
    runs that were missed). Lines count under their header's date; lines
    without a source header are left out.
    """
    header_flags = lookup_join(
        source_headers.select("DocEntry", F.col("DocDate").cast("date").alias("day")),
        staged_headers.select("DocEntry", F.lit(True).alias("_staged")),
        "DocEntry",
        "left",
    )
    per_day_headers = header_flags.groupBy("day").agg(
        F.count(F.lit(1)).alias("source_headers"),
        F.count("_staged").alias("staged_headers"),
    )
    line_keys = staged_lines.select("DocEntry", "LineNum", F.lit(True).alias("_line_staged"))
    lines = lookup_join(source_lines.select("DocEntry", "LineNum"), header_flags.select("DocEntry", "day"), "DocEntry")
    per_day_lines = (
        lines.join(line_keys, ["DocEntry", "LineNum"], "left")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("source_lines"), F.count("_line_staged").alias("staged_lines"))
    )
    zero = F.lit(0).cast("bigint")
    return per_day_headers.join(per_day_lines, "day", "left").select(
        "day",
        "source_headers",
        "staged_headers",
        (F.col("source_headers") - F.col("staged_headers")).alias("unstaged_headers"),
        F.coalesce("source_lines", zero).alias("source_lines"),
        F.coalesce("staged_lines", zero).alias("staged_lines"),
    )
