"""Web pages in WARC archives, written and read by many tasks at once.

A page becomes rows of at most ``CHUNK_BYTES`` of its payload, each with the
payload's length and digest so far, so that no task holds or hashes an
oversized payload as a whole. A row becomes one record; the records of a page
after the first are its continuations. Every record names the archive right
after its version line. No payload can contain that name, which makes it the
mark at which readers split the files.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import BROADCAST_IDS, stored

#: Bytes of payload in a record.
CHUNK_BYTES = 8_000_000

_HEAD = "WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{}>\r\n"
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _with_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the length and SHA-1 of each payload up to and with every chunk. A record's chunks follow each other."""
    record, sha, size = None, hashlib.sha1(), 0
    for batch in batches:
        sizes, digests = [], []
        for of, data in zip(batch.column("record").to_pylist(), batch.column("data"), strict=True):
            if of != record:
                record, sha, size = of, hashlib.sha1(), 0
            data = data.as_buffer()
            sha.update(data)
            size += len(data)
            sizes.append(size)
            digests.append(b32encode(sha.digest()).decode())
        added = {"bytes": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.string())}
        yield pa.RecordBatch.from_arrays([*batch.columns, *added.values()], [*batch.schema.names, *added])


def page_chunks(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stored rows of ``record`` (one for each page), ``page_id``, ``url``, ``chunk`` (from 0), ``chunks``, ``data``, and ``bytes`` and ``digest`` so far."""
    data = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.monotonically_increasing_id().alias("record"), F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), data.alias("data"))
    rows = rows.withColumn("chunks", F.greatest(F.ceil(F.octet_length("data") / chunk_bytes), F.lit(1)).cast("int"))
    rows = rows.select("record", "page_id", "url", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), "chunks", "data")
    rows = rows.withColumn("data", F.substring("data", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))
    return stored(rows.mapInArrow(_with_digests, "record long, page_id long, url string, chunk int, chunks int, data binary, bytes long, digest string"), "page-chunks")


def _revisits(chunks: DataFrame, least_bytes: int) -> DataFrame:
    """Records whose payload an earlier page has too, with that page's record."""
    whole = chunks.where((F.col("chunk") == F.col("chunks") - 1) & (F.col("bytes") >= least_bytes)).select("record", "page_id", "bytes", "digest")
    first = F.min(F.struct(F.col("page_id").isNull().alias("last"), "page_id", "record"))  # pages without an id come last
    firsts = whole.groupBy("bytes", "digest").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
    found = whole.join(firsts, ["bytes", "digest"]).where("record != first.record")
    return stored(found.select("record", F.col("first.record").alias("first_record"), F.col("first.page_id").alias("first_page")), "revisits")


def _record_uri(archive: str, record: Column, chunk: Column | int = 0) -> Column:
    digits = F.md5(F.concat_ws(":", F.lit(archive), record, F.lit(chunk)).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(archive: str, written: str) -> Column:
    """The text of the record for one chunk. Fields without a value are left out."""
    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))

    first, revisit = F.col("chunk") == 0, F.col("first_record").isNotNull()
    uri, size = _record_uri(archive, F.col("record"), F.col("chunk")), F.col("size")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(_END))
    http = F.when(first, http).otherwise("")
    data = F.when(revisit, F.lit("")).otherwise(F.col("data").cast("string"))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    split = F.col("chunks") > 1
    head = [
        field("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        field("WARC-Record-ID", uri),
        field("WARC-Date", F.lit(written)),
        field("WARC-Target-URI", F.coalesce(url, F.translate(uri, "<>", ""))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("WARC-Profile", F.when(revisit, _PROFILE)),
        field("WARC-Refers-To", F.when(revisit, _record_uri(archive, F.col("first_record")))),
        field("WARC-Segment-Number", F.when(split & ~revisit, F.col("chunk") + 1)),
        field("WARC-Segment-Origin-ID", F.when(~first, _record_uri(archive, F.col("record")))),
        field("WARC-Segment-Total-Length", F.when(split & ~revisit & (F.col("chunk") == F.col("chunks") - 1), size)),
        field("Page-ID", F.col("page_id")),
        field("Refers-To-Page-ID", F.col("first_page")),
        field("Content-Type", F.when(first, "application/http; msgtype=response")),
        field("Content-Length", F.octet_length(http) + F.octet_length(data)),
    ]
    return F.concat(F.lit(_HEAD.format(archive)), *head, F.lit("\r\n"), http, data, F.lit("\r\n"))


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES, written: datetime | None = None) -> None:
    """Write every page's whole payload to new archives under ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id is written as a response and the others as revisits of it.
    Pages without an id come after all others, and rows that repeat an id are
    pages of their own. A null payload is an empty one. Line breaks in an
    address are escaped. ``path`` must not exist; its folders are ``info``,
    ``whole`` and, for payloads of several records, ``parts``.
    """
    archive, date = str(uuid.uuid4()), (written or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    chunks = page_chunks(pages, id_col, url_col, payload_col, chunk_bytes)
    revisits = _revisits(chunks, least_bytes)
    revisits = F.broadcast(revisits) if revisits.count() <= BROADCAST_IDS else revisits
    info = f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{archive}>\r\nWARC-Date: {date}\r\nContent-Type: application/warc-fields\r\nContent-Length: 18\r\n\r\nformat: WARC/1.1\r\n\r\n"
    files = {"lineSep": "\r\n", "compression": "gzip"}
    pages.sparkSession.createDataFrame([(info,)], "value string").coalesce(1).write.options(**files).text(f"{path}/info")

    whole = chunks.where("chunks = 1").withColumn("size", F.col("bytes")).join(revisits, "record", "left")
    whole.select(_record(archive, date)).write.options(**files).text(f"{path}/whole")
    sizes = chunks.where("chunks > 1 AND chunk = chunks - 1").select("record", F.col("bytes").alias("size"), F.col("digest").alias("full"))
    parts = chunks.where("chunks > 1").join(sizes, "record").join(revisits, "record", "left").where("first_record IS NULL OR chunk = 0")
    parts = parts.withColumn("digest", F.when(F.col("first_record").isNull(), F.col("digest")).otherwise(F.col("full")))
    parts.sortWithinPartitions("record", "chunk").select(_record(archive, date)).write.options(**files).text(f"{path}/parts")


def read_records(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The records in one folder of ``write_warc``.

    Columns are the page's first ``record`` and its ``segment`` (from 1), ``page_id``, ``url``, ``type``,
    ``refers_to``, ``digest``, ``size`` (of the page's whole payload, null in continuations) and ``data``.
    """
    info = spark.read.text(f"{path}/info", wholetext=True).first()[0]
    archive = re.search("WARC-Record-ID: <urn:uuid:(.*?)>", info)[1]
    records = spark.read.text(f"{path}/{folder}", lineSep=_HEAD.format(archive)).where("value != ''")  # files begin with the mark
    head = F.substring_index("value", _END, 1)
    rows = records.select(F.str_to_map(head, F.lit("\r\n"), F.lit(": ")).alias("f"), F.octet_length(head).alias("head"), F.col("value").cast("binary").alias("value"))
    rows = rows.withColumn("block", F.substring("value", F.col("head") + 5, F.col("f")["Content-Length"].cast("int")))
    http = F.when(F.col("f")["WARC-Type"] != "continuation", F.substring_index(F.substring("block", 1, 1000).cast("string"), _END, 1))
    f, uri = F.col("f"), F.col("f")["WARC-Record-ID"]
    return rows.select(
        F.coalesce(f["WARC-Segment-Origin-ID"], uri).alias("record"),
        F.coalesce(f["WARC-Segment-Number"].cast("int"), F.lit(1)).alias("segment"),
        f["Page-ID"].cast("long").alias("page_id"),
        F.when(uri != F.concat(F.lit("<"), f["WARC-Target-URI"], F.lit(">")), f["WARC-Target-URI"]).alias("url"),
        f["WARC-Type"].alias("type"),
        f["Refers-To-Page-ID"].cast("long").alias("refers_to"),
        F.substring_index(f["WARC-Payload-Digest"], ":", -1).alias("digest"),
        F.regexp_extract(http, "Content-Length: ([0-9]+)", 1).cast("long").alias("size"),
        F.substring("block", F.coalesce(F.octet_length(http) + 5, F.lit(1)), F.octet_length("block")).alias("data"),
    )


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per page, once all its payload has passed its digests. A page's records follow each other."""
    names = ["page_id", "url", "size", "digest", "type", "refers_to"]
    page, sha, size = None, None, 0
    for batch in batches:
        done = []
        for row, data in zip(batch.select([*names, "record"]).to_pylist(), batch.column("data"), strict=True):
            if row["type"] != "continuation":
                if page:
                    break
                page, sha, size = row, hashlib.sha1(), 0
            elif not page or page["record"] != row["record"]:
                page = page or row
                break
            if page["type"] != "revisit":
                data = data.as_buffer()
                sha.update(data)
                size += len(data)
                if b32encode(sha.digest()).decode() != row["digest"]:
                    break
            if page["type"] == "revisit" or size == page["size"]:
                done.append(page | {"digest": row["digest"]})
                page = None
        else:
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in done], batch.schema.field(n).type) for n in names], names)
            continue
        break
    if page:
        raise ValueError(f"damaged or incomplete record {page['record']}")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read archives of ``write_warc`` and check every payload against its digest and length.

    Returns a row per page: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type`` and ``refers_to``, the page that a revisit repeats. ``read_records`` has the payloads.
    """
    parts = read_records(spark, path, "parts").repartition("record").sortWithinPartitions("record", "segment")
    rows = read_records(spark, path, "whole").unionByName(parts)
    found = rows.mapInArrow(_pages, "page_id long, url string, size long, digest string, type string, refers_to long")
    return found.toDF("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to")
