"""Rearranged texts, source comparisons and web archives on small tables that the tests make up."""

import hashlib
import re
from base64 import b32encode
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import divergence, infill
from orderlake.llm.divergence import SharedTrees, source_divergence
from orderlake.llm.infill import fill_in_middle, restored
from orderlake.llm.warc import read_records, read_warc, write_warc


def rearranged(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    spm = h[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_rearranged_texts(spark):
    texts = [None, "", "a", "é", "one two", "<P", "S><", "a <M> b", "\r\n\0  ", "ab1" * 20_000, "x" * 5000, "日本 語\U0001f600" * 900, "\n" * infill.BLOCK]
    rows = [(None if i == 300 else i // 2, texts[i % len(texts)], "kept out") for i in range(400)]
    got = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string"))
    got = got.withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    assert Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got) == Counter((i, *rearranged(i, t)) for i, t, _ in rows)
    assert Counter((r.doc_id, r.again) for r in got) == Counter((i, t or "") for i, t, _ in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def differences(rows, least_docs, top):
    """The comparison as it is defined, on Python numbers."""
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
        sources[lang or ""].add(source or "")
    out = set()
    for lang, own in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        of = {s: counts[lang, s] for s in own} | {None: sum((counts[lang, s] for s in own), Counter())}
        p = {}
        for s, c in of.items():
            total = sum(c[t] for t in kept) + 5 * len(kept)
            p[s] = {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}
        for s in own:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in own - {s}]
            terms = [(p[None][t] - p[s][t], t.encode(), t) for t in kept if of[s][t] and p[s][t] > p[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -v, i) for i, (v, _, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_source_differences(spark, monkeypatch, small):
    if small:  # so that few rows make several ranges and blocks
        monkeypatch.setattr(divergence, "RANGE_TERMS", 8)
        monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    rng = np.random.default_rng(3)
    words = [f"{a}{b}" for a in "abcdeé" for b in ["x", "Y", "zß", "日"]] + ["don't", "\x7f", "1a2"]
    rows = [(i, " ".join(rng.choice(words, rng.integers(0, 30))), ["en", "de", None][i % 3], [None, "a", "b", "é", "c", "hot", "hot", "hot"][rng.integers(8)]) for i in range(300)]
    rows += [(1, None, "en", "no text"), (2, "seldom", "rare", "a"), (3, "", "rare", "b"), (4, "x " * 5000, "alone", "a"), (4, "x", "", "")]
    got = source_divergence(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("term", F.lit(1)), least_docs=20, top=5)
    got = [tuple(r) for r in got.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(got) == len(set(got)) and set(got) == differences(rows, 20, 5)


def test_no_documents_have_no_sources(spark):
    assert source_divergence(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_equal_subtrees_are_shared():
    trees = SharedTrees(np.array([[1, 2, 1, 2, 0, 0, 0, 0], [1, 2, 1, 2, 0, 0, 3, 0]]))
    assert [len(c) for c in trees.children] == [2, 3, 3]
    assert trees.occurring(1)[0].tolist() == [0, 1, 2, 3, 6]


def test_probabilities_are_exact_for_large_counts():
    count, total = 4_123_456_789_012_345, 9_000_000_000_000_001
    assert divergence.scaled(np.array([count]), np.int64(total))[0] == 1 + 10**9 * count // total


@pytest.fixture()
def pages(spark):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n" * 50
    rows = [(7, "http://a/", "same"), (3, "http://a/\r\nWARC-Type: x", "same"), (3, None, "same"), (None, "http://b/?a: b", "same"), (None, "", long)]
    rows += [(9, "http://c/", long), (5, "http://c/", long + "x"), (1, "u", None), (2, "u", ""), (4, "u", "WARC/1.1\r\n\r\n"), (6, " ", "\r\n")]
    return rows


@pytest.mark.parametrize(("chunk_bytes", "least_bytes"), [(8_000_000, 0), (64, 0), (64, 5)])
def test_archives_come_back(spark, scratch, pages, chunk_bytes, least_bytes):
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("data", F.lit(1))
    write_warc(table, f"{scratch}/warc", chunk_bytes=chunk_bytes, least_bytes=least_bytes)
    got = read_warc(spark, f"{scratch}/warc").collect()
    expected, seen = Counter(), {}
    for page_id, _, html in sorted(pages, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (html or "").encode()
        first = seen.setdefault(data, page_id)
        again = len(data) >= least_bytes and (data, "written") in seen
        seen[data, "written"] = True
        expected[page_id, len(data), b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", first if again else None] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == expected
    assert Counter(r.url for r in got) == Counter(u and u.replace("\r", "%0D").replace("\n", "%0A") for _, u, _ in pages)
    parts = [r for f in ("whole", "parts") for r in read_records(spark, f"{scratch}/warc", f).orderBy("record", "segment").collect()]
    assert max(len(r.data) for r in parts) <= chunk_bytes
    payloads = defaultdict(bytes)
    for r in parts:
        payloads[r.record] += bytes(r.data)
    assert set(payloads.values()) == {(html or "").encode() for *_, html in pages}


def test_no_pages(spark, scratch):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/warc")
    assert read_warc(spark, f"{scratch}/warc").count() == 0
