"""Text operators on small corpora that the tests make up."""

import os
import random
import zlib
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import rans, tokens
from orderlake.llm.decontamination import contaminations
from orderlake.llm.language import identify_languages, train_language_model
from orderlake.llm.licenses import license_statements
from orderlake.llm.mixing import in_mixed_order, mix_sources, slot_order
from orderlake.llm.phrases import without_known_passages
from orderlake.llm.quality import document_quality, train_quality_model
from orderlake.llm.suffixes import without_repeats
from orderlake.llm.tokens import Encoder, read_tokens, write_tokens


@pytest.fixture(scope="module")
def repeating():
    """Random words with copied stretches, whole copies, one word many times over, and texts without words."""
    rng = random.Random(5)
    texts = [None, "", " \n ", "é " * 300, "a a", "same " * 200, "same " * 210]
    texts += [" ".join(f"w{rng.randrange(10_000)}" for _ in range(rng.randrange(20, 300))) for _ in range(30)]
    for _ in range(30):
        words = texts[rng.randrange(7, 37)].split()
        a = rng.randrange(len(words))
        texts.append(" ".join([f"n{rng.randrange(10_000)}" for _ in range(rng.randrange(60))] + words[a : a + rng.randrange(40, 200)]))
    return list(enumerate(texts + texts[5:12]))


def test_known_passages(spark, repeating):
    words = {i: (t or "").split() for i, t in repeating}
    first, expected = {}, {}
    for i, w in words.items():
        for k in range(len(w) - 9):
            first.setdefault(tuple(w[k : k + 10]), i)
    for i, w in words.items():
        gone = {j for k in range(len(w) - 9) if first[tuple(w[k : k + 10])] < i for j in range(k, k + 10)}
        expected[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    got = without_known_passages(spark.createDataFrame(repeating, "doc_id long, text string"), words=10)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got.collect()} == expected


def test_repeated_strings(spark, repeating):
    data = {i: (t or "").encode() for i, t in repeating}
    times, expected = {}, {}
    for d in data.values():
        for k in range(len(d) - 79):
            times[d[k : k + 80]] = times.get(d[k : k + 80], 0) + 1
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - 79):
            if times[d[k : k + 80]] > 1:
                gone[k : k + 80] = True
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        expected[i] = (len(d), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), kept)
    got = without_repeats(spark.createDataFrame(repeating, "doc_id long, text string"), least=80)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()} == expected


@pytest.mark.parametrize("n", [0, 1, 5, 4096, 20_001])
def test_coded_ids_come_back(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(0, 50_000).astype(np.uint32)
    table = rans.frequency_table(np.bincount(ids, minlength=1))
    assert (rans.decode(*rans.encode(ids, table), n, table, rans.slots(table)) == ids).all()


def test_token_files(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "a  b. c", "x's, y..", "\n\na", ".5,6 'll", "tab\t.a b", " a ", "_. b", "é. ü, \n. q\0", "long, " * 5000]
    write_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"{scratch}/t", path)
    got = read_tokens(spark, f"{scratch}/t", with_ids=True).orderBy("doc_id").collect()
    ids = [[*e.ids, 0] for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [r.ids for r in got] == ids
    assert [(r.start, r.n_tokens) for r in got] == [(sum(map(len, ids[:i])), len(x)) for i, x in enumerate(ids)]
    assert [r.ids_crc32 for r in got] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ids]


def test_words_are_encoded_once_whatever_stands_around_them(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)
    texts = ["one, two.  one\n\ntwo", None, "été! one? two", "", "\tone's\xa0 two\r\n one"]
    encoder(pa.array(texts[:4]))
    assert set(encoder.known) == {"one", ",", " two", ".", "  one", "\n\ntwo", "été", "!", " one", "?"}
    monkeypatch.setattr(tokens, "REMEMBERED", 4)
    monkeypatch.setattr(tokens, "KEPT", 3)
    for some in (texts, texts[::-1], texts[2:]):  # each time after most pieces were forgotten
        assert encoder(pa.array(some)) == [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch([t or "" for t in some], add_special_tokens=False)]


@pytest.mark.parametrize("weights", [{"a": 5, "b": 3.3, None: 0.1, "c": 1.6}, {"hot": (1 / 3) ** 0.7, "tiny": 1e-5} | {f"s{i}": (2 / 57) ** 0.7 for i in range(19)}])
def test_no_source_strays_a_block_from_its_weight(weights):
    n = 30_000
    order = list(islice(slot_order(weights, dict.fromkeys(weights, n)), n))
    for source, weight in weights.items():
        had = np.cumsum([s == source for s, _ in order])
        assert np.abs(had - np.arange(1, n + 1) * weight / sum(weights.values())).max() < 1
        assert [k for s, k in order if s == source] == list(range(had[-1]))


def test_other_sources_keep_their_weights_when_one_runs_out():
    order = [s for s, _ in slot_order({"a": 1, "b": 2, "c": 1e-9}, {"a": 5000, "b": 100, "c": 3000})]
    assert [order.count(s) for s in "abc"] == [5000, 100, 3000]
    assert set(order[:150]) == {"a", "b"} and order[:150].count("b") == 100
    assert set(order[5101:]) == {"c"}


def test_mixing_keeps_every_document(spark):
    rows = [(i, None if i % 7 == 0 else "x" * (i % 5 * 30_000), None if i % 3 == 0 else "ab"[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = in_mixed_order(docs, mix_sources(docs, {"a": 1, None: 2}))
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) == list(range(60))


def test_benchmark_items_are_found(spark):
    rng = random.Random(2)
    item = [f"q{rng.randrange(1000)}" for _ in range(40)]
    near = [*item[:20], "other", *item[21:]]
    fill = " ".join(f"w{rng.randrange(1000)}" for _ in range(100))
    docs = [(0, f"{fill} {' '.join(item).upper()} {fill}"), (1, fill), (2, None), (3, " ".join(item[:20])), (4, f"{fill}\n{' '.join(near)}"), (5, "")]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, "not there")], "item_id long, text string")
    got = contaminations(spark.createDataFrame(docs, "doc_id long, text string"), items, least=0.7).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in got} == {(0, 7, 100), (4, 7, 100)}


def test_languages_quality_and_licences(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = train_language_model(docs.where("doc_id % 4 != 0"), per_language=60)
    held_out = docs.where("doc_id % 4 = 0 and lang is not null")
    found = identify_languages(held_out, model).join(held_out, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * held_out.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in identify_languages(odd, model).collect()} == {("und", 0.0)}

    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    quality = train_quality_model(docs, labels.where("doc_id % 3 != 0"))
    scores = document_quality(docs, quality, docs.source, docs.lang)
    assert scores.count() == docs.count()
    checked = scores.join(labels.where("doc_id % 3 = 0"), "doc_id")
    assert checked.where("kept = (quality = 1)").count() >= 0.9 * checked.count()

    texts = [(1, "Some words.\nReleased under the MIT License."), (2, "The fishing license of the town is new."), (3, None), (4, "nothing here")]
    got = license_statements(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.family) for r in got} == {(1, "mit"), (2, "unknown")}


def test_licences_without_cues_and_over_line_breaks(spark):
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
    texts = {
        "Released under GPL v3.": {(0, "gpl")},
        "Content available under CC BY-SA 4.0.": {(0, "cc-by-sa")},
        "Dedicated under CC0 1.0.": {(0, "public-domain")},
        "Alle Rechte vorbehalten.": {(0, "all-rights-reserved")},
        f"A title\n\n{gpl}\n\nMore text.": {(1, "gpl")},
        gpl.replace("GNU General", "GNU Lesser\nGeneral"): {(0, "lgpl")},
        "This work is licensed under a Creative Commons Attribution\nShareAlike 4.0 International License.": {(0, "cc-by-sa")},
        "Released under the MIT License\nText: Licensed under CC BY-NC 4.0": {(0, "mit"), (0, "cc-by-nc")},
        "All human rights are equal. He was released under a new law. It is available under the bridge.": set(),
        "The fishing license of the town is new.": {(0, "unknown")},
    }
    got = license_statements(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {t: {(r.position, r.family) for r in got if r.doc_id == i} for i, t in enumerate(texts)} == texts
