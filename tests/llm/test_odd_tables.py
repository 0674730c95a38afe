"""Every corpus operator on empty tables, on one without labels, and with columns whose names it uses itself."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm.decontamination import contaminations
from orderlake.llm.divergence import source_divergence
from orderlake.llm.infill import fill_in_middle
from orderlake.llm.language import identify_languages, train_language_model
from orderlake.llm.licenses import license_statements
from orderlake.llm.minhash import near_duplicates
from orderlake.llm.mixing import in_mixed_order, mix_sources, tempered_weights
from orderlake.llm.phrases import without_known_passages
from orderlake.llm.quality import document_quality, train_quality_model
from orderlake.llm.suffixes import without_repeats
from orderlake.llm.tokens import read_tokens, write_tokens
from orderlake.llm.vectors import near_vectors

DOCS = "doc_id long, text string, lang string, source string"
CLASHING = ["id", "_id", "slot", "in_block", "component", "component_id", "n", "kept", "bucket", "start", "units", "row", "term", "label", "output"]


def tokens(docs, folder):
    write_tokens(docs, f"{folder}/tokens", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(docs.sparkSession, f"{folder}/tokens")


def quality(docs, folder):
    labels = docs.sparkSession.createDataFrame([], "doc_id long, quality int")
    return document_quality(docs, train_quality_model(docs, labels), docs.source, docs.lang)


def leaks(docs, folder):
    return contaminations(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))


OPERATORS = {
    "tokens": tokens,
    "repeats": lambda docs, folder: without_repeats(docs),
    "quality": quality,
    "passages": lambda docs, folder: without_known_passages(docs),
    "licences": lambda docs, folder: license_statements(docs),
    "groups": lambda docs, folder: near_duplicates(docs),
    "mix": lambda docs, folder: in_mixed_order(docs, mix_sources(docs, tempered_weights(docs))),
    "leaks": leaks,
    "languages": lambda docs, folder: identify_languages(docs, train_language_model(docs)),
    "infill": lambda docs, folder: fill_in_middle(docs),
    "sources": lambda docs, folder: source_divergence(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_no_documents(spark, scratch, name):
    assert OPERATORS[name](spark.createDataFrame([], DOCS), scratch).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_clashing_columns_and_repeated_rows(spark, scratch, name):
    text = "one two three four five six seven"
    rows = [(1, text, None, "a"), (1, text, None, "a"), (2, None, None, None), (None, text, None, "b"), (3, "", None, "a")]
    docs = spark.createDataFrame(rows, DOCS)
    plain = OPERATORS[name](docs, f"{scratch}/plain")
    crowded = OPERATORS[name](docs.withColumns({c: F.lit("x") for c in CLASHING}), f"{scratch}/crowded").select(plain.columns)
    assert sorted(map(str, crowded.collect())) == sorted(map(str, plain.collect()))
    per_document = name not in ("licences", "leaks", "sources")
    assert not per_document or plain.count() == len(rows)


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_pipeline_stages(spark, scratch):
    """Made-up documents of which each stage takes out what it should, and no other."""
    words = [f"word{i}" for i in range(400)]
    item = " ".join(words[300:340])
    rows = [(i, " ".join(words[i * 20 : i * 20 + 40]), ["en", "de"][i % 2], "ab"[i % 2]) for i in range(6)]
    rows += [(10, rows[0][1], "en", "b"), (11, f"clean start {item} clean end", "en", "a"), (12, "12 34", "en", "a"), (13, None, "de", "b")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("_id", F.lit(0))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    left = {i for i, *_ in rows}
    for (_, stage), gone in zip(corpus_pipeline.STAGES[:-1], ({12, 13}, {10}, {11}, set()), strict=True):
        docs, left = stage(spark, docs, scratch), left - gone
        assert {r.doc_id for r in docs.collect()} == left and docs.columns[-1] == "_id"
    placed = corpus_pipeline.run(spark, scratch).orderBy("start").collect()
    assert {r.doc_id for r in placed} == left and placed[0].start == 0
    assert all(a.start + a.n_tokens == b.start for a, b in zip(placed, placed[1:], strict=False))


def test_pipeline_keeps_documents_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words", None, None), (2, None, None, None)], DOCS)
    assert corpus_pipeline.known_language(spark, docs, "").count() == 2
