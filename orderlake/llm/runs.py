"""One function per corpus report, ``(spark, folder of tables) -> DataFrame``, over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.decontamination import contaminations
from orderlake.llm.divergence import source_divergence
from orderlake.llm.infill import fill_in_middle, restored
from orderlake.llm.language import identify_languages, train_language_model
from orderlake.llm.licenses import license_statements
from orderlake.llm.minhash import near_duplicates
from orderlake.llm.mixing import mix_sources, tempered_weights
from orderlake.llm.phrases import without_known_passages
from orderlake.llm.quality import document_quality, train_quality_model
from orderlake.llm.suffixes import without_repeats
from orderlake.llm.tokens import read_tokens, write_tokens
from orderlake.llm.vectors import near_vectors
from orderlake.llm.warc import read_warc, write_warc
from orderlake.sources.workspace import run_folder


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids in id order, and return each document's place and checksum read from the files."""
    path = run_folder(spark, "tokens")
    write_tokens(_documents(spark, root), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, by sets of four-word shingles."""
    return near_duplicates(_documents(spark, root), shingle_words=4)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in an order that keeps tempered source weights."""
    docs = _documents(spark, root)
    return mix_sources(docs, tempered_weights(docs))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and where it is."""
    return contaminations(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document. A quarter of the documents, by a hash of the id, is never learned from."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their label."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document. Its source is the host, and its language the section within the host."""
    docs = _documents(spark, root)
    model = train_quality_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return document_quality(docs, model, F.col("source"), F.col("lang"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every licence statement in all documents."""
    return license_statements(_documents(spark, root))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when strings of 400 bytes that stand elsewhere go, and a checksum of the rest."""
    found = without_repeats(_documents(spark, root))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_known_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when passages of 50 words from earlier documents go, and a checksum of the rest."""
    found = without_known_passages(_documents(spark, root))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def infill_documents(spark: SparkSession, root: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with checksums of the result and of the text restored from it."""
    found = fill_in_middle(_documents(spark, root))
    checksum = [F.sha2(text.cast("binary"), 256).alias(name) for text, name in ((F.col("output"), "output_sha256"), (restored(F.col("output"), F.col("form")), "restored_sha256"))]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *checksum)


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the words of every source are from those of the others in its language, and the words it favours."""
    return source_divergence(_documents(spark, root))


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, and return every page's record read back from them."""
    path = run_folder(spark, "warc")
    write_warc(spark.read.parquet(f"{root}/pages.parquet"), path)
    return read_warc(spark, path).drop("url")
