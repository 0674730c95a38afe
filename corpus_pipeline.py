"""From raw documents to training tokens: filter by language, de-duplicate, decontaminate, mix, encode.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame that
is written as Parquet before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.decontamination import contaminations
from orderlake.llm.language import UNKNOWN, identify_languages, train_language_model
from orderlake.llm.minhash import near_duplicates
from orderlake.llm.mixing import in_mixed_order, mix_sources, tempered_weights
from orderlake.llm.tables import stored
from orderlake.llm.tokens import read_tokens, write_tokens
from orderlake.sources.workspace import run_folder


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in ``ids``. Documents without an id stay."""
    ids = stored(ids.distinct(), "dropped").toDF("doc_id")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language: those without text or without a letter. Without labels to learn from, all stay."""
    model = train_language_model(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs, model)
    return without(docs, found.where(F.col("lang_pred") == UNKNOWN).select("doc_id"))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return without(docs, near_duplicates(docs).where("not kept").select("doc_id"))


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without(docs, contaminations(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select("doc_id"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the documents in an order that keeps the sources' target weights throughout."""
    return in_mixed_order(docs, mix_sources(docs, tempered_weights(docs)))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token files in the stored order of ``docs`` and return each document's place in them."""
    try:
        placed = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
        order = [F.col("file"), F.col("row")]
    except AnalysisException:  # not read from files
        placed, order = docs, None
    path = run_folder(spark, "tokens")
    write_tokens(placed, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), order=order)
    return read_tokens(spark, path)


STAGES = [
    ("language ID", known_language),
    ("near-duplicates", one_of_each),
    ("decontamination", unseen_by_benchmark),
    ("source mixing", mixed),
    ("token files", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the documents under ``root`` through every stage; returns what the last one does."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
