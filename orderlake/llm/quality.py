"""Document quality from the text and from where it was published, by hierarchical empirical Bayes.

A classifier over letter n-grams gives each text its own odds of being good.
The odds of its site and of the section within the site are estimated from all
documents: each level's rate is shrunk towards the level above, the more so
the fewer documents it has. Text and place are then combined as evidence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.linear import BUCKETS, fit_logistic, gram_counts, mean_scores, raw_grams
from orderlake.llm.tables import stored
from orderlake.llm.text import slices

#: Labelled texts of each class to learn from, about; 16 kB each on the driver.
TRAINING_TEXTS = 1_000
#: Least and most documents that the level above can count for.
SHRINKAGE = (5.0, 10_000.0)


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            rows = gram_counts(*raw_grams(batch.column(1)[part]))
            yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array([r.tobytes() for r in rows], pa.binary())], ["good", "shares"])


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", per_class: int = TRAINING_TEXTS) -> tuple[np.ndarray, np.ndarray]:
    """Learn to tell label 1 from 0 on about ``per_class`` texts of each, picked by a hash of the id.

    Without labelled texts of both classes, a text says nothing either way: its score is 0.5.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).where("good in (0, 1)")
    counts = known.groupBy("good").agg(F.count("*").alias("n"))
    picked = known.join(F.broadcast(counts), "good").where(F.pmod(F.xxhash64("id"), F.col("n")) < per_class).select("id", "good")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(picked), "id").select("good", "text").mapInArrow(_shares, "good int, shares binary")
    rows = sorted((r["good"], bytes(r["shares"])) for r in sample.toLocalIterator())
    if len({good for good, _ in rows}) < 2:
        return np.zeros((BUCKETS, 1), np.float32), np.zeros(1)
    targets = np.array([[2.0 * good - 1] for good, _ in rows], np.float32)
    return fit_logistic(np.array([np.frombuffer(s, np.float32) for _, s in rows]), targets)


def _score(weights: np.ndarray, bias: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(3)):
                odds = mean_scores(*raw_grams(batch.column(3)[part]), weights, bias)[:, 0]
                yield pa.RecordBatch.from_arrays([*(batch.column(i)[part] for i in range(3)), pa.array(np.clip(odds, -15, 15))], ["id", "host", "path", "text_odds"])

    return run


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, rate: str, above: Column) -> float:
    """How many documents the level above counts for, from how far the groups' rates differ beyond chance."""
    n, p = F.col("n"), above
    spread = groups.agg(F.sum(n * (F.col(rate) - p) ** 2).alias("between"), F.sum(p * (1 - p)).alias("chance"), F.sum(n * p * (1 - p)).alias("scale")).first()
    if not spread["scale"]:
        return SHRINKAGE[1]
    extra = max((spread["between"] - spread["chance"]) / spread["scale"], 1e-9)
    return float(np.clip(1 / extra - 1, *SHRINKAGE))


def document_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], host: Column, path: Column, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The probability that each document is good, from its text, host and path.

    Returns ``id_col``, ``text_score`` (the text alone), ``host_rate`` and
    ``path_rate`` (shrunk rates of good documents there), ``score`` and
    ``kept`` (a score of at least ``least``). A null host or path is a place
    of its own. A null, empty or blank text has no evidence for it: its scores
    are 0 and it isn't kept, nor does it count for its place. Rows that repeat
    an id have a row each.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), host.cast("string").alias("host"), path.cast("string").alias("path"), F.col(text_col).alias("text"))
    rows = rows.withColumn("text", F.when(F.col("text").rlike(r"\S"), F.col("text")))
    scored = stored(rows.where("text is not null").mapInArrow(_score(*model), "id long, host string, path string, text_odds double"), "text-quality")
    chance = 1 / (1 + F.exp(-F.col("text_odds")))
    paths = stored(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.avg(chance).alias("path_mean")), "path-quality")
    total = paths.agg((F.sum(F.col("n") * F.col("path_mean")) / F.sum("n")).alias("p")).first()["p"]
    overall = F.lit(float(np.clip(0.5 if total is None else total, 1e-6, 1 - 1e-6)))
    hosts = paths.groupBy("host").agg((F.sum(F.col("n") * F.col("path_mean")) / F.sum("n")).alias("host_mean"), F.sum("n").alias("n"))
    k = _strength(hosts, "host_mean", overall)
    hosts = hosts.select(F.col("host").alias("of"), ((F.col("n") * F.col("host_mean") + k * overall) / (F.col("n") + k)).alias("host_rate"))
    places = paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of")
    k = _strength(places, "path_mean", F.col("host_rate"))
    places = places.select(F.col("host").alias("of"), F.col("path").alias("at"), "host_rate", ((F.col("n") * F.col("path_mean") + k * F.col("host_rate")) / (F.col("n") + k)).alias("path_rate"))
    found = scored.join(places, F.col("host").eqNullSafe(F.col("of")) & F.col("path").eqNullSafe(F.col("at")))
    score = 1 / (1 + F.exp(-(F.col("text_odds") + _logit(F.col("path_rate")) - _logit(overall))))
    found = found.select(F.col("id").alias(id_col), chance.alias("text_score"), "host_rate", "path_rate", score.alias("score"), (score >= least).alias("kept"))
    none = F.lit(0.0)
    return found.unionByName(rows.where("text is null").select(F.col("id").alias(id_col), none.alias("text_score"), none.alias("host_rate"), none.alias("path_rate"), none.alias("score"), F.lit(False).alias("kept")))
