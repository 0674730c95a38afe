"""Language identification with error-correcting output codes.

Every language has a codeword of signs. One binary classifier per position
predicts the sign from letter n-grams, and the language whose codeword has the
smallest total logistic loss is chosen, so that single wrong classifiers are
outvoted in proportion to how sure they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.linear import fit_logistic, gram_counts, letter_grams, mean_scores
from orderlake.llm.text import slices

UNKNOWN = "und"
#: Training texts of one language, about. Their hashed n-grams are gathered on the driver, 16 kB each.
TRAINING_TEXTS = 400
#: Below this lead of the best language over the next, a prediction is called ambiguous.
CLEAR_LEAD = 0.2


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def codewords(n: int) -> np.ndarray:
    """A row of signs for each of ``n`` languages: every two-way split up to five, else random splits."""
    if n <= 5:
        columns = [[1 if i == 0 or not (k >> (i - 1)) & 1 else -1 for i in range(n)] for k in range(1, 2 ** (n - 1))]
        return np.array(columns).reshape(-1, n).T
    rng = np.random.default_rng(3)
    length = int(np.ceil(10 * np.log2(n)))
    drawn = [np.array([rng.permutation(np.resize([-1, 1], n)) for _ in range(length)]).T for _ in range(50)]
    return min(drawn, key=lambda codes: np.max((codes @ codes.T)[~np.eye(n, dtype=bool)]))


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            rows = gram_counts(*letter_grams(batch.column(1)[part]))
            yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "shares"])


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language in ``lang_col``, picked by a hash of the id.

    Rows without a language or text are passed over. Without any other rows the model knows no language.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    counts = known.groupBy("lang").agg(F.count("*").alias("n"))
    sample = known.join(F.broadcast(counts), "lang").where(F.pmod(F.xxhash64("id"), F.col("n")) < per_language)
    rows = sorted((r["lang"], bytes(r["shares"])) for r in sample.select("lang", "text").mapInArrow(_shares, "lang string, shares binary").toLocalIterator())
    languages = sorted({lang for lang, _ in rows})
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((len(languages), 1)), np.zeros((1, 1)), np.zeros(1))
    codes, shares = codewords(len(languages)), np.array([np.frombuffer(s, np.float32) for _, s in rows])
    weights, bias = fit_logistic(shares, codes[[languages.index(lang) for lang, _ in rows]].astype(np.float32))
    return LanguageModel(languages, codes, weights, bias)


def decode(scores: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Probability of each codeword (columns) for each row of classifier scores, from its total logistic loss."""
    loss = np.logaddexp(0, -scores[:, None, :] * codes[None]).sum(axis=2)
    weight = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return weight / weight.sum(axis=1, keepdims=True)


def _predict(model: LanguageModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                texts = batch.column(1)[part]
                lettered = np.array([bool(t.as_py()) and any(map(str.isalpha, t.as_py())) for t in texts])
                if len(model.languages) > 1:
                    chance = decode(mean_scores(*letter_grams(texts), model.weights, model.bias), model.codes)
                else:
                    chance = np.ones((len(texts), len(model.languages)))
                if not model.languages:
                    lettered[:] = False
                    chance = np.zeros((len(texts), 1))
                best = chance.argmax(axis=1)
                top = np.sort(chance, axis=1)
                lead = top[:, -1] - (top[:, -2] if chance.shape[1] > 1 else 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[part],
                        pa.array([model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]),
                        pa.array(np.where(lettered, top[:, -1], 0.0)),
                        pa.array(~lettered | (lead < CLEAR_LEAD)),
                    ],
                    ["id", "lang_pred", "score", "ambiguous"],
                )

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The most likely language of every text: ``id_col``, ``lang_pred``, ``score`` and ``ambiguous``.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text when the model knows no language. Only the text is looked at, so rows
    that repeat an id have a row each.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_predict(model), "id long, lang_pred string, score double, ambiguous boolean").withColumnRenamed("id", id_col)
