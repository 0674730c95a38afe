"""Remove passages that an earlier document already has.

Passages are found as runs of words. Those that recur around a shared anchor
are compiled into an Aho-Corasick automaton for each block of anchors, with
the first document that has them, and all text of the block runs through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.repeats import WORD_RUN, blocks, covered, repeated_spans, with_company, with_spans
from orderlake.llm.text import range_hashes, running_sums, sliced, split_words

#: Bytes of word hashes, eight a word, behind one automaton.
BLOCK_BYTES = 2_000_000
#: Words stand as characters from here on in an automaton.
_FIRST_LETTER = 0x10000


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.hashes, words.first


def recurring(texts: list[np.ndarray], window: int) -> list[np.ndarray]:
    """For each text of words, which of its windows stand more than once in all of them."""
    joined = np.concatenate(texts)
    at = np.arange(len(joined) - window + 1)
    found = range_hashes(running_sums(joined), at, at + window)
    starts = np.cumsum([0, *map(len, texts)])
    inside = np.concatenate([np.arange(a, b - window + 1) for a, b in zip(starts[:-1], starts[1:], strict=True)])
    _, which, counts = np.unique(found[inside], return_inverse=True, return_counts=True)
    again = np.zeros(len(joined), bool)
    again[inside] = counts[which] > 1
    return [again[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]


def _compare(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in blocks(batches, BLOCK_BYTES):
        rows.sort(key=lambda r: r["id"])
        rows, texts = with_company(rows, np.uint64, window, min(WORD_RUN, window))
        if not rows:
            continue
        _, letters = np.unique(np.concatenate(texts), return_inverse=True)
        written = (letters + _FIRST_LETTER).astype("<u4").tobytes().decode("utf-32-le")
        automaton, at, lines = ahocorasick.Automaton(), 0, []
        for row, text, again in zip(rows, texts, recurring(texts, window), strict=True):
            lines.append(written[at : at + len(text)])
            for i in np.flatnonzero(again).tolist():
                phrase = lines[-1][i : i + window]
                if phrase not in automaton:
                    automaton.add_word(phrase, row["id"])
            at += len(text)
        if not len(automaton):
            continue
        automaton.make_automaton()
        out = [(row["id"], row["start"] + end + 1 - window, row["start"] + end + 1) for row, line in zip(rows, lines, strict=True) for end, first in automaton.iter(line) if first < row["id"]]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["id", "start", "end"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        words = split_words(batch.column(1))
        data, rows = words.data.tobytes(), []
        for i, (doc, starts, ends) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 2, 3)), strict=True)):
            a, b = int(words.first[i]), int(words.first[i + 1])
            gone = covered(b - a, starts, ends)
            places = zip(words.start[a:b][~gone].tolist(), words.end[a:b][~gone].tolist(), strict=True)
            rows.append((doc, b - a, int(gone.sum()), b" ".join([data[x:y] for x, y in places]).decode()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["id", "n_words", "n_removed", "kept"])


def without_known_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 50) -> DataFrame:
    """Cut every word covered by ``words`` consecutive words that a document with a smaller id also has.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by single spaces. A null text has no words. Passages never
    span two documents. Rows without an id are returned whole; of rows that
    share an id and a text, none counts as earlier.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = repeated_spans(texts, _word_hashes, np.dtype(np.uint64), words, min(WORD_RUN, words), partial(_compare, words), keep_first=True)
    return with_spans(texts, spans).mapInArrow(_cut, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)
