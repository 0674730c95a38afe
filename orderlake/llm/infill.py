"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut into units: a run of ASCII letters, or any other single
character. Two cut points, drawn from a hash of the document's id, give a
prefix, a middle and a suffix, and markers say which is which.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import sliced, text_bytes

#: Bytes of text in a block of the tree.
BLOCK = 1024
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents, those that are rearranged, and of 100 of these, those whose suffix comes first.
REARRANGED, SUFFIX_FIRST = 90, 20

_MARKERS = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


class UnitTree:
    """Finds the n-th unit of a text: a Fenwick tree over blocks of ``BLOCK`` bytes that counts units and characters.

    ``units`` and ``chars`` say for each byte whether a unit or a character begins there.
    """

    def __init__(self, units: np.ndarray, chars: np.ndarray):
        self.units, self.chars = units, chars
        at = np.arange(0, len(units), BLOCK)
        sums = np.zeros((len(at) + 1, 2), np.int64)
        if len(at):
            np.cumsum(np.stack([np.add.reduceat(x, at, dtype=np.int64) for x in (units, chars)], axis=1), axis=0, out=sums[1:])
        i = np.arange(len(sums))
        self.counts = (sums - sums[i - (i & -i)]).tolist()
        self.n_units, self.n_chars = sums[-1].tolist()

    def find(self, n: int) -> tuple[int, int]:
        """The byte at which unit ``n`` (from 0) begins, and the characters before it; the text's end if there is none."""
        if n >= self.n_units:
            return len(self.units), self.n_chars
        block, before, step = 0, 0, 1 << len(self.counts).bit_length()
        while step := step >> 1:
            if block + step < len(self.counts) and self.counts[block + step][0] <= n:
                block += step
                n -= self.counts[block][0]
                before += self.counts[block][1]
        a = block * BLOCK
        inside = int(np.flatnonzero(self.units[a : a + BLOCK])[n])
        return a + inside, before + int(np.count_nonzero(self.chars[a : a + inside]))


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        data, bounds = text_bytes(batch.column(1))
        chars, letter = (data & 0xC0) != 0x80, _LETTER[data]
        units = chars.copy()
        units[1:] &= ~(letter[1:] & letter[:-1])
        units[bounds[:-1][bounds[:-1] < len(data)]] = True
        rows = []
        for a, b, *draws in zip(bounds[:-1].tolist(), bounds[1:].tolist(), *[batch.column(i).to_pylist() for i in range(2, 6)], strict=True):
            text, tree = data[a:b].tobytes(), UnitTree(units[a:b], chars[a:b])
            n = tree.n_units
            if not text or draws[2] % 100 >= REARRANGED or any(m in text for m in _MARKERS):
                rows.append((n, "plain", None, None, text))
                continue
            (p, p_chars), (m, m_chars) = (tree.find(cut) for cut in sorted(d % (n + 1) for d in draws[:2]))
            prefix, middle, suffix = (_MARKERS[0] + text[:p], _MARKERS[2] + text[p:m], _MARKERS[1] + text[m:])
            spm = draws[3] % 100 < SUFFIX_FIRST
            rows.append((n, "spm" if spm else "psm", p_chars, m_chars - p_chars, (suffix + prefix if spm else prefix + suffix) + middle))
        columns = zip(*rows, strict=True)
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays[:4], arrays[4].cast(pa.string())], ["id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: str = "1") -> DataFrame:
    """One row per document: ``id_col``, ``n`` (its units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``, which leaves the text as it is. Plain are a tenth of the
    documents, empty and null texts (``output`` is then empty), and texts that
    contain a marker. The draws depend on ``seed`` and the id alone, so rows
    that repeat an id are cut by the same numbers; a null id counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), *draws)
    found = rows.mapInArrow(_rearranged, "id long, n long, form string, prefix_chars long, middle_chars long, output string")
    return found.withColumnRenamed("id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    psm = F.concat(parts[1], parts[3], parts[2])
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(F.concat(parts[2], parts[3], parts[1]))
