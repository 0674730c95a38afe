"""How the words of each source differ from those of the other sources in its language.

The counts of a source's terms form a segment tree. Trees are built together,
level by level, and equal subtrees are one node, whoever they belong to. Two
trees are compared by walking down both at once; a pair of nodes that comes up
again costs nothing more. Terms are dealt into ranges, and each range is
compared by its own task, so no task holds a whole vocabulary.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import stored
from orderlake.llm.text import sliced

#: Terms in a range, and sources in a block; a task compares two blocks over one range.
RANGE_TERMS, BLOCK_SOURCES = 4096, 64
#: Different terms that a task counts before it passes them on.
HELD_TERMS = 400_000
#: Bytes of text cut into terms at once.
PIECE_BYTES = 4_000_000
#: Probabilities are whole parts of this, and every term counts as seen this often more.
SCALE, EXTRA = 1_000_000_000, 5

_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _terms(text: str) -> Counter[bytes]:
    """How often each term is in a text, a few megabytes at a time."""
    found, data, at = Counter(), text.encode().translate(_TERM_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        found.update(data[at:end].split())
        at = end
    return found


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term for each language and source, summed within the task."""
    times, docs, held = defaultdict(Counter), defaultdict(Counter), 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in times.items():
            terms, seen = list(found), docs[lang, source]
            columns = [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(terms, pa.binary()).cast(pa.string())]
            columns += [pa.array([c[t] for t in terms], pa.int64()) for c in (found, seen)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "times", "docs"])
        times.clear()
        docs.clear()

    for batch in sliced(batches, 2):
        for lang, source, text in zip(*[batch.column(i).to_pylist() for i in range(3)], strict=True):
            terms = _terms(text)
            known = times[lang, source]
            held -= len(known)
            known.update(terms)
            held += len(known)
            docs[lang, source].update(terms.keys())
        if held > HELD_TERMS:
            yield from rows()
            held = 0
    yield from rows()


def scaled(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * count / total)``, three digits at a time so that nothing leaves 64 bits."""
    out, rest = np.divmod(count, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return 1 + out


class SharedTrees:
    """Segment trees over the columns of ``counts`` (a row for each tree), in which equal subtrees are one node.

    ``children[k]`` has the two nodes of level ``k + 1`` under each node of level ``k``; level 0 holds the roots.
    Nodes of the last level are places in ``values``.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        padded = np.full((len(counts), width), -1, np.int64)  # no term
        padded[:, : counts.shape[1]] = counts
        self.values, nodes = np.unique(padded, return_inverse=True)
        nodes, self.children = nodes.reshape(padded.shape), []
        while nodes.shape[1] > 1:
            pairs = (nodes[:, ::2] * (nodes.max() + 1) + nodes[:, 1::2]).ravel()
            _, first, node = np.unique(pairs, return_index=True, return_inverse=True)
            self.children.insert(0, np.stack([nodes[:, ::2].ravel()[first], nodes[:, 1::2].ravel()[first]], axis=1))
            nodes = node.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def distance(self, a: int, b: int, total_a: int, total_b: int) -> int:
        """Sum over all terms of the difference of their probabilities in two trees. Equal node pairs are priced once."""
        levels, pairs = [], np.array([[self.roots[a], self.roots[b]]])
        for children in self.children:
            below = np.stack([children[pairs[:, 0]], children[pairs[:, 1]]], axis=2).reshape(-1, 2)
            size = below[:, 1].max() + 1
            keys, place = np.unique(below[:, 0] * size + below[:, 1], return_inverse=True)
            levels.append(place.reshape(-1, 2))
            pairs = np.stack([keys // size, keys % size], axis=1)
        x, y = self.values[pairs[:, 0]], self.values[pairs[:, 1]]
        price = np.abs(scaled(x + EXTRA, np.int64(total_a)) - scaled(y + EXTRA, np.int64(total_b)))
        price[x < 0] = 0
        for place in reversed(levels):
            price = price[place].sum(axis=1)
        return int(price[0])

    def occurring(self, a: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and counts of the terms that tree ``a`` has, found by leaving out subtrees without any."""
        empty = self.values <= 0
        blanks = [empty]
        for children in reversed(self.children):
            blanks.insert(0, blanks[0][children].all(axis=1))
        places, nodes = np.zeros(1, np.int64), self.roots[a : a + 1]
        for children, blank in zip(self.children, blanks[1:], strict=True):
            places, nodes = (2 * places[:, None] + np.arange(2)).ravel(), children[nodes].ravel()
            places, nodes = places[~blank[nodes]], nodes[~blank[nodes]]
        return (places, self.values[nodes]) if not blanks[0][self.roots[a]] else (places[:0], nodes[:0])


def _compared(top: int):
    """Compare the sources of two blocks over one range of terms.

    Rows without a term name a source (null: the whole language) and its total; the others are counts.
    """

    def run(group: pa.Table) -> pa.Table:
        lang, low, high = (group.column(c)[0].as_py() for c in ("lang", "low", "high"))
        rows = list(zip(*[group.column(c).to_pylist() for c in ("source", "block", "term", "times")], strict=True))
        frame = sorted({(s is not None, s or "", b, n) for s, b, t, n in rows if t is None})  # the whole language comes first
        of = {s if named else None: i for i, (named, s, _, _) in enumerate(frame)}
        overall = Counter({t: n for s, _, t, n in rows if t is not None and s is None})
        terms = [t for t, _ in overall.most_common()]  # rare terms together: their counts repeat
        at = {t: i for i, t in enumerate(terms)}
        counts = np.zeros((len(frame), len(terms)), np.int64)
        for s, _, t, n in rows:
            if t is not None:
                counts[of[s], at[t]] = n
        out = []
        trees, totals = SharedTrees(counts) if terms else None, [n for *_, n in frame]
        for i, (_, a, block, total) in enumerate(frame[1:], 1):
            for j, (_, b, other, _) in enumerate(frame[i + 1 :], i + 1):
                if {block, other} == {low, high}:
                    out.append((lang, a, "pair", b, trees.distance(i, j, total, totals[j]) if trees else 0))
            if low == high and trees:
                places, own = trees.occurring(i)
                more = scaled(own + EXTRA, np.int64(total)) - scaled(counts[0, places] + EXTRA, np.int64(totals[0]))
                found = sorted((-v, terms[p].encode(), terms[p]) for v, p in zip(more.tolist(), places.tolist(), strict=True) if v > 0)
                out += [(lang, a, "term", t, -v) for v, _, t in found[:top]]
        names = ["lang", "source", "part", "item", "value"]
        types = [pa.string()] * 4 + [pa.int64()]
        return pa.table([pa.array([r[k] for r in out], t) for k, t in enumerate(types)], names)

    return run


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare the term probabilities of every source with its language and with each other source of it.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z in
    lower case; terms in fewer than ``least_docs`` documents of a language do
    not count. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``: for part ``pair`` every other source of the language with the sum
    of all differences, and for part ``term`` the ``top`` terms that the source
    has more often than its language. Values are whole parts of ``SCALE``.

    A null text, language or source is an empty one. A source without terms is
    compared like any other; a language without frequent terms has distances
    of 0. Repeated rows are documents of their own. No documents give no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    found = texts.mapInArrow(_counts, "lang string, source string, term string, times long, docs long")
    counts = stored(found.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs")), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("times").alias("total"), F.sum("docs").alias("in_docs")).where(F.col("in_docs") >= least_docs)
    kept = stored(kept.select("lang", "term", "total"), "frequent-terms")
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("times"))

    own = counts.join(kept.select("lang", "term"), ["lang", "term"]).select("lang", "source", "term", "times")
    groups = texts.select("lang", "source").distinct().join(own.groupBy("lang", "source").agg(F.sum("times").alias("times")), ["lang", "source"], "left")
    groups = stored(groups, "sources")
    langs = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(sizes, "lang", "left").fillna(0)
    langs = stored(langs.select("lang", "terms", "times", F.ceil(F.greatest("terms", F.lit(1)) / RANGE_TERMS).alias("ranges"), F.ceil(F.col("sources") / BLOCK_SOURCES).alias("blocks")), "languages")

    total = (F.coalesce("times", F.lit(0)) + EXTRA * F.col("terms")).alias("times")
    every_range = F.explode(F.sequence(F.lit(0), F.col("ranges") - 1)).alias("range")
    frame = groups.join(langs.drop("times"), "lang").select("lang", "source", F.lit(None).cast("string").alias("term"), total, "blocks", every_range)
    frame = frame.unionByName(langs.select("lang", F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("term"), total, "blocks", every_range))
    entries = own.unionByName(kept.select("lang", F.lit(None).cast("string").alias("source"), "term", F.col("total").alias("times")))
    entries = entries.join(langs.drop("times"), "lang").select("lang", "source", "term", "times", "blocks", F.pmod(F.xxhash64("term"), F.col("ranges")).alias("range"))

    rows = frame.unionByName(entries).withColumn("block", F.when(F.col("source").isNotNull(), F.pmod(F.xxhash64("source"), F.col("blocks"))))
    blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    of_one = F.transform(blocks, lambda k: F.struct(F.least(k, F.col("block")).alias("low"), F.greatest(k, F.col("block")).alias("high")))
    of_all = F.flatten(F.transform(blocks, lambda k: F.transform(F.sequence(k, F.col("blocks") - 1), lambda m: F.struct(k.alias("low"), m.alias("high")))))
    rows = rows.select("*", F.explode(F.when(F.col("block").isNull(), of_all).otherwise(of_one)).alias("both")).select("lang", "range", "both.*", "source", "block", "term", "times")
    parts = rows.groupBy("lang", "range", "low", "high").applyInArrow(_compared(top), "lang string, source string, part string, item string, value long")

    parts = stored(parts, "differences")
    pairs = parts.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.unionByName(pairs.select("lang", F.col("item").alias("source"), "part", F.col("source").alias("item"), "value"))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    terms = parts.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(terms)
