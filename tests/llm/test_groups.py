"""Near-duplicate documents and vectors against comparisons of every pair."""

import itertools
import random

import numpy as np

from orderlake.llm.minhash import linked_within, near_duplicates
from orderlake.llm.phrases import without_known_passages
from orderlake.llm.vectors import near_vectors


def components(ids, links):
    low = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def test_documents_match_every_pair_compared(spark):
    rng = random.Random(1)
    base = [[f"w{rng.randrange(500)}" for _ in range(40)] for _ in range(6)]
    texts = [None, "", "  \n", "one two", "ONE two", "x" * 50_000]
    for words in base:
        for edits in range(7):
            changed = list(words)
            for _ in range(edits // 2):
                changed[rng.randrange(40)] = "new"
            texts.append(" ".join(changed))
    rows = [(i, t, "kept out") for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string"), shingle_words=4).collect()
    sets = {i: shingles(t, 4) for i, t, _ in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    low = components(sets, links)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), low[i], low[i] == i) for i in sets}


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def clashing_words():
    """Two words of 1,024 letters that a polynomial over 64 bits cannot tell apart, whatever its base."""
    signs = [bin(i).count("1") % 2 for i in range(1024)]
    return "".join("ab"[s] for s in signs), "".join("ba"[s] for s in signs)


def test_long_words_are_told_apart(spark):
    first, second = clashing_words()
    docs = spark.createDataFrame([(1, first), (2, second), (3, f"{first}")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, shingle_words=4).collect()} == {1: 1, 2: 2, 3: 1}
    fill = " ".join(f"w{i}" for i in range(9))
    passages = spark.createDataFrame([(1, f"{fill} {first}"), (2, f"{fill} {second}"), (3, f"{fill} {first}")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in without_known_passages(passages, words=10).collect()} == {1: 0, 2: 0, 3: 10}


def test_vectors_of_any_size_link(spark):
    rows = [(i, [x * size, y * size], 1) for i, (x, y, size) in enumerate([(1.0, 0.1, 1e200), (1.0, 0.1001, 1e-200), (1.0, 0.1, 1.0), (-1.0, 0.1, 1e300), (1.0, 0.1002, 5e-310)])]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {0: (3, 0), 1: (3, 0), 2: (3, 0), 3: (0, 3), 4: (3, 0)}


def test_blocks_link_what_was_apart():
    sets = [np.arange(a, a + 10, dtype=np.uint64) for a in (0, 1, 50, 2)]
    assert {frozenset(x) for x in linked_within(np.arange(4), np.arange(4), sets, 80)} == {frozenset((0, 1)), frozenset((1, 3))}


def test_vectors_match_every_pair_compared(spark):
    rng = np.random.default_rng(1)
    centers = rng.standard_normal((5, 16))
    vectors = [(c + rng.standard_normal(16) * 0.15).tolist() for c in centers for _ in range(8)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v, None if i % 9 == 8 else i % 2) for i, v in enumerate(vectors)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    usable = [(i, np.array(v), label) for i, v, label in rows if v and None not in v and label is not None and np.isfinite(v).all() and any(v)]
    links = [(a, b) for (a, x, p), (b, y, q) in itertools.combinations(usable, 2) if p == q and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93]
    low = components(range(len(rows)), links)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (sum(i in x for x in links), low[i], low[i] == i) for i in range(len(rows))}
