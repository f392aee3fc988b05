"""Duplicate operators against brute force, on rows that the tests build."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from cohortlab.llm.exact_duplicates import exact_duplicate_groups
from cohortlab.llm.groups import link_members
from cohortlab.llm.near_duplicates import dart_signatures, near_duplicate_groups
from cohortlab.llm.textbytes import word_hashes
from cohortlab.llm.vectors import near_duplicate_vectors

DOCS = "doc_id long, text string, node string, component string"


def _components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def _words(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(900, None), (901, ""), (902, "..."), (903, "one two"), (904, "One, two!")]
    for group in range(25):
        base = _words(rng, rng.choice((12, 60, 300)))
        for copy in range(rng.choice((1, 2, 6))):
            words = list(base)
            for _ in range(copy * len(base) // 100):
                words[rng.randrange(len(words))] = "edited"
            rows.append((len(rows), " ".join(words)))
    sets = {}
    for i, text in rows:
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    expected = _components(sets, linked)
    found = near_duplicate_groups(spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)).collect()
    assert {r.doc_id: r.group_id for r in found} == expected
    assert all(r.kept == (r.doc_id == r.group_id) for r in found)
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_few_similar_members_of_a_large_key_are_linked(spark):
    rng = np.random.default_rng(11)
    sketch = rng.integers(-(1 << 63), 1 << 63, (2500, 2))
    sketch[1:20:2] = sketch[0:20:2] ^ 5
    sketch[1000:2000] = sketch[1000]
    rows = [(key, i, int(x), int(y)) for key in (1, 2) for i, (x, y) in enumerate(sketch)]
    members = spark.createDataFrame(rows, "key long, node long, s1 long, s2 long")
    everything = lambda content: lambda one, others: np.ones(len(others), bool)
    verifier = lambda shared: (lambda pairs: pairs, shared.selectExpr("node", "0 as content", "1 as bytes"))
    found = {(r.a, r.b) for r in link_members(members, 20, verifier, everything).collect()}
    assert {p for p in found if p[0] < 1000} == {(i, i + 1) for i in range(0, 20, 2)}
    assert set(_components(range(1000, 2000), [p for p in found if p[0] >= 1000]).values()) == {1000}


def test_small_keys_are_settled_without_blocks(spark):
    rng = np.random.default_rng(12)
    rows, size = [], [2, 3, 4, 9, 16] * 20
    for key, n in enumerate(size):
        rows += [(key, 100 * key + i, 7, 7) for i in rng.permutation(n).tolist()]
    members = spark.createDataFrame(rows, "key long, node long, s1 long, s2 long")

    def no_blocks(content):
        raise AssertionError("a small key was sent to a block")

    # Only the two last members of each key are similar.
    last = F.element_at(F.array(*map(F.lit, size)), (F.col("b") / 100).cast("int") + 1) - 1
    verifier = lambda shared: (
        lambda pairs: pairs.where((F.col("b") % 100 == last) & (F.col("a") == F.col("b") - 1)),
        shared.selectExpr("node", "0 as content", "1 as bytes"),
    )
    found = {(r.a, r.b) for r in link_members(members, 20, verifier, no_blocks).collect()}
    assert found == {(100 * key + n - 2, 100 * key + n - 1) for key, n in enumerate(size)}


def test_loosely_similar_texts_make_few_links_and_lose_none(spark):
    rng = random.Random(13)
    base = _words(rng, 60)
    rows = []
    for i in range(400):  # each differs from the base in two words, and so from most others by more than the similarity allows
        words = list(base)
        for place in rng.sample(range(60), 2):
            words[place] = rng.choice("xyz") * 5
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[j : j + 5]) for j in range(56)} for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    found = near_duplicate_groups(spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)).collect()
    assert {r.doc_id: r.group_id for r in found} == _components(sets, linked)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    element = rng.integers(1, 1 << 48, 400).astype(np.uint64)
    one, two = rng.integers(1, 9, 400).astype(float), rng.integers(1, 9, 400).astype(float)
    found = dart_signatures(np.repeat([0, 1], 400), np.tile(element, 2), np.concatenate([one, two]), 2, 2000)
    assert abs((found[0] == found[1]).mean() - np.minimum(one, two).sum() / np.maximum(one, two).sum()) < 0.05


def test_exact_duplicates_with_and_without_spilling(spark):
    rows = [(1, "a"), (2, "a"), (3, "a "), (4, None), (5, ""), (6, "x" * 200_000), (7, "x" * 200_000), (None, "b"), (8, "a")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    expected = sorted(
        (i or 0, max((x for x in ids if x), default=None) or 0, len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    )
    for table_bytes in (1 << 20, 1):
        found = exact_duplicate_groups(docs, table_bytes).collect()
        assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.text_sha256) for r in found) == expected
        assert {r.doc_id for r in found if r.kept} == {None, 8, 3, 5, 7}
    assert exact_duplicate_groups(docs.limit(0)).count() == 0


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=(30, 8))
    rows = [(i, (centre[i % 30] + rng.normal(size=8) * 0.25).tolist(), 0) for i in range(400)]
    rows += [(400, rows[3][1], 1), (401, None, 1), (402, [0.0] * 8, 1), (403, [float("nan")] * 8, 1), (404, [], 1), (405, [None] * 8, 1)]
    whole = np.array([v for _, v, _ in rows[:401]])
    unit = whole / np.linalg.norm(whole, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    root = _components(range(406), list(zip(*np.nonzero(near))))
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        i: (int(near[i].sum()) if i < 401 else 0, root[i]) for i in range(406)
    }


def test_words_of_all_scripts():
    def words(*texts):
        raw = [t.encode() for t in texts]
        data = np.frombuffer(b"".join(raw), np.uint8)
        first, text, value = word_hashes(data, np.cumsum([0, *map(len, raw)]))
        assert len(first) == len(text) == len(value)
        return value.tolist()

    assert words("“Привет”—мир…") == words("Привет мир")
    assert words("天气，很好 abc。") == words("天", "气", "很", "好", "abc")
    assert words("ที่นี่x") == words("ที่", "นี่", "x") and len(words("ที่นี่x")) == 3
    assert words("naïve café", "ß") == words("naïve", "café", "ß") and len(words("naïve")) == 1
