"""Ranked search against a plain scoring of every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from cohortlab.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def scored(docs, queries, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in set(queries):
        found = []
        for doc, c in counts:
            if not c:
                continue
            m = 10 + 90 * c.total() * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(terms(text)) if c[t]
            )
            if score > 0:
                found.append((-score, doc is None, doc or 0, doc))
        found.sort(key=lambda row: row[:3])
        out += [(item, rank, row[3], -row[0]) for rank, row in enumerate(found[:k], 1)]
    return sorted(out, key=str)


def test_equals_plain_scoring(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Straße", "ÄB", "日本語", "X1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.choice([1, 5, 40, 200]))) for i in range(600)]
    docs += [(700, None), (701, ""), (702, "?! --"), (703, text(30_000)), (None, text(20)), docs[3], docs[3], (704, docs[3][1])]
    queries = [(i, text(12)) for i in range(30)] + [(40, None), (41, "absent"), (1, "w3 W3 w9"), (42, docs[3][1]), (42, docs[3][1])]
    monkeypatch.setattr(search, "BLOCK_QUERIES", 20)  # more than one pass
    monkeypatch.setattr(search, "WIDTH", 64)  # terms share coordinates
    frame = spark.createDataFrame([(*row, 0, "x") for row in docs], "doc_id long, text string, score long, query string").repartition(5)
    found = search.best_documents(frame, spark.createDataFrame(queries, "item_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == scored(docs, queries, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.best_documents(docs.limit(0), items).count() == 0
    assert search.best_documents(docs, items.limit(0)).count() == 0
