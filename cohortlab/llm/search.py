"""Ranked lexical search with hashed max-sketches.

A first pass over the documents gathers the collection's statistics for the terms that the queries ask for.
A second pass folds the term impacts of each document into a short sketch that keeps the largest impact of
every coordinate.  One product of the sketches and the queries' weights bounds all scores from above.  Each task then scores
documents exactly, in the order of falling bounds, until no bound reaches the lowest of the best scores so far.

Texts are never shuffled.  A task hands on only its best documents for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.staging import read_table, staged
from cohortlab.llm.textbytes import FOLD, POWERS, mix, text_runs

#: Coordinates of a sketch.
WIDTH = 1024
#: Queries searched for in one pass, by their number and their bytes of text; a longer list takes more passes.
BLOCK_QUERIES, BLOCK_BYTES = 1024, 4 << 20
#: Documents scored exactly before the bounds are looked at again.
STEP = 32
NO_ID = np.iinfo(np.int64).max


def term_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and 64-bit hash of each term: a run of ASCII letters, digits and characters beyond ASCII, A-Z lower-cased."""
    low = FOLD[data]
    inside = low != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    begin = starts[:-1][starts[:-1] < len(data)]
    opens[begin] = inside[begin]
    first = np.flatnonzero(opens)
    if not len(first):
        return first, np.zeros(0, np.uint64)
    place = np.arange(first[0], len(data)) - np.repeat(first, np.diff(np.append(first, len(data))))
    with np.errstate(over="ignore"):
        # The scrambled position tells apart long terms whose parts only change places.
        power = POWERS[place & 1023] + (place >> 10).astype(np.uint64) * POWERS[7]
        value = np.add.reduceat(low[first[0] :] * power, first - first[0])
    return np.searchsorted(starts[:-1], first, "right") - 1, mix(value)


class QueryBlock:
    """The terms of some queries: all distinct ones, sorted, and for each query the places of its own among them."""

    def __init__(self, texts: list[str | None]):
        found = [np.unique(term_hashes(data, starts)[1]) for text in texts for _, _, data, starts in text_runs(pa.array([text], pa.string()))]
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
        self.queries = [np.searchsorted(self.terms, own) for own in found]

    def counts(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms of each text, then text, term and frequency of every query term in a text, by text and term."""
        text, term = term_hashes(data, starts)
        sizes = np.bincount(text, minlength=len(starts) - 1)
        if not len(self.terms):
            return sizes, *(np.zeros(0, np.int64) for _ in range(3))
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        asked = self.terms[at] == term
        key, often = np.unique(text[asked] * len(self.terms) + at[asked], return_counts=True)
        return sizes, key // len(self.terms), key % len(self.terms), often


def _statistics(block: QueryBlock):
    """For each task: documents with terms and all their terms (at term -1), documents holding each query term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, total, holding = 0, 0, np.zeros(len(block.terms), np.int64)
        for batch in batches:
            for _, _, data, starts in text_runs(batch.column(0)):
                sizes, _, term, _ = block.counts(data, starts)
                documents, total = documents + int((sizes > 0).sum()), total + int(sizes.sum())
                holding += np.bincount(term, minlength=len(holding))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(-1, held)), pa.array(np.append(documents, holding[held])), pa.array(np.append(total, 0 * held))],
            names=["term", "documents", "total"],
        )
    return run


class _Best:
    """The best documents so far for one query: highest scores first, equal ones by ascending id."""

    def __init__(self, k: int):
        self.k, self.score, self.doc = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, score: np.ndarray, doc: np.ndarray) -> None:
        score, doc = np.append(self.score, score[score > 0]), np.append(self.doc, doc[score > 0])
        order = np.lexsort((doc, -score))[: self.k]
        self.score, self.doc = score[order], doc[order]

    @property
    def threshold(self) -> int:
        """A document that scores less cannot enter."""
        return int(self.score[-1]) if len(self.score) == self.k else 1


def _searched(block: QueryBlock, weights: np.ndarray, documents: int, total: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold = (block.terms % np.uint64(WIDTH)).astype(np.int64)
        asked = np.zeros((WIDTH, len(block.queries)), np.float32)
        for i, own in enumerate(block.queries):
            np.add.at(asked[:, i], fold[own], weights[own])
        best = [_Best(k) for _ in block.queries]
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for first, end, data, starts in text_runs(batch.column(1)):
                sizes, text, term, often = block.counts(data, starts)
                length = 10 + 90 * sizes * documents // total
                impact = 1_000_000_000 * often // (1000 * often + 8 * length[text])
                key = text * len(block.terms) + term
                for low in range(0, end - first, 4096):  # bounds for so many documents at a time
                    part = slice(*np.searchsorted(text, (low, low + 4096)))
                    sketch = np.zeros((min(4096, end - first - low), WIDTH), np.float32)
                    np.maximum.at(sketch, (text[part] - low, fold[term[part]]), impact[part])
                    # Single precision may round down: the margin keeps the bounds above the scores.
                    bounds = (sketch @ asked) * np.float32(1.001)
                    for i, own in enumerate(block.queries):
                        bound = bounds[:, i]
                        rows = np.flatnonzero(bound >= best[i].threshold)
                        rows = rows[np.argsort(-bound[rows])]
                        at = 0
                        while at < len(rows) and bound[rows[at]] >= best[i].threshold:
                            doc = rows[at : at + STEP] + low
                            wanted = doc[:, None] * len(block.terms) + own
                            place = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
                            score = np.where(key[place] == wanted, impact[place] * weights[own], 0).sum(axis=1)
                            best[i].add(score, ids[first + doc])
                            at += STEP
        for i, found in enumerate(best):
            if len(found.doc):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found.doc), i)), pa.array(found.doc, mask=found.doc == NO_ID), pa.array(found.score)],
                    names=["query", "doc_id", "score"],
                )
    return run


def _search_block(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    spark = docs.sparkSession
    block = QueryBlock([text for _, text in items])
    statistics = docs.select("text").mapInArrow(_statistics(block), "term long, documents long, total long")
    rows = statistics.groupBy("term").agg(F.sum("documents"), F.sum("total")).collect()  # at most one row per query term
    found = {term: (documents, total) for term, documents, total in rows}
    documents, total = found.get(-1, (0, 0))
    weights = np.array(
        [math.floor(1000 * math.log((2 * documents + 2) / (2 * found.get(i, (0, 0))[0] + 1))) for i in range(len(block.terms))], np.int64
    )
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query long, item_id long")
    best = docs.mapInArrow(_searched(block, weights, documents, max(total, 1), k), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` (doc_id, text) for each row of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by ascending doc_id, null ids last.  Only scores above 0
    count, so a query may have fewer rows or none, as one with a null or empty text has.  Fully repeated rows of
    ``queries`` count once; the same item_id with another text is a query of its own.  Repeated rows of
    ``docs`` are documents of their own.  Texts are read whole; other columns are not read.
    Terms are told apart by hashes of 64 bits.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    asked = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    results, block, size = [], [], 0
    for item, text in asked.toLocalIterator():
        block.append((item, text))
        size += len(text or "")
        if len(block) == BLOCK_QUERIES or size >= BLOCK_BYTES:
            results.append(staged(_search_block(docs, block, k)))
            block, size = [], 0
    if block or not results:
        results.append(_search_block(docs, block, k))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
