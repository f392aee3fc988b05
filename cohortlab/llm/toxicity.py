"""Toxic documents and the sentences that make them so, learned from document labels alone.

Multiple-instance learning: a document is a bag of sentences, and toxic if any sentence is.  A sentence has
a probability from its words; the document's follows by noisy-or, one minus the product of its sentences'
chances to be clean.  Training moves the words' weights by the gradient of the documents' likelihood, so blame
settles on the sentences that set toxic documents apart, and those can be pointed out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.staging import read_table
from cohortlab.llm.textbytes import FOLD, mix, text_runs, word_hashes

FEATURE_BITS = 20
#: Labelled documents of each kind that the model is fitted to, at most.
MOST_TOXIC, MOST_CLEAN = 3_000, 5_000
#: A word or stem has a weight if toxic documents hold it more often than chance, by so many standard errors.
LEAST_EXCESS = 3.0
#: Bytes of the stems that words are also known by, so that inflected forms learn from each other.
STEMS = (4, 5, 6)
STEPS = 100
THRESHOLD = 0.7
ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


def _sentences(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A row of features for the words and for each kind of stem; the words' sentences; each sentence's text and first byte."""
    first, text, word = word_hashes(data, starts)
    ends = np.concatenate([[0], np.cumsum(ENDS[data])])[first]
    new = np.flatnonzero(np.append(True, (ends[1:] != ends[:-1]) | (text[1:] != text[:-1]))) if len(first) else first
    sentence = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(first))))
    features = [word]
    stem, alive = np.zeros(len(word), np.uint64), np.ones(len(word), bool)
    for i in range(max(STEMS)):
        at = first + i
        alive &= at < starts[text + 1]
        letter = FOLD[data[np.minimum(at, len(data) - 1)]] if len(first) else word
        alive &= letter > 0
        stem = stem << np.uint64(8) | np.where(alive, letter, 0).astype(np.uint64)
        if i + 1 in STEMS:
            features.append(mix(stem))
    return np.stack(features) >> np.uint64(64 - FEATURE_BITS), sentence, text[new], first[new]


def _probability(weights: np.ndarray, bias: float, feature: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.bincount(sentence, weights[feature], n) + bias, -30, 30)))


def _known(weights: np.ndarray, features: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features that have a weight, and their sentences."""
    kind, word = np.nonzero(weights[features])
    return features[kind, word].astype(np.int64), sentence[word]


def fit_sentence_model(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Word weights and bias of the sentence model, by the gradient of the documents' noisy-or likelihood."""
    parts, sentences = [], 0
    for first, _, data, starts in text_runs(texts):
        f, s, t, _ = _sentences(data, starts)
        parts.append((f, s + sentences, t + first))
        sentences += len(t)
    weights, bias = np.zeros(1 << FEATURE_BITS), -6.0
    toxic = toxic.astype(bool)
    if not sentences or not toxic.any() or toxic.all():
        return weights.astype(np.float32), bias
    held, held_toxic = np.zeros(len(weights)), np.zeros(len(weights))
    text = np.concatenate([t for _, _, t in parts])
    for f, s, _ in parts:
        for kind in f:
            pair = text[s].astype(np.int64) << FEATURE_BITS | kind.astype(np.int64)
            pair.sort()
            pair = pair[np.append(True, pair[1:] != pair[:-1])] if len(pair) else pair
            name = pair & ((1 << FEATURE_BITS) - 1)
            held += np.bincount(name, minlength=len(held))
            held_toxic += np.bincount(name, toxic[pair >> FEATURE_BITS], len(held))
    share = toxic.mean()
    telling = held_toxic - share * held > LEAST_EXCESS * np.sqrt(np.maximum(held, 1) * share * (1 - share))
    feature, sentence = map(np.concatenate, zip(*(_known(telling, f, s) for f, s, _ in parts)))
    names, feature = np.unique(feature, return_inverse=True)
    w, mean, square = np.zeros(len(names) + 1), 0.0, 0.0
    w[-1] = bias
    for step in range(1, STEPS + 1):
        p = _probability(w, w[-1], feature, sentence, sentences)
        clean = np.bincount(text, np.log1p(-np.minimum(p, 1 - 1e-9)), len(toxic))
        any_toxic = np.maximum(-np.expm1(clean), 1e-9)
        slope = np.where(toxic[text], -p * np.exp(clean[text]) / any_toxic[text], p)
        gradient = np.append(np.bincount(feature, slope[sentence], len(names)), slope.sum()) / len(toxic)
        gradient[:-1] += 2e-6 * w[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w -= 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - 1e-3, 0)
    weights[names] = w[:-1]
    return weights.astype(np.float32), float(w[-1])


def _scored(names: np.ndarray, values: np.ndarray, bias: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[names] = values
        for batch in batches:
            for row, end, data, starts in text_runs(batch.column(1)):
                feature, sentence, text, begin = _sentences(data, starts)
                feature, sentence = _known(weights, feature, sentence)
                p = _probability(weights, bias, feature, sentence, len(text))
                clean = np.bincount(text, np.log1p(-np.minimum(p, 1 - 1e-9)), end - row) * bool(len(names))
                found = np.flatnonzero(p >= 0.5)
                stops = np.flatnonzero(ENDS[data])
                stop = np.append(stops + 1, len(data))[np.searchsorted(stops, begin[found])]
                spans = [bytes(data[b:e]).decode() for b, e in zip(begin[found], np.minimum(stop, starts[text[found] + 1]))]
                offsets = np.searchsorted(text[found], np.arange(end - row + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(1 - np.exp(clean)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(spans, pa.string()))],
                    names=["doc_id", "score", "sentences"],
                )
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The probability that each text of ``docs`` (doc_id, text) is toxic, and its offending sentences.

    Learns from ``labels`` (doc_id, toxic 0 or 1; other values are ignored): up to 3,000 toxic and 5,000 clean
    documents, drawn by a hash of doc_id.  One row per input row: doc_id, score (0 to 1) and sentences (those that are more
    likely toxic than not, in order).

    Null and empty texts and texts without a word have score 0, and so has every text if the labels hold no toxic or no clean
    document.  Repeated rows are scored alike.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    drawn = [
        labels.where(F.col("toxic") == kind).select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for kind, most in ((1, MOST_TOXIC), (0, MOST_CLEAN))
    ]
    sample = docs.join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").select("text", "toxic").toArrow()
    weights, bias = fit_sentence_model(sample["text"].combine_chunks(), sample["toxic"].to_numpy())
    names = np.flatnonzero(weights)
    return docs.mapInArrow(
        _scored(names, weights[names], bias if len(names) else -30.0), "doc_id long, score double, sentences array<string>"
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labels; the rest is held out to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    return toxicity_scores(read_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "sentences"
    )
