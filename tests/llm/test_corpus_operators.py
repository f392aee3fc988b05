"""Scoring, mixing and packing operators on rows that the tests build, odd ones included."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_repeated_lines, pack_batches
from cohortlab.llm.language import fit_text_model, identified_languages
from cohortlab.llm.mixing import sampled_documents
from cohortlab.llm.packing import bucket_limits, packed_batches, packed_documents
from cohortlab.llm.token_counts import VOCABULARY, token_counts
from cohortlab.llm.toxicity import toxicity_scores
from cohortlab.llm.urls import judged_addresses

ODD = [(9001, None), (9002, ""), (9003, "  \n"), (9004, "word " * 30_000), (9004, "word " * 30_000)]


def test_token_counts_equal_the_library(spark):
    rng = random.Random(4)
    alphabet = " \n\t'strvledm1aB.!é　ß"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(300))) for _ in range(300)]
    texts += ["don't we'll 'S ''s", "a<|endoftext|>b", "x" * 3000, None, ""]
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    expected = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, path).collect()} == expected


def test_toxicity_finds_held_out_documents_and_their_sentence(spark):
    rng = random.Random(6)
    plain = lambda: " ".join(rng.choice("red blue green stone river cloud grass light".split()) for _ in range(8)) + ". "
    # Insults made up for the test.
    bad = lambda: f"You are a {rng.choice(['vilething', 'foulbeast'])} and more. "
    rows = [(i, plain() + (bad() if i % 4 == 0 else plain()) + plain(), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400] + [(401, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    assert all((found[i].score >= 0.7) == bool(y) for i, _, y in rows)
    assert len(found[400].sentences) == 1 and found[400].sentences[0].startswith("You are a")
    assert found[9001].score == found[9002].score == found[9003].score == 0
    assert {r.score for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}


def test_urls_follow_rules_then_the_models(spark):
    name = lambda i: "abcdefghijklm"[i % 13] + "nopqrstuvwxyz"[i // 13 % 13]
    rows = [(10 + i, f"https://news.example.net/en/{name(i)}") for i in range(150)]
    rows += [(1000 + i, f"http://pills.shop.net/buy/{name(i)}") for i in range(150)]
    rows += [(1, "https://news.example.com/en/story"), (2, "http://pills.shop.com/buy/now"), (3, None), (4, "no address"), (5, "X://A.ORG/fr/?q#z")]
    found = judged_addresses(spark.createDataFrame(rows, "page_id long, url string")).collect()
    by = {(r.page_id, r.host): r for r in found}
    assert len(found) == len(rows)
    assert by[1, "news.example.com"].verdict == "allow" and by[2, "pills.shop.com"].verdict == "block"
    assert (by[5, "a.org"].path, by[5, "a.org"].rule, by[5, "a.org"].verdict) == ("/fr/", "org/fr/", "allow")
    assert by[3, ""].path == "" and by[4, ""].rule is None
    assert judged_addresses(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_languages_and_texts_in_none(spark):
    rng = random.Random(8)
    words = {"en": "the and with that from this".split(), "de": "der und mit dass von diese".split()}
    text = lambda lang: " ".join(rng.choice(words[lang]) for _ in range(20))
    rows = [(i, text(lang), lang, "s1") for i, lang in enumerate(["en", "de"] * 40)]
    docs = spark.createDataFrame(rows + [(i, t, None, None) for i, t in ODD[:3]] + [(90, text("de"), None, None)],
                                 "doc_id long, text string, lang string, source string")
    nothing = F.lit(None).cast("string")
    found = identified_languages(docs, fit_text_model(docs), F.col("text"), F.col("lang"), nothing, F.col("source"), nothing)
    got = {r.doc_id: r.lid_language for r in found.collect()}
    assert got == {i: lang for i, _, lang, _ in rows} | {9001: "und", 9002: "und", 9003: "und", 90: "de"}


def test_rare_languages_are_known_among_many(spark):
    rng = random.Random(9)
    # Languages made up for the test; the last ones have the fewest documents.
    words = {f"x{i:02}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(5)] for i in range(70)}
    rows = [(" ".join(rng.choices(words[lang], k=20)), lang) for i, lang in enumerate(words) for _ in range(3 if i < 60 else 2)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    nothing = F.lit(None).cast("string")
    found = identified_languages(docs, fit_text_model(docs), F.col("text"), nothing, nothing, nothing, nothing)
    assert {r.doc_id: r.lid_language for r in found.collect()} == {i: lang for i, (_, lang) in enumerate(rows)}


def test_mixing_meets_target_shares(spark):
    rows = [(i, "some plain words here " * 5, "en" if i % 3 else None, "big" if i % 10 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = sampled_documents(docs, {"source": {"=small": 0.2}}, keep=0.1)
    small, every = found.select(
        F.sum(F.when(F.col("source") == "small", F.col("mix_tokens") * F.col("mix_probability"))),
        F.sum(F.col("mix_tokens") * F.col("mix_probability")),
    ).first()
    assert found.count() == 4000 and abs(small / every - 0.2) < 0.01
    assert sampled_documents(docs.limit(0)).count() == 0


def test_packing_is_optimal_and_within_budget(spark):
    length, count = np.array([1, 2, 5, 9, 10, 30]), np.array([5, 1, 4, 2, 7, 1])
    cost = lambda limits: sum(c * (min(x for x in limits if x >= n) - n) for n, c in zip(length, count))
    assert cost(bucket_limits(length, count, 3)) == min(cost((a, b, 30)) for a in length for b in length)
    docs = spark.createDataFrame([(i, i % 97) for i in range(3000)] + [(5000, 9999), (5001, None)], "doc_id long, n int")
    packed = packed_batches(docs, F.col("n").cast("long"), buckets=4, batch_tokens=500).toPandas()
    assert len(packed) == 3002 and not packed.duplicated(["pack_batch", "pack_slot"]).any()
    sizes = packed.groupby("pack_batch").agg(rows=("doc_id", "size"), limit=("pack_limit", "max"))
    assert ((sizes["rows"] * sizes["limit"] <= 500) | (sizes["rows"] == 1)).all()
    assert (packed["pack_tokens"] <= packed["pack_limit"]).all()
    assert packed_batches(docs.limit(0), F.col("n").cast("long")).count() == 0


def test_packing_counts_tokens_also_without_spaces(spark, scratch):
    texts = ["plain words here", "天气很好" * 50, "x9Qz" * 400, "", None, "plain words here"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    expected = sorted((min(i, 4), len(tokenizer.encode(t or "").ids)) for i, t in enumerate(texts))
    docs = spark.createDataFrame([(min(i, 4), t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert sorted((r.doc_id, r.n_tokens) for r in packed_documents(spark, scratch).collect()) == expected
    packed = pack_batches(spark, docs, scratch)
    assert sorted((r.doc_id, r.pack_tokens) for r in packed.collect()) == expected
    assert packed.columns[:3] == docs.columns


def test_documents_in_any_script_outlive_a_repeated_line(spark):
    footer = "Все права на эти материалы защищены"
    rows = [(1, f"Первая статья о погоде\n{footer}"), (2, f"Вторая статья о море\n{footer}"), (3, footer), (4, "...")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    found = {r.doc_id: r.text for r in drop_repeated_lines(spark, docs, "").collect()}
    assert found == {1: rows[0][1], 2: "Вторая статья о море", 4: "..."}


def test_special_strings_at_every_offset(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    special = "<|endoftext|>"
    texts = ["ab " * (i // 3) + "x" * (i % 3) + special + special + " end of it" for i in range(600)]
    found = token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
