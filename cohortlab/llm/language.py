"""Identify languages by fusing what the text, its markup, its address and its host say.

The text gives a likelihood for each language.  What a page declares, how its address ends and where it comes from are
weaker evidence whose strength is measured on the data: grouped sums of the texts' posteriors show how often pages in a
language carry each declaration and suffix, and what a host publishes.  A host with few pages leans on its domain, and
a domain on the whole collection.  Bayes' rule multiplies it all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.staging import read_table, staged
from cohortlab.llm.textbytes import FOLD, text_runs

FEATURES = 1 << 16
#: Labelled documents of each language that the text model is fitted to, about.
SAMPLE = 1_000
#: Pages' worth of belief that a host takes from its domain, a domain from the collection, a declaration from all others.
PRIOR_PAGES = 10.0
#: Three letter groups cover each letter, so their evidence counts a third.
TEMPER = 1 / 3
UNKNOWN = "und"
LETTERS = np.where((np.arange(256) >= 48) & (np.arange(256) < 58), 0, FOLD).astype(np.uint8)


def _letter_groups(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every three bytes in a row around a letter; anything but letters counts as a space."""
    low = LETTERS[data].astype(np.uint32)
    if len(low) < 3:
        return low[:0], starts[:0]
    code = (low[:-2] << np.uint32(16) | low[1:-1] << np.uint32(8) | low[2:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    inner = low[1:-1] > 0
    edge = starts[1:-1]
    for at in (edge - 2, edge - 1):  # groups that reach into the next text
        inner[at[(at >= 0) & (at < len(inner))]] = False
    at = np.flatnonzero(inner)
    return code[at], np.searchsorted(starts[:-1], at, "right") - 1


def _group_counts(place: dict[str, int]):
    """From batches of text and language, how often each letter group occurs in each language; a cell is a pair of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = np.array([place[name] for name in batch.column(1).to_pylist()], np.int64)
            for first, _, data, starts in text_runs(batch.column(0)):
                code, text = _letter_groups(data, starts)
                cell, often = np.unique(code.astype(np.int64) * len(place) + column[text + first], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(often)], names=["cell", "often"])
    return run


def fit_text_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Every language that a document names, and the log-probability of each letter group in each, from rows (doc_id, text, lang).

    Uses about a thousand documents of each language, drawn by a hash of doc_id.
    """
    labelled = labelled.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).where("lang is not null and text != ''")
    counts = staged(labelled.groupBy("lang").agg(F.count("*").alias("documents")))
    names = sorted(r["lang"] for r in counts.select("lang").collect())
    if not names:
        return [], np.zeros((FEATURES, 0), np.float32)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    sample = labelled.join(F.broadcast(counts), "lang").where(draw < F.lit(float(SAMPLE)) / F.col("documents")).select("text", "lang")
    cells = sample.mapInArrow(_group_counts({name: i for i, name in enumerate(names)}), "cell long, often long")
    found = cells.groupBy("cell").agg(F.sum("often").alias("often")).toArrow()
    held = np.zeros(FEATURES * len(names))
    held[found["cell"].to_numpy()] = found["often"].to_numpy()
    held = held.reshape(FEATURES, len(names))
    return names, np.log((held + 0.1) / (held.sum(axis=0) + 0.1 * FEATURES)).astype(np.float32)


def _text_evidence(model: np.ndarray):
    """Append to each batch, whose first column is the text, the languages' tempered log-likelihoods; null for no language.

    A text is in no known language if its letter groups are less likely in the best one than at random.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = model.shape[1]
        for batch in batches:
            found = [np.zeros((0, languages))]
            for first, end, data, starts in text_runs(batch.column(0)):
                code, text = _letter_groups(data, starts)
                total = np.full((end - first, languages), np.nan)
                if len(code):
                    opens = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
                    size = np.diff(np.append(opens, len(text)))[:, None]
                    sums = np.add.reduceat(model[code], opens, axis=0, dtype=np.float64)
                    known = sums.max(axis=1, keepdims=True) > -np.log(FEATURES) * size
                    total[text[opens]] = np.where(known, sums * TEMPER, np.nan)
                found.append(total)
            scores = np.concatenate(found)
            known = ~np.isnan(scores).any(axis=1)
            offsets = np.append(0, np.cumsum(known * languages)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets, mask=np.append(~known, False)), pa.array(scores[known].reshape(-1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "lid_text"])
    return run


def _normalised(scores: Column) -> Column:
    """Posterior from log scores."""
    top = F.array_max(scores)
    raised = F.transform(scores, lambda x: F.exp(x - top))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def identified_languages(
    rows: DataFrame, model: tuple[list[str], np.ndarray], text: Column, declared: Column, suffix: Column, host: Column, domain: Column
) -> DataFrame:
    """``rows`` with lid_language (``und`` if none fits) and lid_probability; columns of these names are replaced.

    The other arguments say where to find the evidence.  A null declaration, suffix or host says nothing of its own: such
    rows share a value.  Null and empty texts, texts without letters, and texts in no language of the model are ``und`` with
    probability 0, whatever else is known of them.  Repeated rows get equal results.
    """
    names, table = model
    rows = rows.drop("lid_language", "lid_probability")
    if not names:
        return rows.withColumns({"lid_language": F.lit(UNKNOWN), "lid_probability": F.lit(0.0)})
    count = len(names)
    marks = {"lid_declared": declared, "lid_suffix": suffix, "lid_host": host, "lid_domain": domain}
    marks = {k: F.coalesce(F.concat(F.lit("="), v.cast("string")), F.lit("")) for k, v in marks.items()}

    def measured(*kept: str) -> DataFrame:
        # The text leads, as the function that reads it expects; text columns aren't sent twice.
        wide = rows.select(text.cast("string").alias("lid_body"), *(F.col(c).alias(f"lid_kept_{i}") for i, c in enumerate(kept)), *(v.alias(k) for k, v in marks.items()))
        return wide.mapInArrow(
            _text_evidence(table), T.StructType([*wide.schema.fields, T.StructField("lid_text", T.ArrayType(T.DoubleType()))])
        )

    sums = [F.sum(F.col("p")[i]).alias(f"n{i}") for i in range(count)]
    believed = staged(
        measured().where("lid_text is not null").select(*marks, _normalised(F.col("lid_text")).alias("p"))
        .groupBy(*marks).agg(*sums).select(*marks, F.array(*(f"n{i}" for i in range(count))).alias("p"))
    )
    everything = believed.agg(*sums).first()
    total = np.array([x or 0.0 for x in everything]) + 1e-3
    overall = F.array(*(F.lit(float(x)) for x in total / total.sum()))
    per_language = F.array(*(F.lit(float(x)) for x in total))

    def by(*columns: str) -> DataFrame:
        return believed.groupBy(*columns).agg(*sums).select(*columns, F.array(*(f"n{i}" for i in range(count))).alias("n"))

    def size(n: Column) -> Column:
        return F.aggregate(n, F.lit(0.0), lambda a, b: a + b)

    evidence = {}
    for mark in ("lid_declared", "lid_suffix"):
        # How often a page in each language carries the mark, next to how often any page does.
        common = size(F.col("n")) / float(total.sum())
        evidence[mark] = staged(by(mark).select(mark, F.zip_with(
            "n", per_language, lambda n, all_n: F.log((n + PRIOR_PAGES * common) / (all_n + PRIOR_PAGES))
        ).alias(f"{mark}_says")))
    domains = by("lid_domain").select("lid_domain", F.zip_with(
        "n", overall, lambda n, p: (n + PRIOR_PAGES * p) / (size(F.col("n")) + PRIOR_PAGES)
    ).alias("domain_prior"))
    evidence["lid_host"] = staged(
        by("lid_host", "lid_domain").join(domains, "lid_domain").select("lid_host", "lid_domain", F.zip_with(
            "n", "domain_prior", lambda n, p: F.log((n + PRIOR_PAGES * p) / (size(F.col("n")) + PRIOR_PAGES))
        ).alias("lid_host_says"))
    )
    carried = [c for c in rows.columns]
    fused = measured(*carried)
    for mark, says in evidence.items():
        fused = fused.join(says, [mark, "lid_domain"] if mark == "lid_host" else mark, "left")
    log_scores = F.col("lid_text")
    for mark in evidence:
        log_scores = F.zip_with(log_scores, F.col(f"{mark}_says"), lambda a, b: a + F.coalesce(b, F.lit(0.0)))
    posterior = _normalised(log_scores)
    best = F.array_max(F.zip_with(posterior, F.array(*map(F.lit, names)), lambda p, name: F.struct(p.alias("p"), name.alias("name"))))
    return fused.withColumn("lid_best", best).select(
        *(F.col(f"lid_kept_{i}").alias(c) for i, c in enumerate(carried)), F.coalesce("lid_best.name", F.lit(UNKNOWN)).alias("lid_language"), F.coalesce("lid_best.p", F.lit(0.0)).alias("lid_probability")
    )


def page_text(html: Column) -> Column:
    """What a reader sees of a page's main part: without scripts, styles, comments, navigation and tags."""
    hidden = r"(?is)<!--.*?-->|<(script|style|head|nav|header|footer|aside)\b.*?</\1\s*>"
    return F.regexp_replace(F.regexp_replace(html, hidden, " "), r"(?s)<[^>]*>", " ")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page; the text model learns from the labelled documents."""
    model = fit_text_model(read_table(spark, folder, "documents"))
    host = F.lower(F.regexp_extract("url", r"(?s)^.*?://([^/?#:]*)", 1))
    pages = read_table(spark, folder, "pages")
    return identified_languages(
        pages.select("page_id", "url", "html"), model, text=page_text(F.col("html")),
        declared=F.lower(F.regexp_extract("html", r"(?is)<html[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)),
        suffix=F.regexp_extract(host, r"([^.]*)$", 1), host=host, domain=F.regexp_extract(host, r"([^.]*\.[^.]*)$", 1),
    ).select("page_id", F.col("lid_language").alias("language"), F.col("lid_probability").alias("probability"))
