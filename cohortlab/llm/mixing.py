"""Mix sources to target weights: rake the corpus to marginals, then sample documents.

Iterative proportional fitting scales the token weights of the cells source x language x topic in turn, until
the weighted tokens of every source, language and topic have their target shares.  A document is
then kept with a probability in proportion to its cell's weight.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.staging import read_table, staged, unused_name
from cohortlab.llm.textbytes import text_runs, word_hashes

DIMENSIONS = ("source", "lang", "topic")
#: Exponents that turn a value's share of the tokens into its target share; below 1 they favour what is rare.
TEMPERATURES = {"source": 0.7, "lang": 0.8, "topic": 0.9}
TOPICS = 8
#: Letters from which on a word counts towards the topic.
TOPIC_WORD = 6
#: Share of all tokens that the sample keeps at least.
KEEP = 0.6
TOLERANCE = 1e-3
MOST_SWEEPS = 30


def _topics(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and its topic: the random direction that its longer words agree with most."""
    n = len(starts) - 1
    first, text, word = word_hashes(data, starts)
    long = np.diff(np.append(first, len(data))) > TOPIC_WORD
    of, bits = text[long], word[long]
    votes = np.stack([
        np.bincount(of, ((bits >> np.uint64(7 * t)) & np.uint64(1)).astype(float) - 0.5, n) for t in range(TOPICS)
    ])
    return np.bincount(text, minlength=n), votes.argmax(axis=0)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append token count and topic to batches whose first column is the text."""
    for batch in batches:
        found = [_topics(data, starts) for _, _, data, starts in text_runs(batch.column(0))]
        tokens, topic = map(np.concatenate, zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(tokens.astype(np.int64)), pa.array(topic.astype(np.int32))],
            names=[*batch.schema.names, "mix_tokens", "mix_topic"],
        )


def _with_measures(rows: DataFrame) -> DataFrame:
    added = [T.StructField("mix_tokens", T.LongType()), T.StructField("mix_topic", T.IntegerType())]
    return rows.mapInArrow(_measured, T.StructType([*rows.schema.fields, *added]))


def _key(column: Column) -> Column:
    """A value as text that is never null, so that rows without a source or language form a cell of their own."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def raked_cells(cells: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Add ``weight`` to ``cells`` (source, lang, topic, tokens) so that weighted tokens meet the marginals.

    ``targets`` names shares for some values of some dimensions, with "=" before each value.  The values
    it doesn't name divide the rest in proportion to their tokens, raised to the dimension's temperature.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    goals = {}
    for name in DIMENSIONS:
        fixed = dict((targets or {}).get(name, {}))
        named = F.create_map(*(F.lit(x) for pair in fixed.items() for x in pair))[F.col(name)] if fixed else F.lit(None).cast("double")
        sums = cells.groupBy(name).agg(F.sum("tokens").alias("tokens")).select(
            name, named.alias("named"), F.pow(F.col("tokens") / F.lit(max(total, 1)), F.lit(TEMPERATURES[name])).alias("open")
        )
        known, rest = sums.agg(F.sum("named"), F.sum(F.when(F.col("named").isNull(), F.col("open")))).first()
        share = F.coalesce("named", F.col("open") / (rest or 1) * max(0.0, 1 - (known or 0)))
        goals[name] = staged(sums.select(name, (share / ((known or 0) + (max(0.0, 1 - (known or 0)) if rest else 0) or 1)).alias("goal")))
    cells = staged(cells.withColumn("weight", F.lit(1.0)))
    for _ in range(MOST_SWEEPS if total else 0):
        off = F.lit(0.0)
        for name in DIMENSIONS:
            now = cells.groupBy(name).agg(F.sum(F.col("weight") * F.col("tokens")).alias("now"))
            factor = now.join(goals[name], name).select(
                name, F.when(F.col("now") > 0, F.col("goal") * total / F.col("now")).otherwise(1.0).alias(f"by_{name}")
            )
            cells = cells.join(factor, name).withColumn("weight", F.col("weight") * F.col(f"by_{name}"))
            off = F.greatest(off, F.abs(F.col(f"by_{name}") - 1))
        cells = staged(cells.withColumn("off", off).drop(*(f"by_{name}" for name in DIMENSIONS)))
        if cells.agg(F.max("off")).first()[0] < TOLERANCE:
            break
        cells = cells.drop("off")
    return cells.drop("off")


def sampled_documents(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, keep: float = KEEP) -> DataFrame:
    """``docs`` with the probability to sample each document, and whether it is in the sample.

    Adds mix_tokens, mix_topic, mix_probability and mix_kept to the columns of ``docs`` (doc_id, text, source and lang
    are read; columns with the added names are replaced).  The most favoured cells are kept whole, the others in
    proportion to their weight, at the highest rates at which the marginals hold or, if these would keep less
    than the share ``keep`` of all tokens, at those that keep that share.  The draw depends on doc_id and text
    alone, so a repeated run gives the same sample, and equal rows share their fate.

    A null source or language is a value of its own; null and empty texts count no tokens and take their cell's rate.
    """
    added = ["mix_tokens", "mix_topic", "mix_probability", "mix_kept"]
    docs = docs.drop(*added)
    place = {"source": _key(F.col("source")), "lang": _key(F.col("lang")), "topic": _key(F.col("mix_topic"))}
    counted = _with_measures(docs.select(F.col("text").cast("string"), "source", "lang"))
    cells = staged(counted.groupBy(*(c.alias(name) for name, c in place.items())).agg(F.sum("mix_tokens").alias("tokens")))
    raked = raked_cells(cells, targets)
    # Rates from the highest weight downwards, in steps of a sixteenth of an octave: at most 640 sums for the driver.
    top, total = raked.agg(F.max("weight"), F.sum("tokens")).first()
    top = top or 1.0
    kept = raked.select("weight", "tokens", F.explode(F.sequence(F.lit(0), F.lit(639))).alias("step")).groupBy("step").agg(
        F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("weight") / top * F.pow(F.lit(2.0), F.col("step") / 16))).alias("kept")
    ).where(F.col("kept") >= keep * (total or 0)).agg(F.min("step")).first()[0]
    rate = F.least(F.lit(1.0), F.col("weight") * (2 ** ((kept or 0) / 16) / top))
    keys = {name: unused_name(f"mix_{name}_key", docs.columns) for name in DIMENSIONS}
    rates = staged(raked.select(*(F.col(name).alias(key) for name, key in keys.items()), rate.alias("mix_probability")))
    measured = _with_measures(docs.select(F.col("text").cast("string"), *(c for c in docs.columns if c != "text")))
    match = [place[name] == F.col(key) for name, key in keys.items()]
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return measured.join(rates, match).select(
        *docs.columns, "mix_tokens", "mix_topic", "mix_probability", (draw < F.col("mix_probability")).alias("mix_kept")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and outcome for all documents, at the default temperatures."""
    return sampled_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "lang", F.col("mix_topic").alias("topic"), F.col("mix_tokens").alias("n_tokens"),
        F.col("mix_probability").alias("probability"), F.col("mix_kept").alias("kept"),
    )
