"""From raw documents to packed training batches.

Each stage takes the documents that the one before it kept, and its result is written as a table
before the next begins, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import language, mixing, near_duplicates, packing, repeated_lines, token_counts
from cohortlab.llm.staging import read_table, staged


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language found; documents in none of the languages that the collection names go.

    These are the texts without letters, null and empty ones among them, and those less likely in any language than at random.
    If no document names a language, there is nothing to learn from and all stay.
    """
    model = language.fit_text_model(docs)
    if not model[0]:
        return docs
    nothing = F.lit(None).cast("string")
    found = language.identified_languages(
        docs, model, text=F.col("text"), declared=F.col("lang"), suffix=nothing, host=F.col("source"), domain=nothing
    )
    return found.where(F.col("lid_language") != language.UNKNOWN).withColumn("lang", F.col("lid_language")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that other documents have too; documents of which no letter or digit of any script is left go."""
    cleaned = repeated_lines.without_repeated_lines(docs)
    cleaned = cleaned.where((F.size("removed_lines") == 0) | F.col("text").rlike(r"[\p{L}\p{N}]"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that of the smallest doc_id."""
    dropped = near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics approach their target weights."""
    return mixing.sampled_documents(docs).where("mix_kept").select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign every document to a batch of similar lengths."""
    counted = staged(token_counts.with_token_counts(docs, token_counts.default_vocabulary()))
    return packing.packed_batches(counted, F.col("n_tokens")).drop("n_tokens")


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents below ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder))
    return docs
