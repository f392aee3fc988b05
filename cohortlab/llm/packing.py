"""Pack documents into batches with little padding.

The lengths of all documents make one histogram.  Dynamic programming over it finds the bucket limits with
the least padding; inside a bucket, documents fill batches up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlab.llm.staging import read_table, staged
from cohortlab.llm.token_counts import default_vocabulary, token_counts

BUCKETS = 16
BATCH_TOKENS = 65_536
#: Lengths are exact up to 256 tokens, and rounded up by less than 1 % beyond.
EXACT_BITS = 8
#: Full batches that one shard of a bucket makes; only its last batch can be partly filled.
SHARD_BATCHES = 64


def rounded_length(length: Column) -> Column:
    """``length`` rounded up to eight significant bits, which leaves at most 128 lengths for each power of two."""
    step = F.expr("1L") * F.pow(F.lit(2), F.greatest(F.lit(0), F.length(F.bin(length)) - EXACT_BITS)).cast("long")
    return (F.ceil(length / step) * step).cast("long")


def bucket_limits(length: np.ndarray, count: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` upper limits that minimise padding, for ascending lengths and their counts."""
    n = len(length)
    before = np.concatenate([[0.0], np.cumsum(count, dtype=float)])
    cost = np.append(0.0, np.full(n, np.inf))
    choice = []
    for _ in range(min(buckets, n)):
        # slots[i, j]: cost of the first i lengths, then one bucket for those up to the jth
        slots = cost[:n, None] + np.where(np.arange(n)[:, None] <= np.arange(n), (before[1:] - before[:n, None]) * length, np.inf)
        choice.append(slots.argmin(axis=0))
        cost = np.append(np.inf, slots.min(axis=0))
    limits, end = [], n
    for start in reversed(choice):
        limits.append(int(length[end - 1]))
        end = int(start[end - 1])
        if end == 0:
            break
    return limits[::-1]


def packed_batches(docs: DataFrame, length: Column, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """``docs`` with the batch that each document goes to; ``length`` gives its tokens.

    Adds pack_tokens, pack_bucket, pack_limit (tokens that each document of the bucket is padded to), pack_batch and
    pack_slot (place in the batch); columns with these names are replaced.  A batch times its limit stays
    within ``batch_tokens``, except where a single document is longer: it has a batch of its own.
    Documents without tokens fill the bucket of the shortest.  ``doc_id`` decides the order; of equal rows each has a slot.
    """
    docs = docs.drop("pack_bucket", "pack_limit", "pack_batch", "pack_slot").withColumn("pack_tokens", F.greatest(length, F.lit(0)))
    sizes = docs.groupBy(rounded_length(F.greatest("pack_tokens", F.lit(1))).alias("length")).count().orderBy("length").toPandas()
    if sizes.empty:
        limits, counts = [1], [0]
    else:
        limits = bucket_limits(sizes["length"].to_numpy(), sizes["count"].to_numpy(), buckets)
        counts = sizes.groupby(np.searchsorted(limits, sizes["length"]))["count"].sum().tolist()
    slots = [max(1, batch_tokens // limit) for limit in limits]
    shards = [max(1, round(count / (slot * SHARD_BATCHES))) for count, slot in zip(counts, slots)]
    bucket = sum((F.col("pack_tokens") > limit).cast("int") for limit in limits[:-1]) if len(limits) > 1 else F.lit(0)
    of = lambda values: F.element_at(F.array(*(F.lit(v).cast("long") for v in values)), F.col("pack_bucket") + 1)
    place = Window.partitionBy("pack_bucket", "pack_batch").orderBy(F.xxhash64("doc_id"), "doc_id")
    turn = F.row_number().over(place) - 1
    return (
        docs.withColumn("pack_bucket", bucket)
        .withColumn("pack_limit", of(limits))
        .withColumn("pack_batch", F.pmod(F.xxhash64("doc_id", F.lit("shard")), of(shards)))
        .withColumn("pack_slot", turn)
        .withColumn("pack_batch", F.concat_ws("-", "pack_bucket", "pack_batch", F.floor(F.col("pack_slot") / of(slots))))
        .withColumn("pack_slot", (F.col("pack_slot") % of(slots)).cast("int"))
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Batches for all documents, their lengths counted in tokens of the vocabulary."""
    docs = staged(token_counts(read_table(spark, folder, "documents"), default_vocabulary()).select("doc_id", "n_tokens"))
    return packed_batches(docs, F.col("n_tokens")).select(
        "doc_id", "n_tokens", F.col("pack_bucket").alias("bucket"), F.col("pack_limit").alias("padded_tokens"),
        F.col("pack_batch").alias("batch"), F.col("pack_slot").alias("slot"),
    )
