"""Exact duplicates by Grace hashing: partition by hash, then compare complete contents.

Records are dealt by a hash of their text into buckets that Spark's shuffle spills to disk.  Each
bucket goes through an open-addressing hash table keyed by the complete text, so no two texts are
taken for equal because of a hash.  A bucket whose distinct texts outgrow the table hands on what
does not fit: those records are dealt by another hash into buckets of their own, and so on until
every bucket has fitted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.staging import read_table, staged

#: Bytes of distinct text that the table of one bucket takes before it hands on the rest.
TABLE_BYTES = 128 << 20


def _bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One record for the equal texts of a batch, with all their ids, so that copies are not shuffled."""
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "").dictionary_encode()
        rows = pa.table({"code": texts.indices, "id": batch.column(0)}).group_by("code", use_threads=False)
        found = rows.aggregate([("id", "list"), ("id", "max")]).combine_chunks()
        yield from pa.table({
            "text": texts.dictionary.take(found["code"].combine_chunks()), "ids": found["id_list"], "high": found["id_max"]
        }).to_batches()


def _matched(level: int, table_bytes: int):
    """Find each record's entry in the bucket's table; a record that the full table does not hold keeps its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A dict probes open addresses and compares the complete texts where hashes are equal.
        table: dict[str, tuple[int, str]] = {}
        held, entries = 0, (level << 56) + (TaskContext.get().partitionId() << 32)
        for batch in batches:
            entry, digest, rest = [], [], []
            for text in batch.column("text").to_pylist():
                found = table.get(text)
                if found is None and (held < table_bytes or not table):
                    raw = text.encode()
                    found = table[text] = entries + len(table), hashlib.sha256(raw).hexdigest()
                    held += len(raw)
                entry.append(found[0] if found else None)
                digest.append(found[1] if found else None)
                rest.append(None if found else text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rest, pa.string()), batch.column("ids"), batch.column("high"), pa.array(entry, pa.int64()),
                 pa.array(digest, pa.string())],
                names=["text", "ids", "high", "entry", "text_sha256"],
            )
    return run


def exact_duplicate_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (doc_id, text; other columns are not read).

    One row per input row: doc_id, keep_id (largest doc_id of the group, whose row stays), group_size, kept,
    text_sha256 (of the text in UTF-8).  Texts are equal only if all their characters are; a null counts as
    an empty text, and empty texts form a group like any other.  If several rows of a group have its largest
    doc_id, all of them count as kept; so do the rows of a group that has null ids alone.
    """
    records = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _bundled, "text string, ids array<long>, high long"
    )
    levels: list[DataFrame] = []
    while not levels or not records.isEmpty():
        dealt = records.repartition(F.xxhash64("text", F.lit(len(levels))))
        levels.append(staged(dealt.mapInArrow(
            _matched(len(levels), table_bytes), "text string, ids array<long>, high long, entry long, text_sha256 string"
        )))
        records = levels[-1].where("entry is null").select("text", "ids", "high")
    found = reduce(DataFrame.unionByName, (x.where("entry is not null").drop("text") for x in levels))
    groups = found.groupBy("entry").agg(F.max("high").alias("keep_id"), F.sum(F.size("ids")).alias("group_size"))
    return found.join(groups, "entry").select(F.explode("ids").alias("doc_id"), "keep_id", "group_size", "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_duplicate_groups(read_table(spark, folder, "documents"))
