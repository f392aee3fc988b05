"""Stream the call log into a table of answers, one row per pair, in the layout of stored responses.

Records and their copies may arrive in any order and any number of days late.  A re-delivered record repeats its call id, so
the first stateful step passes each call id once; it keeps every id, spread over the cluster and on disk, and so needs no
window.  Replies are parsed as records arrive.  The second stateful step keeps one small row per (unit, item) pair: the
number of records, the latest valid reply by (called_at, call_id), and the arm of the latest record.  All of these merge in
any order, so a late record counts and never replaces a newer answer.

A stream owns one lasting folder, from which a later application resumes:

* ``checkpoint`` holds offsets and state,
* ``changes`` the pairs that each micro-batch changed.  A batch replayed after a failure appends equal rows, which count once,
* ``answers`` the committed table, into which the changes are folded after every ``COMPACT_EVERY`` batches and at the end of a
  run, so a read never goes through more than that many batches.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.columns import ARM, ITEM, MEASURES, STATUS_OK, UNIT
from cohortlab.functions.answers import parse_replies
from cohortlab.operators.calls import INGEST_COLUMNS, distinct_calls
from cohortlab.session import checkpoint_dir
from cohortlab.sources import sinks
from cohortlab.sources.tables import CALL_ARCHIVE_SCHEMA

# State store when the session names none: RocksDB keeps state on local disk with changelog checkpoints, so billions of
# call ids and pairs do not have to fit in executor heap.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
LARGE_STATE_STORE = {
    STATE_STORE_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
#: Micro-batches after which their changes are folded into the committed table.
COMPACT_EVERY = 50


def pair_answers(records: DataFrame) -> DataFrame:
    """Cleaned answers per pair with the latest record's arm and any ok status; ``records`` may be a stream."""
    is_ok = F.col("status") == STATUS_OK
    narrow = records.select(UNIT, ITEM, ARM, "call_id", "called_at", "status", F.when(is_ok, F.col("raw_response")).alias("_raw"))
    calls = narrow.dropDuplicates(["call_id"]) if records.isStreaming else distinct_calls(narrow)
    order = F.struct("called_at", "call_id")
    pairs = parse_replies(calls, "_raw").groupBy(UNIT, ITEM).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct(*MEASURES, ARM), F.when(F.col("valid"), order)).alias("best"),
        F.max_by(ARM, order).alias("last_arm"),
        F.max(is_ok).alias("any_ok"),
    )
    answered = F.col("best").isNotNull()
    return pairs.select(
        UNIT, ITEM, F.when(answered, F.col(f"best.{ARM}")).otherwise(F.col("last_arm")).alias(ARM),
        *(F.col(f"best.{m}").alias(m) for m in MEASURES),
        F.when(answered, "ok").otherwise("failed").alias("status"), "attempts", "last_arm", "any_ok",
    )


def run_stream(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None,
               compact_every: int = COMPACT_EVERY) -> None:
    """Consume every file of ``source`` that the stream of ``folder`` has not seen, and upsert the pairs into its answers."""
    reader = spark.readStream.schema(CALL_ARCHIVE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    answers = pair_answers(reader.parquet(source))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(os.path.join(folder, "changes", f"batch_id={batch_id}"))
        if (batch_id + 1) % compact_every == 0:
            compact(spark, folder)

    # A provider the session sets stays in force; otherwise RocksDB, for this query only.
    chosen = spark.conf.getAll
    added = {} if STATE_STORE_KEY in chosen else {k: v for k, v in LARGE_STATE_STORE.items() if k not in chosen}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        query = (
            answers.writeStream.outputMode("update")
            .option("checkpointLocation", os.path.join(folder, "checkpoint"))
            .foreachBatch(upsert)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for key in added:
            spark.conf.unset(key)
    compact(spark, folder)


def _table_and_changes(spark: SparkSession, folder: str) -> tuple[DataFrame | None, DataFrame]:
    """The committed answers, if any, and the changes of later batches."""
    schema = pair_answers(spark.createDataFrame([], CALL_ARCHIVE_SCHEMA)).withColumn("batch_id", F.lit(0).cast("long")).schema
    changes = sinks.read_appended(spark, os.path.join(folder, "changes"), schema)
    table = sinks.read_committed(spark, os.path.join(folder, "answers"), schema)
    if table is not None:
        last = table.agg(F.max("batch_id")).first()[0]
        changes = changes.where(F.col("batch_id") > (-1 if last is None else last))
    return table, changes


def current_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair as the latest batch that changed it left it, with that batch's number."""
    table, changes = _table_and_changes(spark, folder)
    if table is not None and changes.isEmpty():
        return table
    rows = changes if table is None else table.unionByName(changes)
    values = [c for c in rows.columns if c not in (UNIT, ITEM)]
    latest = rows.groupBy(UNIT, ITEM).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(UNIT, ITEM, "latest.*")


def compact(spark: SparkSession, folder: str) -> None:
    """Fold the changes since the last commit into the table of answers; without any, the table stays as it is."""
    table, changes = _table_and_changes(spark, folder)
    if table is None or not changes.isEmpty():
        sinks.commit_table(current_pairs(spark, folder), os.path.join(folder, "answers"))


def status_view(pairs: DataFrame) -> DataFrame:
    """Collection progress per arm (the arm of each pair's latest record)."""
    return pairs.groupBy(F.col("last_arm").alias("condition")).agg(
        F.sum("attempts").cast("long").alias("calls"),
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("any_ok")).alias("answered_pairs"),
        F.count_if(~F.col("any_ok")).alias("given_up_pairs"),
    )


def stream_call_log(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the stream of ``folder`` up to date with the call log of ``data_dir`` and read its pairs.

    Without ``folder``, the stream lives below the session's checkpoint folder, under a name that follows from ``data_dir``.
    """
    # A glob keeps the source a folder pattern, as the file stream source requires.
    source = os.path.join(data_dir, "call_archive*.parquet")
    if folder is None:
        tag = hashlib.sha256(os.path.abspath(source).encode()).hexdigest()[:16]
        folder = os.path.join(checkpoint_dir(spark), f"call-log-answers-{tag}")
    run_stream(spark, source, folder)
    return current_pairs(spark, folder)


def stream_ingest_call_archive(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stream-ingested cleaned answers, one row per pair, equal to the batch ingest of the same log."""
    return stream_call_log(spark, data_dir, folder).select(*INGEST_COLUMNS)


def stream_collection_status(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Live collection progress per arm, maintained from the call-log stream."""
    return status_view(stream_call_log(spark, data_dir, folder))


# Reference SQL (DuckDB, over views named after the study tables) stating the final status result.
STREAM_COLLECTION_STATUS_SQL = """
WITH c AS (SELECT DISTINCT call_id, participant_id, product_id, condition, status, called_at FROM call_archive),
p AS (SELECT participant_id, product_id, arg_max_null(condition, (called_at, call_id)) AS arm, count(*) AS calls,
             bool_or(status = 'ok') AS any_ok
      FROM c GROUP BY participant_id, product_id)
SELECT arm AS condition, sum(calls)::BIGINT AS calls, count(*) AS pairs,
       count(*) FILTER (WHERE any_ok) AS answered_pairs, count(*) FILTER (WHERE NOT any_ok) AS given_up_pairs
FROM p GROUP BY arm
"""
