"""The streamed call log equals the batch ingest, across restarts and late records."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortlab.operators.calls import answers_per_pair
from cohortlab.sources import sinks, tables
from cohortlab.streaming import calllog
from tests.compare import assert_same_rows


def test_records_in_any_order_match_batch_after_restarts(spark, sf0001, scratch):
    log = tables.call_archive(spark, sf0001)
    source, folder = os.path.join(scratch, "source"), os.path.join(scratch, "stream")
    # The newest records come first, then those of months before, then copies of them all.
    newest = log.agg(F.max("logged_at")).first()[0]
    late = F.col("logged_at") < F.lit(newest) - F.expr("interval 30 days")
    for i, part in enumerate([log.where(~late), log.where(late & (F.col("call_id") % 2 == 0)), log.where(late), log]):
        part.write.parquet(os.path.join(source, f"part-{i:03d}"))
        if i != 1:
            calllog.run_stream(spark, os.path.join(source, "*"), folder, max_files_per_trigger=1, compact_every=3)
    pairs = calllog.current_pairs(spark, folder)
    batch = answers_per_pair(log)
    assert_same_rows(pairs.select(*batch.columns).collect(), batch.collect(), batch.columns, rel=0.0, abs_=0.0)
    status = calllog.status_view(pairs).collect()
    assert sum(r.pairs for r in status) == batch.count()
    assert sum(r.calls for r in status) == log.select("call_id").distinct().count()


def test_answers_are_stored_as_responses_and_a_rerun_commits_nothing(spark, sf0001, scratch):
    calllog.stream_ingest_call_archive(spark, sf0001, scratch)
    table = os.path.join(scratch, "answers")
    snapshot = sinks.current_snapshot(spark, table)
    stored = sinks.read_committed(spark, table, tables.RESPONSES_SCHEMA)
    batch = answers_per_pair(tables.call_archive(spark, sf0001)).select(*stored.columns)
    assert_same_rows(stored.collect(), batch.collect(), stored.columns, rel=0.0, abs_=0.0)
    calllog.stream_ingest_call_archive(spark, sf0001, scratch)
    assert sinks.current_snapshot(spark, table) == snapshot


def test_a_replayed_batch_counts_once(spark, sf0001, scratch):
    before = calllog.stream_call_log(spark, sf0001, scratch).count()
    changes = os.path.join(scratch, "changes", "batch_id=0")
    spark.read.parquet(changes).write.parquet(os.path.join(scratch, "copy"))
    spark.read.parquet(os.path.join(scratch, "copy")).write.mode("append").parquet(changes)
    assert calllog.current_pairs(spark, scratch).count() == before


def test_status_equals_a_pandas_reading(spark, sf0001, scratch):
    pdf = tables.call_archive(spark, sf0001).select(
        "call_id", "participant_id", "product_id", "condition", "status", "called_at"
    ).toPandas().drop_duplicates("call_id")
    pdf = pdf.sort_values(["called_at", "call_id"])
    per_pair = pdf.groupby(["participant_id", "product_id"], dropna=False).agg(
        arm=("condition", "last"), calls=("call_id", "size"), any_ok=("status", lambda s: (s == "ok").any())
    )
    expected = {}
    for arm, g in per_pair.groupby("arm", dropna=False):
        key = None if not isinstance(arm, str) else arm
        expected[key] = (int(g["calls"].sum()), len(g), int(g["any_ok"].sum()), int((~g["any_ok"]).sum()))
    got = {r.condition: (r.calls, r.pairs, r.answered_pairs, r.given_up_pairs)
           for r in calllog.stream_collection_status(spark, sf0001).collect()}
    assert got == expected


def test_state_in_rocksdb_unless_the_session_chooses(spark, sf0001, scratch):
    log = tables.call_archive(spark, sf0001)
    source = os.path.join(scratch, "source")
    log.write.parquet(os.path.join(source, "part-000"))
    calllog.run_stream(spark, os.path.join(source, "*"), os.path.join(scratch, "stream"))
    offsets = os.path.join(scratch, "stream", "checkpoint", "offsets")
    recorded = "".join(open(os.path.join(offsets, f)).read() for f in os.listdir(offsets) if not f.startswith("."))
    assert "RocksDBStateStoreProvider" in recorded
    # The session's own settings are left as they were.
    assert calllog.STATE_STORE_KEY not in spark.conf.getAll


def test_an_up_to_date_table_is_read_without_grouping_its_pairs_again(spark, sf0001, scratch):
    pairs = calllog.stream_call_log(spark, sf0001, scratch)
    assert "Aggregate" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.count() == answers_per_pair(tables.call_archive(spark, sf0001)).count()
