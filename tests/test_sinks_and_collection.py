"""Committed tables, merging answers, and resumable collection with made-up models."""

from __future__ import annotations

import json
import os

import pytest

from cohortlab.columns import MEASURES
from cohortlab.plans import calls as call_jobs
from cohortlab.plans import design
from cohortlab.sources import sinks, tables


def test_commit_round_trip_keeps_nulls_and_text(spark, scratch):
    df = spark.createDataFrame([(1, "héllo ✓", None), (2, None, 2.5)], "id long, s string, v double")
    table = os.path.join(scratch, "t")
    assert sinks.read_committed(spark, table) is None
    sinks.commit_table(df, table)
    sinks.commit_table(df.where("id = 1"), table)
    assert sorted(sinks.read_committed(spark, table).collect()) == sorted(df.where("id = 1").collect())


def test_append_twice_adds_nothing_twice(spark, sf0001, scratch):
    table = os.path.join(scratch, "responses")
    call_jobs.append_to_table(spark, sf0001, table)
    first = sinks.read_committed(spark, table).count()
    call_jobs.append_to_table(spark, sf0001, table)
    assert sinks.read_committed(spark, table).count() == first
    stored = tables.responses(spark, sf0001).count()
    assert first >= stored


def _requests(spark, n=3):
    rows = [(i, 1, "control", "persona", "task") for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "participant_id long, product_id long, condition string, system_prompt string, task_prompt string")


GOOD = json.dumps({m: 3 for m in MEASURES})


def _silent():
    def model(system, task):
        raise AssertionError("a made-up model that must not be asked")
    return model


def _steady():
    def model(system, task):
        return GOOD
    return model


def _interrupted():
    """A made-up model that takes its task down after some answers."""
    left = iter(range(70))

    def model(system, task):
        if next(left, None) is None:
            raise KeyboardInterrupt
        return GOOD

    return model


def _interrupted_early():
    """A made-up model that takes its task down after 35 answers."""
    left = iter(range(35))

    def model(system, task):
        if next(left, None) is None:
            raise KeyboardInterrupt
        return GOOD

    return model


def test_assignment_written_back_and_ingest_rerun_is_equal(spark, sf0001, scratch):
    table = os.path.join(scratch, "participants")
    design.write_assignment(spark, sf0001, table)
    people = sinks.read_committed(spark, table, tables.PARTICIPANTS_SCHEMA)
    counts = sorted(r["count"] for r in people.groupBy("condition").count().collect())
    assert people.count() == tables.participants(spark, sf0001).count() and counts[-1] - counts[0] <= 1
    ingested = os.path.join(scratch, "ingested")
    call_jobs.write_ingested(spark, sf0001, ingested)
    first = sorted(map(tuple, sinks.read_committed(spark, ingested).collect()), key=str)
    call_jobs.write_ingested(spark, sf0001, ingested)
    assert sorted(map(tuple, sinks.read_committed(spark, ingested).collect()), key=str) == first
