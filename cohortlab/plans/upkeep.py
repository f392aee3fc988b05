"""Keeping the stored answers in order: refresh them from the call log, compact them, find outdated ones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.columns import ARM, ARMS, ITEM, UNIT
from cohortlab.functions.scores import null_if_nan
from cohortlab.operators import calls as C
from cohortlab.operators.frame import derive_columns, join_profiles
from cohortlab.operators.twosample import arm_moment_aggs, with_tests
from cohortlab.plans.calls import append_to_table
from cohortlab.sources import sinks, tables

HYPOTHESIS_OUTCOMES = ("mc_composite", "wtp", "purchase_intention", "appeal_composite")


def refresh_study(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Add the call log's new answers to the responses ``table`` and test the study's hypotheses on the result.

    The updated table is committed before the tests read it.  A rerun finds every pair stored and changes nothing.
    ``table`` defaults to a fresh one in the shared checkpoint folder; give ``<data_dir>/responses`` for all jobs to use it.
    """
    table = table or os.path.join(sinks.new_folder(spark, "refresh"), "responses")
    append_to_table(spark, data_dir, table)
    updated = sinks.read_committed(spark, table, tables.RESPONSES_SCHEMA)
    frame = derive_columns(join_profiles(updated, tables.participants(spark, data_dir), ())).where(F.col(ARM).isin(*ARMS))
    values = F.array(*(F.struct(F.lit(o).alias("outcome"), F.col(o).cast("double").alias("value")) for o in HYPOTHESIS_OUTCOMES))
    means = frame.select(UNIT, ARM, F.inline(values)).groupBy("outcome", UNIT, ARM).agg(
        F.avg("value").alias("mean"), F.max("value").alias("largest")
    )
    moments = means.groupBy("outcome").agg(*arm_moment_aggs("mean"), F.max("largest").alias("max_value"))
    tests = with_tests(moments).withColumns({c: null_if_nan(c) for c in ("mean_treat", "mean_control", "t", "p", "d")})
    return tests.select(
        "outcome", "n_treat", "n_control", "mean_treat", "mean_control", "max_value", "t", "df", "p", "d"
    )


def compact_responses(spark: SparkSession, data_dir: str, table: str | None = None, conflicts: str | None = None) -> DataFrame:
    """Reduce the stored answers to one row per pair and commit them to the responses ``table``.

    The original rows of pairs whose rows disagree are committed to ``conflicts`` first, so no answer is lost.
    Both default to fresh tables in the shared checkpoint folder.
    """
    folder = sinks.new_folder(spark, "compact")
    table, conflicts = table or os.path.join(folder, "responses"), conflicts or os.path.join(folder, "conflicts")
    stored = tables.responses(spark, data_dir)
    compact = C.compact_answers(stored).checkpoint()
    disagreeing = compact.where("conflicts > 0").select(UNIT, ITEM)
    sinks.commit_table(stored.join(disagreeing, [UNIT, ITEM], "left_semi"), conflicts)
    sinks.commit_table(compact.select(*tables.RESPONSES_SCHEMA.names), table)
    return compact


def find_stale_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered pairs whose question has changed since, by what has changed: the profile, the arm or the product."""
    return C.stale_answers(
        tables.call_archive(spark, data_dir), tables.participants(spark, data_dir), tables.study_specs(spark, data_dir)
    )
