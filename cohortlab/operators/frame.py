"""The analysis frame and unit means.

The analysis frame is the answer table inner-joined to the cohort on the unit
key.  The answers' own arm column is kept (it records the arm the model was
actually shown); profile covariates come from the cohort.  Joins are left to
adaptive execution: the cohort is broadcast only when its runtime size is
under the broadcast threshold, otherwise both sides shuffle on the unit key,
and skewed units are split by the skew-join rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.columns import (
    AGE_BINS,
    APPEAL_ITEMS,
    ARM,
    COVARIATES,
    INCOME_BINS,
    ITEM,
    MC_ITEMS,
    MEASURES,
    TREATMENT,
    UNIT,
)
from cohortlab.functions.scores import bin_right_closed, composite_score, treatment_indicator

FRAME_COLUMNS = (
    (UNIT, ITEM, ARM)
    + MEASURES
    + COVARIATES
    + ("product_name", "appeal_composite", "mc_composite", "condition_code", "age_group", "income_group")
)


def join_profiles(responses: DataFrame, participants: DataFrame, covariates: Sequence[str] = COVARIATES) -> DataFrame:
    """Answers of units present in the cohort, with the requested covariates attached.

    With no covariates requested this is a semi-join: the cohort only filters.
    """
    if not covariates:
        return responses.join(participants.select(UNIT), UNIT, "left_semi")
    return responses.join(participants.select(UNIT, *covariates), UNIT, "inner")


def derive_columns(frame: DataFrame, treatment: str = TREATMENT) -> DataFrame:
    """Composites, the 0/1 treatment code and the age and income groups."""
    cols = set(frame.columns)
    out = frame.withColumn("appeal_composite", composite_score(APPEAL_ITEMS)).withColumn(
        "mc_composite", composite_score(MC_ITEMS)
    ).withColumn("condition_code", treatment_indicator(ARM, treatment))
    if "age" in cols:
        out = out.withColumn("age_group", bin_right_closed("age", AGE_BINS))
    if "income" in cols:
        out = out.withColumn("income_group", bin_right_closed("income", INCOME_BINS))
    return out


def analysis_frame(
    responses: DataFrame,
    participants: DataFrame,
    product_dim: DataFrame | None = None,
    treatment: str = TREATMENT,
) -> DataFrame:
    """Answers joined to profiles, plus product name, composites, treatment code and bins.

    ``product_dim`` is the flattened spec product table (one row per id, bounded
    by the spec document), so it is broadcast for the name lookup.
    """
    frame = derive_columns(join_profiles(responses, participants), treatment)
    if product_dim is not None:
        names = product_dim.select(ITEM, "product_name")
        frame = frame.join(F.broadcast(names), ITEM, "left")
    else:
        frame = frame.withColumn("product_name", F.lit(None).cast("string"))
    return frame.select(*FRAME_COLUMNS)


def unit_means(frame: DataFrame, outcomes: Sequence[str], arm: str = ARM, rows: bool = False) -> DataFrame:
    """One row per (unit, arm): the mean of each outcome's non-null values, null if none.

    Partial aggregation runs before the shuffle on the unit key, so a unit with
    many rows costs one buffer per map task, not one task.
    """
    aggs = [F.avg(F.col(o).cast("double")).alias(o) for o in outcomes]
    if rows:
        aggs = [F.count(F.lit(1)).alias("rows")] + aggs
    return frame.where(F.col(UNIT).isNotNull()).groupBy(UNIT, arm).agg(*aggs)


def pair_means(answers: DataFrame, outcomes: Sequence[str], arm: str = ARM) -> DataFrame:
    """One row per (unit, item, arm) with the row count and the mean of each outcome's non-null values.

    Repeated answers of one pair (resumed runs, retries) then count once in a
    model.  Run it on the answer table before joining profiles: the join then
    carries pairs instead of rows, and partial aggregation before the shuffle
    keeps a hot pair to one buffer per map task.
    """
    aggs = [F.avg(F.col(o).cast("double")).alias(o) for o in outcomes]
    return answers.where(F.col(UNIT).isNotNull()).groupBy(UNIT, ITEM, arm).agg(F.count(F.lit(1)).alias("rows"), *aggs)
