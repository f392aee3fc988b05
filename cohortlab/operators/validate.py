"""Domain checks that quarantine bad profile values and bad answer rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.columns import (
    AGE_RANGE,
    ARM,
    ARMS,
    EDUCATIONS,
    EMPLOYMENTS,
    GENDERS,
    INCOME_RANGE,
    ITEM,
    MEASURES,
    RELATIONSHIPS,
    RESPONSE_COLUMNS,
    SCALE_MAX,
    SCALE_MIN,
    SCALE_MEASURES,
    UNIT,
)


def _in_range(c: Column, lo, hi) -> Column:
    return F.coalesce((c >= lo) & (c <= hi), F.lit(False))


def _in_set(c: Column, values) -> Column:
    return F.coalesce(c.isin(*values), F.lit(False))


def participant_rules(arms=ARMS) -> dict[str, Column]:
    """Per column, a predicate that holds for a valid value (null is never valid)."""
    return {
        "age": _in_range(F.col("age"), *AGE_RANGE),
        "income": _in_range(F.col("income"), *INCOME_RANGE),
        "gender": _in_set(F.col("gender"), GENDERS),
        "education": _in_set(F.col("education"), EDUCATIONS),
        "employment": _in_set(F.col("employment"), EMPLOYMENTS),
        "relationship_status": _in_set(F.col("relationship_status"), RELATIONSHIPS),
        "condition": _in_set(F.col(ARM), arms),
    }


def invalid_participant_values(participants: DataFrame, arms=ARMS) -> DataFrame:
    """One row per participant and failing column, with the stored value as text."""
    checks = F.array(*[
        F.struct(F.lit(col).alias("column"), F.col(col).cast("string").alias("value"), ok.alias("ok"))
        for col, ok in participant_rules(arms).items()
    ])
    return (
        participants.select(UNIT, F.explode(checks).alias("c"))
        .where(~F.col("c.ok"))
        .select(UNIT, "c.column", "c.value")
    )


def flag_responses(responses: DataFrame, participants: DataFrame, item_ids: Column) -> DataFrame:
    """Problems of each distinct answer row: orphaned, arm mismatch, unknown item, out of range, empty, repeated.

    Exact copies are first collapsed to one row with its copy count (partial
    aggregation merges copies before the shuffle), then checked once.
    """
    distinct_rows = responses.groupBy(*RESPONSE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    assigned = participants.select(UNIT, F.col(ARM).alias("_assigned"), F.lit(True).alias("_known"))
    rows = distinct_rows.join(assigned, UNIT, "left")
    out_of_range = F.greatest(
        *[F.coalesce((F.col(m) < SCALE_MIN) | (F.col(m) > SCALE_MAX), F.lit(False)) for m in SCALE_MEASURES],
        F.coalesce(F.col("wtp") < 0, F.lit(False)),
    )
    all_missing = F.least(*[F.col(m).isNull() for m in MEASURES])
    problems = F.array(
        F.when(F.col("_known").isNull(), F.lit("no_participant")),
        F.when(F.col(ARM).isNotNull() & F.col("_assigned").isNotNull() & (F.col(ARM) != F.col("_assigned")),
               F.lit("arm_mismatch")),
        F.when(~F.coalesce(F.array_contains(item_ids, F.col(ITEM)), F.lit(False)), F.lit("unknown_product")),
        F.when(out_of_range, F.lit("out_of_range")),
        F.when(all_missing, F.lit("all_missing")),
        F.when(F.col("copies") > 1, F.lit("repeated_row")),
    )
    return (
        rows.select(UNIT, ITEM, "copies", F.explode(problems).alias("problem"))
        .where(F.col("problem").isNotNull())
        .select(UNIT, ITEM, "problem", "copies")
    )
