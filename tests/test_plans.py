"""Physical plans: the effect jobs stay on the JVM and read only the columns they use."""

from __future__ import annotations

import re

import pytest

from cohortlab.plans import describe, effects, models

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
JVM_ONLY = [
    effects.primary_effect, effects.manipulation_check, effects.multi_outcome_effects, effects.per_item_effects,
    effects.subgroup_effects, effects.subgroup_effects_unit_level, effects.per_item_effect_labels,
    models.anova_interaction, models.mediation_paths, describe.arm_means, describe.sample_sizes,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", JVM_ONLY, ids=[f.__name__ for f in JVM_ONLY])
def test_no_python_in_effect_plans(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_flagship_scans_only_needed_columns(spark, sf0001):
    plan = _plan(effects.primary_effect(spark, sf0001))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    columns = sorted(sorted(c.split("#")[0] for c in scan.split(",")) for scan in scans)
    assert columns == [["condition", "participant_id", "wtp"], ["participant_id"]], columns
