"""The shared two-sample kernel on small hand-built arms."""

from __future__ import annotations

import math

import pytest

from cohortlab.operators.twosample import arm_moments, min_per_arm, with_tests


def _test(spark, rows, ci=True):
    df = spark.createDataFrame(rows, "condition string, y double, g string")
    return with_tests(arm_moments(df, "y"), ci=ci).first()


def test_pooled_t_d_and_interval(spark):
    rows = [("loneliness", v, "a") for v in (4.0, 6.0, 11.0)] + [("control", v, "a") for v in (1.0, 3.0)]
    r = _test(spark, rows)
    assert r.df == 3
    assert r.t == pytest.approx(1.792843, abs=1e-6)
    assert r.p == pytest.approx(0.170901, abs=1e-6)
    assert r.d == pytest.approx(1.825742, abs=1e-6)
    assert r.ci_low == pytest.approx(0.473574, abs=1e-6)
    assert r.ci_high == pytest.approx(9.526426, abs=1e-6)


def test_constant_arms_give_null_statistics(spark):
    rows = [("loneliness", 2.0, "a")] * 3 + [("control", 2.0, "a")] * 3
    r = _test(spark, rows)
    assert r.t is None and r.p is None and r.d is None


def test_other_and_null_arms_are_ignored(spark):
    rows = [("loneliness", v, "a") for v in (4.0, 6.0, 11.0)] + [("control", v, "a") for v in (1.0, 3.0)]
    noise = [(None, 100.0, "a"), ("Loneliness", 50.0, "a"), ("control ", 70.0, "a"), ("control", None, "a")]
    assert _test(spark, rows + noise).t == pytest.approx(_test(spark, rows).t)


def test_swapping_arms_negates_t_and_d(spark):
    rows = [("loneliness", v, "a") for v in (4.0, 6.0, 11.0)] + [("control", v, "a") for v in (1.0, 3.0)]
    swapped = [("control" if a == "loneliness" else "loneliness", v, g) for a, v, g in rows]
    a, b = _test(spark, rows), _test(spark, swapped)
    assert b.t == pytest.approx(-a.t) and b.d == pytest.approx(-a.d) and b.p == pytest.approx(a.p)


def test_groups_need_two_values_per_arm(spark):
    rows = [("loneliness", 1.0, "a"), ("loneliness", 2.0, "a"), ("control", 1.0, "a"), ("control", 3.0, "a"),
            ("loneliness", 1.0, "b"), ("control", 1.0, "b"), ("control", 2.0, "b"), (None, 1.0, None)]
    df = spark.createDataFrame(rows, "condition string, y double, g string")
    kept = [r.g for r in min_per_arm(arm_moments(df, "y", by=["g"])).collect()]
    assert kept == ["a"]


def test_repartitioning_changes_nothing(spark):
    rows = [("loneliness" if i % 3 else "control", float(i % 17), "a") for i in range(500)]
    df = spark.createDataFrame(rows, "condition string, y double, g string")
    a = with_tests(arm_moments(df, "y")).first()
    b = with_tests(arm_moments(df.repartition(7), "y")).first()
    assert math.isclose(a.t, b.t, rel_tol=1e-12) and math.isclose(a.p, b.p, rel_tol=1e-9)
