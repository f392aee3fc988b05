"""Bootstrap interval of the indirect effect against brute-force resampling of units."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlab.operators.mediation import bootstrap_indirect_ci, mediation_paths

MEDIATORS = {"one": "m1", "two": "m2"}


def _paths(x, m, y):
    """a*b from two least-squares fits, each on its own complete units: m on x; y on x and m."""
    has_m = ~np.isnan(m)
    a = np.polyfit(x[has_m], m[has_m], 1)[0]
    both = has_m & ~np.isnan(y)
    design = np.column_stack([np.ones(both.sum()), x[both], m[both]])
    b = np.linalg.lstsq(design, y[both], rcond=None)[0][2]
    return a * b


@pytest.fixture(scope="module")
def units(spark):
    rng = np.random.default_rng(5)
    n = 700
    x = rng.integers(0, 2, n)
    m1 = 4 + 0.9 * x + rng.normal(0, 1.2, n)
    m2 = 4 + rng.normal(0, 1.2, n)
    y = 30 + 3.0 * m1 + 1.5 * x + 0.2 * m2 + rng.normal(0, 6, n)
    rows = [(int(i) * 7919 + 3, "loneliness" if xi else "control", float(yi), float(a), float(b))
            for i, (xi, yi, a, b) in enumerate(zip(x, y, m1, m2))]
    # Odd units: a missing mediator, a missing outcome, and arms that belong to no comparison.
    rows += [(10, "control", 31.0, None, 4.0), (11, "loneliness", None, 5.0, 5.0),
             (12, None, 99.0, 1.0, 1.0), (13, "other", 99.0, 7.0, 7.0)]
    return rows, spark.createDataFrame(rows, "participant_id long, condition string, wtp double, m1 double, m2 double")


def test_interval_matches_resampling(spark, units):
    rows, df = units
    got = {r.mediator: r for r in bootstrap_indirect_ci(df, "wtp", MEDIATORS, replicates=1000, seed=9).collect()}
    point = {r.mediator: r.indirect for r in mediation_paths(df, "wtp", MEDIATORS).collect()}
    kept = [r for r in rows if r[1] in ("loneliness", "control")]
    rng = np.random.default_rng(17)
    for name, col in MEDIATORS.items():
        j = 3 if col == "m1" else 4
        full = np.array([(r[1] == "loneliness", r[2], r[j]) for r in kept], float)
        assert got[name].n_units == int((~np.isnan(full[:, 1]) & ~np.isnan(full[:, 2])).sum())
        assert got[name].indirect == pytest.approx(point[name], rel=1e-12, abs=1e-15)
        assert got[name].indirect == pytest.approx(_paths(full[:, 0], full[:, 2], full[:, 1]), rel=1e-9, abs=1e-12)
        draws = []
        for _ in range(3000):
            s = full[rng.integers(0, len(full), len(full))]
            draws.append(_paths(s[:, 0], s[:, 2], s[:, 1]))
        lo, hi = np.percentile(draws, [2.5, 97.5])
        se = np.std(draws, ddof=1)
        assert got[name].boot_se == pytest.approx(se, rel=0.1)
        # Both intervals carry Monte Carlo error: about 0.1 SE at these counts when a*b is near normal
        # (mediator one); with a near zero (mediator two) a*b is heavy-tailed and the bounds of
        # independent 1000-draw runs spread by about 0.4 SE.
        allowed = 0.3 * se if name == "one" else 0.6 * se
        assert abs(got[name].ci_low - lo) < allowed
        assert abs(got[name].ci_high - hi) < allowed
        assert got[name].replicates == 1000
    assert got["one"].ci_low > 0 and got["one"].boot_p < 0.01
    assert got["two"].ci_low < 0 < got["two"].ci_high


def test_same_on_any_partitioning_and_ignores_other_arms(spark, units):
    rows, df = units
    base = {r.mediator: r for r in bootstrap_indirect_ci(df, "wtp", MEDIATORS, replicates=200, seed=9).collect()}
    spread = df.where("condition IN ('loneliness', 'control')").repartition(7)
    again = {r.mediator: r for r in bootstrap_indirect_ci(spread, "wtp", MEDIATORS, replicates=200, seed=9).collect()}
    for name in MEDIATORS:
        for field in ("n_units", "indirect", "ci_low", "ci_high", "boot_se", "boot_p"):
            assert getattr(again[name], field) == pytest.approx(getattr(base[name], field), rel=1e-9, abs=1e-12)


def test_study_job_estimate_equals_the_paths_on_odd_tables(spark, odd):
    from cohortlab.plans import models

    paths = {r.mediator: r for r in models.mediation_paths(spark, odd).collect()}
    got = {r.mediator: r for r in models.mediation_indirect_ci(spark, odd, replicates=200).collect()}
    assert set(got) == set(paths)
    for name, r in got.items():
        assert r.indirect == pytest.approx(paths[name].indirect, rel=1e-9, abs=1e-12)
        assert r.replicates == 200 and r.ci_low <= r.ci_high and r.boot_se > 0
