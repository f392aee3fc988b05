"""Property tests: random batches checked against independent Python computations."""

from __future__ import annotations

import json
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortlab.columns import MEASURES
from cohortlab.operators.twosample import arm_moments, with_tests

# Values a model reply might carry for a measure; all made up for the test.
VALUES = st.one_of(
    st.integers(-3, 12), st.floats(-50, 1e21, allow_nan=False, allow_infinity=False), st.booleans(), st.none(),
    st.sampled_from(["5", "5.9", "$3", " 4 ", "abc", "1e3", "-2"]), st.just({"x": 1}), st.just([1]),
)
REPLY = st.builds(
    lambda d, drop, extra, wrap: wrap.format(json.dumps({k: v for k, v in d.items() if k not in drop} | extra)),
    st.fixed_dictionaries({m: VALUES for m in MEASURES}),
    st.sets(st.sampled_from(MEASURES), max_size=3),
    st.dictionaries(st.sampled_from(["comment", "note"]), st.text(max_size=5), max_size=1),
    st.sampled_from(["{}", " {} ", "{}\n", "```json\n{}\n```", "Answer: {}", "[{}]", "{} trailing"]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(0, 100, allow_nan=False), min_size=2, max_size=40),
       st.lists(st.floats(0, 100, allow_nan=False), min_size=2, max_size=40))
def test_kernel_matches_numpy(spark, treat, control):
    rows = [("loneliness", v) for v in treat] + [("control", v) for v in control]
    r = with_tests(arm_moments(spark.createDataFrame(rows, "condition string, y double"), "y"), ci=True).first()
    a, b = np.array(treat), np.array(control)
    n1, n0 = len(a), len(b)
    v1, v0 = a.var(ddof=1), b.var(ddof=1)
    pooled = ((n1 - 1) * v1 + (n0 - 1) * v0) / (n1 + n0 - 2) * (1 / n1 + 1 / n0)
    assert r.df == n1 + n0 - 2
    if pooled > 1e-12:
        assert math.isclose(r.t, (a.mean() - b.mean()) / math.sqrt(pooled), rel_tol=1e-7, abs_tol=1e-9)
        assert 0 <= r.p <= 1
    if (v1 + v0) / 2 > 1e-12:
        assert math.isclose(r.d, (a.mean() - b.mean()) / math.sqrt((v1 + v0) / 2), rel_tol=1e-7, abs_tol=1e-9)
    half = 1.96 * math.sqrt(v1 / n1 + v0 / n0)
    assert math.isclose(r.ci_high - r.ci_low, 2 * half, rel_tol=1e-7, abs_tol=1e-9)


PAIR = st.tuples(st.integers(1, 6), st.integers(1, 4))
STORED = st.lists(st.tuples(PAIR, st.booleans()), max_size=25)
