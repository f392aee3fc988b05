"""Re-delivered call records collapse to one per call id, checked against a plain Python dedup."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from cohortlab.columns import MEASURES
from cohortlab.operators.calls import answers_per_pair, attempt_outcomes
from cohortlab.sources.tables import CALL_ARCHIVE_SCHEMA


def _log():
    """A made-up call log: copies equal in every column, null text columns, a pair with many calls."""
    t0 = datetime(2026, 3, 2, 9, 0, 0)
    good = json.dumps({m: 4 for m in MEASURES} | {"wtp": 12.5})
    rows = []
    call = 0
    for unit, item, statuses in ((1, 1, ["timeout", "ok"]), (1, 2, ["ok"]), (2, 1, ["server_error"] * 3),
                                 (3, 5, ["rate_limited", "ok"]), (4, 7, ["ok"] * 40)):
        for attempt, status in enumerate(statuses, start=1):
            call += 1
            ok = status == "ok"
            rows.append((call, unit, item, None if unit == 3 else "control", min(attempt, 3), status,
                         t0 + timedelta(minutes=call), t0 + timedelta(minutes=call, seconds=5), f"p{unit}_prod{item}.json",
                         "persona", "task", (good if call % 3 else "not json") if ok else None, None if ok else "transport"))
    copies = [r for r in rows if r[0] % 4 == 0] * 3
    return rows, rows + copies


def test_copies_count_once(spark):
    rows, delivered = _log()
    df = spark.createDataFrame(delivered, CALL_ARCHIVE_SCHEMA)
    once = {r[0]: r for r in delivered}.values()
    got = {r.attempt: (r.calls, r.ok_calls, r.pairs_given_up) for r in attempt_outcomes(df).collect()}
    want = {}
    for r in once:
        calls, ok = want.get(r[4], (0, 0))
        want[r[4]] = (calls + 1, ok + (r[5] == "ok"))
    pairs = {(r[1], r[2]) for r in once}
    given_up = sum(1 for p in pairs if not any(r[5] == "ok" for r in once if (r[1], r[2]) == p))
    assert got == {a: (c, o, given_up) for a, (c, o) in want.items()}
    per_pair = {(r.participant_id, r.product_id): r.attempts for r in answers_per_pair(df).collect()}
    assert per_pair == {p: sum(1 for r in once if (r[1], r[2]) == p) for p in pairs}
    assert per_pair[(4, 7)] == 40
