"""Upkeep of the stored answers, reliability of the measures, and the study folder, against hand-made rows."""

from __future__ import annotations

import json
import os
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.columns import MEASURES
from cohortlab.operators.calls import compact_answers, stale_answers
from cohortlab.operators.mediation import direct_effects
from cohortlab.plans import effects, reliability, report, study_folder, upkeep
from cohortlab.sources import sinks, tables


def _answers(spark, rows):
    """Made-up answer rows: each a dict of the columns that are not null."""
    names = tables.RESPONSES_SCHEMA.names
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], tables.RESPONSES_SCHEMA)


def _log(spark, rows):
    """Made-up call records."""
    base = {"attempt": 1, "status": "ok", "condition": "control", "file_name": "f", "system_prompt": "s", "task_prompt": "t",
            "logged_at": datetime(2026, 3, 3)}
    names = tables.CALL_ARCHIVE_SCHEMA.names
    return spark.createDataFrame([tuple((base | r).get(c) for c in names) for r in rows], tables.CALL_ARCHIVE_SCHEMA)


def test_compact_fills_gaps_and_reports_conflicts(spark):
    pair = {"participant_id": 1, "product_id": 2}
    stored = _answers(spark, [
        pair, pair | {"mc_lonely": 3, "wtp": 5.0, "condition": "control"}, pair | {"mc_lonely": 4, "appeal_1": 6, "wtp": float("nan")},
        {"participant_id": 9, "product_id": 99},
    ])
    rows = {r.participant_id: r for r in compact_answers(stored).collect()}
    assert (rows[1].rows, rows[1].conflicts, rows[1].mc_lonely, rows[1].wtp, rows[1].appeal_1) == (3, 1, None, 5.0, 6)
    assert rows[1].condition == "control" and (rows[9].rows, rows[9].conflicts, rows[9].wtp) == (1, 0, None)


def test_compact_keeps_the_rows_of_conflicting_pairs(spark, odd, scratch):
    table, conflicts = os.path.join(scratch, "responses"), os.path.join(scratch, "conflicts")
    compact = upkeep.compact_responses(spark, odd, table, conflicts)
    pairs = tables.responses(spark, odd).select("participant_id", "product_id").distinct().count()
    assert compact.count() == pairs == sinks.read_committed(spark, table).count()
    disagreeing = compact.where("conflicts > 0").agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    assert sinks.read_committed(spark, conflicts).count() == disagreeing


def test_refresh_twice_gives_the_same_rows(spark, odd, scratch):
    table = os.path.join(scratch, "responses")
    first = sorted(upkeep.refresh_study(spark, odd, table).collect())
    stored = sinks.read_committed(spark, table).count()
    again = sorted(upkeep.refresh_study(spark, odd, table).collect())
    assert sinks.read_committed(spark, table).count() == stored and len(first) == 4
    for a, b in zip(first, again):
        assert a.outcome == b.outcome and a[1:3] == b[1:3]
        assert np.allclose([a.t, a.p, a.d, a.max_value], [b.t, b.p, b.d, b.max_value])


def test_alpha_matches_its_formula(spark, sf0001):
    df = tables.responses(spark, sf0001).toPandas()
    rows = {(r.scale, r.scope): r for r in reliability.scale_reliability(spark, sf0001).collect()}
    assert len(rows) == 6
    for (scale, scope), row in rows.items():
        use = df if scope == "all" else df[df["condition"] == scope]
        items = use[list(reliability.SCALES[scale])].dropna()
        expected = 1.5 * (1 - items.var(ddof=1).sum() / items.sum(axis=1).var(ddof=1))
        assert row.n == len(items) and row.alpha == pytest.approx(expected)


def test_stability_compares_each_reply_with_the_one_before(spark, scratch):
    rng = np.random.default_rng(2)
    amounts = np.round(rng.gamma(2, 8, 40), 0).tolist()
    rows = [
        {"call_id": i, "participant_id": i // 4, "product_id": 1, "called_at": datetime(2026, 3, 2, i % 4),
         "raw_response": json.dumps({m: 4 for m in MEASURES} | {"wtp": a})} for i, a in enumerate(amounts)
    ]
    log = _log(spark, rows + rows[:3] + [rows[5] | {"call_id": 90, "task_prompt": "another question"}])
    log.write.parquet(tables.table_path(scratch, "call_archive"))
    got = {r.measure: r for r in reliability.answer_stability(spark, scratch).collect()}
    before = np.array([a for i, a in enumerate(amounts) if i % 4 < 3])
    after = np.array([a for i, a in enumerate(amounts) if i % 4])
    rank = lambda v: np.array([(v < x).sum() + ((v == x).sum() + 1) / 2 for x in v])
    wtp = got["wtp"]
    assert wtp.n == 30 and wtp.same_share == pytest.approx((before == after).mean())
    assert wtp.median_abs_diff == np.median(abs(after - before))
    assert wtp.rank_corr == pytest.approx(np.corrcoef(rank(before), rank(after))[0, 1])
    assert (got["appeal_1"].same_share, got["appeal_1"].rank_corr) == (1.0, None) and len(got) == 12


def test_direct_effect_matches_least_squares(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 2, 60)
    m, c = x + rng.normal(size=60), x * 2.0
    y = 3 * x + 2 * m + rng.normal(size=60)
    rows = [("loneliness" if a else "control", float(b), float(d), float(e)) for a, b, d, e in zip(x, m, c, y)]
    units = spark.createDataFrame(rows + [("control", None, 1.0, 2.0), (None, 1.0, 1.0, 1.0)], "condition string, m double, c double, y double")
    got = {r.mediator: r for r in direct_effects(units, "y", {"moving": "m", "constant": "c"}).collect()}
    design = np.column_stack([np.ones(60), x, m])
    beta, sse, *_ = np.linalg.lstsq(design, y, rcond=None)
    se = (sse[0] / 57 * np.linalg.inv(design.T @ design)[1, 1]) ** 0.5
    row = got["moving"]
    assert (row.n, row.direct, row.direct_se) == (60, pytest.approx(beta[1]), pytest.approx(se))
    assert row.total == pytest.approx(y[x == 1].mean() - y[x == 0].mean()) and row.mediated == pytest.approx(row.total - row.direct)
    empty = direct_effects(units.where("condition = 'control'"), "y", {"moving": "m"}).first()
    assert (empty.n, empty.total, empty.direct, empty.direct_p) == ((x == 0).sum(), None, None, None)


def test_adjusted_p_values_match_their_definition(spark, sf0001):
    rows = effects.adjusted_effect_tests(spark, sf0001).collect()
    for family in ("product", "subgroup"):
        tests = sorted((r for r in rows if r.family == family and r.p is not None), key=lambda r: r.p)
        m, p = len(tests), [r.p for r in tests]
        for i, r in enumerate(tests):
            assert r.p_holm == pytest.approx(max(min(1, (m - j) * p[j]) for j in range(i + 1)))
            assert r.p_bh == pytest.approx(min(min(1, m * p[j] / (j + 1)) for j in range(i, m)))


def test_power_grows_with_the_study_and_matches_simulation(spark, sf0001):
    power = {r.n_per_arm: r.power for r in effects.power_curve(spark, sf0001).collect()}
    units = effects.unit_means_table(spark, sf0001).toPandas()
    a, b = (units.loc[units["condition"] == arm, "wtp"].dropna().to_numpy() for arm in ("loneliness", "control"))
    rng, n = np.random.default_rng(6), 100
    x, y = rng.choice(a, (5000, n)), rng.choice(b, (5000, n))
    t = (x.mean(1) - y.mean(1)) / np.sqrt((x.var(1, ddof=1) + y.var(1, ddof=1)) / n)
    assert abs(power[n] - (abs(t) > 1.972).mean()) < 0.05 and power[1000] >= power[10]


def test_exhibits_are_in_the_report_in_order(spark, sf0001):
    shown = report.report_exhibits(spark, sf0001).orderBy("section", "position").collect()
    written = report.write_study_report(spark, sf0001).orderBy("position").collect()
    order = [r.section for r in written if r.section in report.EXHIBITS]
    assert list(dict.fromkeys(order)) == list(report.EXHIBITS)
    for section in report.EXHIBITS:
        assert [r.text for r in written if r.section == section] == [r.text for r in shown if r.section == section]


def test_study_folder_is_typed_and_odd_lines_are_set_aside(spark, sf0001, scratch):
    folder, target = os.path.join(scratch, "study"), os.path.join(scratch, "tables")
    names = ["condition", "product_id", "participant_id", *MEASURES]
    lines = [["control", "1.0", "7", *["5.0"] * 12], ['" a ""b"",\nc"', "2", "8", "", *["6"] * 11], ["control", "one", "7", *["5"] * 12]]
    for path, rows in ((study_folder.RESPONSES, [names, *lines]),
                       (study_folder.PROFILES, [tables.PARTICIPANTS_SCHEMA.names, ["7", "30.0", "male", "39492.0", "", "", "", "control"]])):
        os.makedirs(os.path.dirname(os.path.join(folder, path)), exist_ok=True)
        with open(os.path.join(folder, path), "w", encoding="utf-8") as file:
            file.write("".join(",".join(r) + "\n" for r in rows))
    tables.study_specs(spark, sf0001).coalesce(1).write.json(os.path.join(folder, study_folder.SPEC))
    calls = os.path.join(folder, study_folder.CALLS)
    os.makedirs(calls)
    with open(os.path.join(calls, "p7_prod1.json"), "w", encoding="utf-8") as file:
        json.dump({"participant_id": 7, "product_id": 1, "raw_response": json.dumps({m: 2 for m in MEASURES})}, file)
    rows = {r.participant_id: r for r in study_folder.import_study_folder(spark, folder, target).collect()}
    assert (rows[7].age, rows[7].income, rows[7].mc_lonely, rows[7].wtp) == (30, 39492, 5, 5.0) and rows[7].product_name
    assert (rows[8].condition, rows[8].mc_lonely, rows[8].age) == (' a "b",\nc', None, None) and len(rows) == 2
    assert spark.read.parquet(tables.table_path(target, "responses_set_aside")).count() == 1
    refreshed = upkeep.refresh_study(spark, target).where("outcome = 'wtp'").first()
    assert (refreshed.n_control, refreshed.mean_control) == (1, 5.0)
