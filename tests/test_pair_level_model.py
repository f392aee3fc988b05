"""The pair-level regression against a pandas / NumPy computation from the raw tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from cohortlab.plans import models

FACTORS = ("gender", "education", "employment", "relationship_status", "product_id")


@pytest.mark.parametrize("tables_dir", ["sf001", "odd"])
def test_pair_level_ols_matches_numpy(spark, request, tables_dir):
    folder = request.getfixturevalue(tables_dir)
    resp = pd.read_parquet(os.path.join(folder, "responses.parquet"), columns=["participant_id", "product_id", "condition", "wtp"])
    people = pd.read_parquet(os.path.join(folder, "participants.parquet")).drop(columns=["condition"])
    pairs = resp.groupby(["participant_id", "product_id", "condition"], dropna=False)["wtp"].mean().reset_index()
    df = pairs.merge(people, on="participant_id").dropna(subset=["wtp", "age", "income", *FACTORS])
    cols = {"Intercept": np.ones(len(df)), "treatment": (df["condition"] == "loneliness").to_numpy(float),
            "age": df["age"].to_numpy(float), "income": df["income"].to_numpy(float)}
    for f in FACTORS:
        levels = sorted(df[f].unique())
        for level in levels[1:]:
            cols[f"{f}[{level}]"] = (df[f] == level).to_numpy(float)
    x = np.column_stack(list(cols.values()))
    y = df["wtp"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    e = y - x @ beta
    n, k = x.shape
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    bread = (vt.T / s ** 2) @ vt
    scores = pd.DataFrame(x * e[:, None]).groupby(df["participant_id"].to_numpy()).sum().to_numpy()
    g = scores.shape[0]
    cov = g / (g - 1) * (n - 1) / (n - k) * bread @ (scores.T @ scores) @ bread
    got = {r.term: r for r in models.ols_unit_level(spark, folder).collect()}
    assert set(got) == set(cols)
    for i, term in enumerate(cols):
        assert got[term].coef == pytest.approx(beta[i], rel=1e-6, abs=1e-8)
        assert got[term].se == pytest.approx(math.sqrt(cov[i, i]), rel=1e-5)
        assert got[term].n_obs == n and got[term].n_clusters == g
    # Fewer model rows than the row-level fit: repeated answers of a pair collapse to one.
    rows_fit = {r.term: r for r in models.ols_cluster_robust(spark, folder).collect()}
    assert got["treatment"].n_obs < rows_fit["treatment"].n_obs
