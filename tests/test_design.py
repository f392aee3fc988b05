"""Design operators: balanced assignment, the grid and pending pairs on small built tables."""

from __future__ import annotations


def test_grid_has_every_pair_once(spark, sf0001):
    from cohortlab.plans import design

    grid = design.design_grid(spark, sf0001)
    assert grid.count() == grid.select("participant_id", "product_id").distinct().count()
