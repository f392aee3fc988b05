"""Column functions: composites, bins, clamps, rounding and report formats."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlab.columns import AGE_BINS
from cohortlab.functions.scores import bin_right_closed, clamp_scale, composite_score, floor_amount, treatment_indicator
from cohortlab.functions.text import format_p_value, plain_number, round_stat, significance_stars
from cohortlab.plans.reliability import agreement


def test_composite_skips_missing(spark):
    df = spark.createDataFrame([(6, None, 3), (None, None, None)], "a int, b int, c int")
    assert [r.s for r in df.select(composite_score(["a", "b", "c"]).alias("s")).collect()] == [4.5, None]


def test_age_bins_are_right_closed(spark):
    df = spark.createDataFrame([(a,) for a in (17, 18, 25, 26, 80, 81, None)], "age int")
    got = [r.g for r in df.select(bin_right_closed("age", AGE_BINS).alias("g")).collect()]
    assert got == [None, "18-25", "18-25", "26-35", "51+", None, None]


def test_clamp_and_floor(spark):
    df = spark.createDataFrame([(9.0,), (0.0,), (5.9,), (1e20,), (-0.5,), (None,)], "v double")
    assert [r.c for r in df.select(clamp_scale("v").alias("c")).collect()] == [7, 1, 5, 7, 1, None]
    df = spark.createDataFrame([(-3.0,), (12.5,), (None,)], "v double")
    assert [r.c for r in df.select(floor_amount("v").alias("c")).collect()] == [0.0, 12.5, None]


def test_treatment_indicator_treats_null_as_zero(spark):
    df = spark.createDataFrame([("loneliness",), ("control",), (None,), ("loneliness ",)], "c string")
    assert [r.t for r in df.select(treatment_indicator("c", "loneliness").alias("t")).collect()] == [1, 0, 0, 0]


def test_p_value_text_and_stars(spark):
    df = spark.createDataFrame([(0.0009,), (0.001,), (0.01,), (0.05,), (None,)], "p double")
    rows = df.select(format_p_value("p").alias("t"), significance_stars("p").alias("s")).collect()
    assert [r.t for r in rows] == ["p < .001", "p = 0.001", "p = 0.010", "p = 0.050", None]
    assert [r.s for r in rows] == ["***", "**", "*", "(ns)", None]


def test_rounding_and_digit_grouping(spark):
    df = spark.createDataFrame([(1.015, 63246.5)], "a double, b double")
    r = df.select(round_stat("a", 2).alias("a"), F.format_number("b", 0).alias("b")).first()
    assert r.a == 1.01 and r.b == "63,246"


def test_plain_number_has_no_exponent(spark):
    values = [12.5, 12500000.0, 123456789.25, 0.0001, 3.0, None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").select("i", plain_number("v").alias("t"))
    assert [r.t for r in rows.orderBy("i").collect()] == ["12.5", "12500000.0", "123456789.25", "0.0001", "3.0", None]


def test_agreement_of_three_million_comparisons(spark):
    counts = spark.createDataFrame(
        [("wtp", 1.0, 1.0, 1_500_000), ("wtp", 2.0, 2.0, 1_500_000)], "measure string, earlier double, later double, c long"
    )
    row = agreement(counts).first()
    assert row.n == 3_000_000 and row.same_share == 1.0 and row.median_abs_diff == 0.0 and abs(row.rank_corr - 1) < 1e-9
