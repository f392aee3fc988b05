"""Descriptive aggregates: counts, level frequencies, numeric summaries and arm means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.columns import ARM, ITEM, UNIT


def sample_sizes(responses: DataFrame, arm: str = ARM) -> DataFrame:
    """Rows, distinct units and distinct items per arm value (null its own row) plus a total row."""
    agg = responses.rollup(arm).agg(
        F.grouping(arm).alias("_total"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(UNIT).alias("units"),
        F.count_distinct(ITEM).alias("products"),
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.lit("arm")).alias("scope"),
        F.col(arm).alias("condition"),
        "rows",
        "units",
        "products",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of every non-null level of each column, ranked most frequent first (ties by level)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in columns])
    counts = (
        df.select(F.explode(pairs).alias("p"))
        .select("p.column", "p.level")
        .where(F.col("level").isNotNull())
        .groupBy("column", "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("column").orderBy(F.desc("n"), F.asc("level")))
    return counts.withColumn("rank", rank.cast("int"))


def numeric_summary(df: DataFrame, columns: Sequence[str], exact_median: bool = True) -> DataFrame:
    """n, mean, sample SD, min, max and median of each numeric column over its non-null values.

    The exact median keeps one counter per distinct value of a column in the
    aggregation buffer; pass ``exact_median=False`` for a bounded-memory
    approximate median on high-cardinality columns.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns])
    long = df.select(F.explode(pairs).alias("p")).select("p.column", "p.v")
    median = F.median("v") if exact_median else F.percentile_approx("v", 0.5, 100000).cast("double")
    return long.groupBy("column").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("sd"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        median.alias("median"),
    )


def wide_to_long(df: DataFrame, keys: Sequence[str], groups: dict[str, dict[str, str]], name: str) -> DataFrame:
    """Unpivot a small wide result: ``groups`` maps a label to {output column: input column}."""
    structs = []
    for label, mapping in groups.items():
        structs.append(F.struct(F.lit(label).alias(name), *[F.col(src).alias(dst) for dst, src in mapping.items()]))
    out_cols = list(next(iter(groups.values())).keys())
    return df.select(*keys, F.explode(F.array(*structs)).alias("_u")).select(*keys, f"_u.{name}", *[f"_u.{c}" for c in out_cols])


def arm_means(responses: DataFrame, measures: Sequence[str], arm: str = ARM) -> DataFrame:
    """Observation-level n and mean of every measure per arm value, in long form.

    The aggregation runs wide (two aggregates per measure in one pass) and
    only the small per-arm result is unpivoted.
    """
    aggs = []
    for m in measures:
        aggs += [F.count(m).alias(f"n__{m}"), F.avg(F.col(m).cast("double")).alias(f"mean__{m}")]
    wide = responses.groupBy(arm).agg(*aggs)
    groups = {m: {"n": f"n__{m}", "mean": f"mean__{m}"} for m in measures}
    return wide_to_long(wide, [arm], groups, "measure").withColumnRenamed(arm, "condition")
