"""Report jobs: labelled summary lines, the nested results document and the study write-up.

The analysis runs over one persisted analysis frame; every result stays a
tidy DataFrame until the document is assembled, where each small result
becomes one struct or array field through a scalar subquery.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.columns import ARM, CONTROL, ITEM, MEASURES, MEDIATORS, TREATMENT
from cohortlab.functions.text import direction_label, format_fixed, format_p_value, plain_number, significance_stars
from cohortlab.operators import describe as D
from cohortlab.operators import linear as L
from cohortlab.operators.anova import interaction_from_cells
from cohortlab.operators.bootstrap import release_after
from cohortlab.operators.calls import first_k_files
from cohortlab.operators.frame import analysis_frame, unit_means
from cohortlab.operators.mediation import mediation_paths
from cohortlab.operators.twosample import TEST_COLUMNS, arm_moments, min_per_arm, with_tests
from cohortlab.plans.describe import attention_pass_rate
from cohortlab.plans.effects import SUBGROUP_DIMENSIONS, dimension_rows, subgroup_table
from cohortlab.plans.models import fit_stats_table, ols_fit_stats, robust_table, wald_table
from cohortlab.sources import spec as specs
from cohortlab.sources import tables

SUMMARY_COLUMNS = ("section", "name", "estimate", "p", "direction", "line")
#: Order of the results in the write-up; within a section they are sorted by name.
SUMMARY_SECTIONS = (
    "manipulation_check", "primary_effect", "secondary_effects", "per_item_effects", "subgroup_effects", "regression", "mediation",
)
#: The report's exhibits, in order.
EXHIBITS = ("attention_check", "regression_fit", "products", "example_calls")
CONCURRENT_JOBS = 8


def materialize(results: dict[str, DataFrame], threads: int = CONCURRENT_JOBS) -> dict[str, DataFrame]:
    """Checkpoint every small result, computing them as concurrent Spark jobs.

    Each result is a few rows, so one job leaves most cores idle; submitting
    the jobs from several threads lets the scheduler run them side by side.
    Nothing stays cached, so the next analysis of the same folder reads its tables anew.
    """
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return dict(zip(results, pool.map(release_after, results.values())))


def study_results(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every tidy result of the analysis, computed from one persisted frame."""
    responses = tables.responses(spark, data_dir)
    spec = tables.study_specs(spark, data_dir)
    products = specs.products(spec)
    frame = analysis_frame(responses, tables.participants(spark, data_dir), products).persist(StorageLevel.MEMORY_AND_DISK)
    arms_only = frame.where(F.col(ARM).isin(TREATMENT, CONTROL))
    means = unit_means(frame, ["wtp", "purchase_intention", "appeal_composite", "mc_composite", *MEDIATORS.values()])
    means = means.persist(StorageLevel.MEMORY_AND_DISK)
    expected = spec.select(F.col("attention_check.correct_answer")).scalar()
    out: dict[str, DataFrame] = {}
    out["attention"] = responses.agg(
        F.count_if(F.coalesce(F.col("attention_check") == expected, F.lit(False))).alias("passed"),
        F.count(F.lit(1)).alias("n"),
    ).withColumn("rate", F.try_divide(F.col("passed").cast("double"), F.col("n").cast("double")))
    # One grouped pass tests every unit-level outcome; the tiny result is cached and split.
    unit_outcomes = ("mc_composite", "wtp", "purchase_intention", "appeal_composite")
    unit_long = means.select(ARM, F.explode(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(o).alias("y")) for o in unit_outcomes
    ])).alias("o")).select(ARM, "o.outcome", "o.y")
    unit_tests = with_tests(arm_moments(unit_long, "y", by=["outcome"]), ci=True).cache()
    out["manipulation_check"] = unit_tests.where(F.col("outcome") == "mc_composite").select(*TEST_COLUMNS)
    out["primary_effect"] = unit_tests.where(F.col("outcome") == "wtp").select(*TEST_COLUMNS, "ci_low", "ci_high")
    out["secondary_effects"] = unit_tests.where(F.col("outcome").isin("purchase_intention", "appeal_composite")).select(
        "outcome", *TEST_COLUMNS
    )
    # One observation-level pass gives the product cells and every subgroup level.
    obs_long = dimension_rows(frame, (*SUBGROUP_DIMENSIONS, ITEM), [ARM, "wtp"])
    cells = arm_moments(obs_long, "wtp", by=["dimension", "level"]).cache()
    items = cells.where(F.col("dimension") == ITEM).select(F.col("level").cast("long").alias(ITEM), *cells.columns[2:])
    item_tests = with_tests(min_per_arm(items))
    out["per_item_effects"] = item_tests.join(F.broadcast(products.select(ITEM, "product_name")), ITEM, "left").select(
        ITEM, "product_name", *TEST_COLUMNS
    )
    groups = cells.where(F.col("dimension") != ITEM)
    out["subgroup_effects"] = subgroup_table(with_tests(min_per_arm(groups)))
    out["interaction"] = interaction_from_cells(items)
    out["mediation"] = mediation_paths(means, "wtp", MEDIATORS)
    out["descriptives"] = arms_only.groupBy(ARM).agg(
        F.avg("wtp").alias("wtp_mean"), F.stddev_samp("wtp").alias("wtp_sd"),
        F.avg(F.col("purchase_intention").cast("double")).alias("purchase_intention_mean"),
        F.avg("appeal_composite").alias("appeal_composite_mean"), F.count(F.lit(1)).alias("rows"),
    )
    out["arm_means"] = D.arm_means(responses, MEASURES)
    fit = L.fit_ols(frame)
    clustered = L.cluster_covariance(fit)
    out["regression"] = robust_table(spark, fit, clustered)
    out["regression_fit"] = fit_stats_table(spark, fit)
    out["regression_wald"] = wald_table(spark, fit, clustered)
    results = materialize(out)
    # Every result is now saved in full, so the persisted inputs can go.
    for df in (frame, means, unit_tests, cells):
        df.unpersist()
    fit.release()
    return results


def _document(spark: SparkSession, results: dict[str, DataFrame]) -> DataFrame:
    single = {"attention", "manipulation_check", "primary_effect", "interaction", "regression_fit", "regression_wald"}
    fields = []
    for name, df in results.items():
        row = F.struct(*df.columns)
        value = df.select(row).limit(1) if name in single else df.select(F.sort_array(F.collect_list(row)))
        fields.append(value.scalar().alias(name))
    return spark.range(1).select(*fields)


def analyse_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full analysis of one study as a one-row results document (one field per analysis)."""
    return _document(spark, study_results(spark, data_dir))


def export_results_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results document serialised as one JSON text, ready for the report step."""
    doc = analyse_study(spark, data_dir)
    return doc.select(F.to_json(F.struct(*doc.columns)).alias("document"))


def write_results_document(doc: DataFrame, path: str) -> None:
    """Write the one-row results document as JSON."""
    doc.coalesce(1).write.mode("overwrite").json(path)


def _test_lines(df: DataFrame, section: str, name: Column, money: bool = False) -> DataFrame:
    fmt = (lambda c: F.concat(F.lit("$"), format_fixed(c, 2))) if money else (lambda c: format_fixed(c, 2))
    est = F.col("mean_treat") - F.col("mean_control")
    line = F.concat_ws(
        "", name, F.lit(": treatment M = "), fmt(F.col("mean_treat")), F.lit(" (SD = "), fmt(F.col("sd_treat")),
        F.lit(") vs control M = "), fmt(F.col("mean_control")), F.lit(" (SD = "), fmt(F.col("sd_control")),
        F.lit("), t("), F.col("df").cast("string"), F.lit(") = "), format_fixed(F.col("t"), 3), F.lit(", "),
        format_p_value("p"), F.lit(", d = "), format_fixed(F.col("d"), 3), F.lit(" "), significance_stars("p"),
        F.lit("; "), direction_label(est, F.col("p")), F.lit("."),
    )
    return df.select(
        F.lit(section).alias("section"), name.alias("name"), est.alias("estimate"), "p",
        direction_label(est, F.col("p")).alias("direction"), line.alias("line"),
    )


def summary_lines(spark: SparkSession, results: dict[str, DataFrame]) -> DataFrame:
    """One plain-language line per test, regression term of interest and mediator."""
    parts = [
        _test_lines(results["manipulation_check"], "manipulation_check", F.lit("Felt loneliness")),
        _test_lines(results["primary_effect"], "primary_effect", F.lit("Willingness to pay"), money=True),
        _test_lines(results["secondary_effects"], "secondary_effects", F.col("outcome")),
        _test_lines(results["per_item_effects"], "per_item_effects", F.coalesce(F.col("product_name"), F.col(ITEM).cast("string")), money=True),
        _test_lines(results["subgroup_effects"], "subgroup_effects", F.concat_ws(" = ", "dimension", "level"), money=True),
    ]
    reg = results["regression"].where(F.col("term") == "treatment")
    parts.append(reg.select(
        F.lit("regression").alias("section"), F.col("term").alias("name"), F.col("coef").alias("estimate"), "p",
        direction_label("coef", "p").alias("direction"),
        F.concat_ws("", F.lit("Adjusted treatment effect on wtp: b = "), format_fixed("coef", 3), F.lit(", SE = "),
                    format_fixed("se", 3), F.lit(", z = "), format_fixed("z", 3), F.lit(", "), format_p_value("p"),
                    F.lit(" "), significance_stars("p"), F.lit("; "), direction_label("coef", "p"), F.lit(".")).alias("line"),
    ))
    parts.append(results["interaction"].select(
        F.lit("interaction").alias("section"), F.lit("treatment x product").alias("name"),
        F.lit(None).cast("double").alias("estimate"), "p", F.lit(None).cast("string").alias("direction"),  # an F test has no sign
        F.concat_ws("", F.lit("Treatment effect by product: F("), F.col("df_num").cast("string"), F.lit(", "), F.col("df_den").cast("string"),
                    F.lit(") = "), format_fixed("f", 3), F.lit(", "), format_p_value("p"), F.lit(" "), significance_stars("p"), F.lit("; "),
                    F.when(F.col("p") < 0.05, "differs by product").otherwise("no reliable difference"), F.lit(".")).alias("line"),
    ))
    med = results["mediation"].withColumn("_p", F.greatest("a_p", "b_p"))
    parts.append(med.select(
        F.lit("mediation").alias("section"), F.col("mediator").alias("name"), F.col("indirect").alias("estimate"),
        F.col("_p").alias("p"), direction_label("indirect", "_p").alias("direction"),
        F.concat_ws("", F.lit("Mediation via "), F.col("mediator"), F.lit(": a = "), format_fixed("a", 3), F.lit(" ("),
                    format_p_value("a_p"), F.lit("), b = "), format_fixed("b", 3), F.lit(" ("), format_p_value("b_p"),
                    F.lit("), direct = "), format_fixed("direct", 3), F.lit(", indirect = "), format_fixed("indirect", 3),
                    F.lit("; "), direction_label("indirect", "_p"), F.lit(".")).alias("line"),
    ))
    return reduce(DataFrame.unionByName, parts).select(*SUMMARY_COLUMNS)


def effect_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A summary line per result with a direction label derived from the sign and p (never assumed)."""
    return summary_lines(spark, study_results(spark, data_dir))


def _shown(value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value.cast("string"), F.lit("None"))


def exhibits(attention: DataFrame, fit: DataFrame, spec: DataFrame, calls: DataFrame) -> DataFrame:
    """The report's exhibits as (section, position, text), from the attention rate, the regression fit, the spec and example calls."""
    share = F.format_number(100 * F.col("rate"), 1)
    rate = attention.select(F.lit("attention_check").alias("section"), F.lit(1).alias("position"), F.concat(
        F.lit("Attention check pass rate: "), _shown(share), F.lit("% of observations ("), _shown("passed"), F.lit("/"), _shown("n"), F.lit(")."),
    ).alias("text"))
    quality = fit.select(F.lit("regression_fit"), F.lit(1), F.concat(F.lit("R² = "), _shown(F.format_number("r2", 4))))
    listed = spec.select(F.posexplode("products").alias("i", "p")).select(F.lit("products"), F.col("i") + 1, F.concat(
        (F.col("i") + 1).cast("string"), F.lit(". **"), _shown("p.product_name"), F.lit("** ("), _shown("p.product_category"),
        F.lit(", $"), _shown(plain_number("p.list_price")), F.lit("): "), _shown("p.description"),
    ))
    title = F.concat(
        F.lit("Step 3 Example: Participant "), _shown("participant_id"), F.lit(" × Product "), _shown(ITEM), F.lit(" ("), _shown(ARM), F.lit(")"),
    )
    examples = calls.select(F.lit("example_calls"), "position", F.concat_ws(
        "\n\n", title, F.lit("**[System Prompt]**"), _shown("system_prompt"), F.lit("**[Task Prompt]**"), _shown("task_prompt"),
    ))
    return rate.union(quality).union(listed).union(examples)


def report_exhibits(spark: SparkSession, data_dir: str, examples: int = 2) -> DataFrame:
    """Attention-check rate, regression fit, numbered product list and example calls with both prompts."""
    return exhibits(
        attention_pass_rate(spark, data_dir), ols_fit_stats(spark, data_dir), tables.study_specs(spark, data_dir),
        first_k_files(tables.call_archive(spark, data_dir), examples),
    )


def write_study_report(spark: SparkSession, data_dir: str, examples: int = 2) -> DataFrame:
    """The study write-up as ordered Markdown lines: design, sample, results and exhibits."""
    spec = tables.study_specs(spark, data_dir)
    people = tables.participants(spark, data_dir)
    results = study_results(spark, data_dir)
    head = spec.select(F.array(
        F.concat(F.lit("# "), F.col("study_name")),
        F.concat(F.lit("Hypothesis: "), F.col("hypothesis")),
        F.concat(F.lit("Design: "), F.col("design")),
    ).alias("lines"))
    cohort = people.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(ARM) == TREATMENT).alias("n1"),
        F.count_if(F.col(ARM) == CONTROL).alias("n0"), F.avg("age").alias("age_mean"), F.stddev_samp("age").alias("age_sd"),
        F.median(F.col("income").cast("double")).alias("income_median"),
    ).select(F.array(F.concat(
        F.lit("Sample: "), F.col("n").cast("string"), F.lit(" participants ("), F.col("n1").cast("string"),
        F.lit(" treatment, "), F.col("n0").cast("string"), F.lit(" control); age M = "), format_fixed("age_mean", 1),
        F.lit(" (SD = "), format_fixed("age_sd", 1), F.lit("); median income $"), F.format_number("income_median", 0), F.lit("."),
    )).alias("lines"))
    place = F.array_position(F.array(*map(F.lit, SUMMARY_SECTIONS)), F.col("section"))
    body = summary_lines(spark, results).select(
        F.sort_array(F.collect_list(F.struct(place.alias("place"), "name", F.concat(F.lit("- "), F.col("line")).alias("line"))))
        .getField("line").alias("lines")
    )
    shown = exhibits(
        results["attention"], results["regression_fit"], spec, first_k_files(tables.call_archive(spark, data_dir), examples)
    ).groupBy("section").agg(F.sort_array(F.collect_list(F.struct("position", "text"))).getField("text").alias("lines"))
    shown = release_after(shown)
    sections = [("design", head), ("sample", cohort), ("results", body)]
    sections += [(name, shown.where(F.col("section") == name)) for name in EXHIBITS]
    out = None
    for i, (name, df) in enumerate(sections):
        part = df.select(F.lit(i).alias("_s"), F.lit(name).alias("section"), F.posexplode("lines").alias("_i", "text"))
        out = part if out is None else out.unionByName(part)
    return out.select(
        F.row_number().over(Window.orderBy("_s", "_i")).cast("int").alias("position"),
        "section", "text",
    )


def write_report_text(report: DataFrame, path: str) -> None:
    """Write the report lines, in order, as one Markdown text file folder."""
    report.orderBy("position").select("text").coalesce(1).write.mode("overwrite").text(path)
