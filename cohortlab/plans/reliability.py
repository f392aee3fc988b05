"""How far the measures can be trusted: agreement of a scale's items, and of repeated answers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.columns import APPEAL_ITEMS, ARM, ARMS, ITEM, MC_ITEMS, MEASURES, STATUS_OK, UNIT
from cohortlab.functions.answers import parse_replies
from cohortlab.operators.bootstrap import release_after
from cohortlab.operators.calls import distinct_calls
from cohortlab.sources import tables

SCALES = {"mc": MC_ITEMS, "appeal": APPEAL_ITEMS}


def _alpha(items: tuple[str, ...], scope: Column) -> tuple[Column, Column]:
    """Complete rows and Cronbach's alpha of the rows in ``scope``."""
    total = sum((F.col(i) for i in items[1:]), F.col(items[0]))
    use = lambda c: F.when(scope & total.isNotNull(), c)
    parts = sum((F.var_samp(use(F.col(i))) for i in items[1:]), F.var_samp(use(F.col(items[0]))))
    k = len(items)
    return F.count(use(total)), F.lit(k / (k - 1)) * (1 - F.try_divide(parts, F.var_samp(use(total))))


def scale_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cronbach's alpha of the felt-loneliness and appeal scales, over all answers and within each arm."""
    scopes = {"all": F.lit(True), **{arm: F.col(ARM) == arm for arm in ARMS}}
    rows = []
    for scale, items in SCALES.items():
        for name, scope in scopes.items():
            n, alpha = _alpha(items, scope)
            rows.append(F.struct(F.lit(scale).alias("scale"), F.lit(name).alias("scope"), n.alias("n"), alpha.alias("alpha")))
    return tables.responses(spark, data_dir).agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def agreement(counts: DataFrame) -> DataFrame:
    """Agreement per measure, from how often (c) each two values (earlier, later) were compared."""

    def ranks(side: str) -> DataFrame:
        values = counts.groupBy("measure", side).agg(F.sum("c").alias("ties"))
        upto = F.sum("ties").over(Window.partitionBy("measure").orderBy(side))
        return values.select("measure", side, (upto - (F.col("ties") - 1) / 2).alias(f"{side}_rank"))

    x, y, c = F.col("earlier_rank"), F.col("later_rank"), F.col("c")
    ranked = counts.join(ranks("earlier"), ["measure", "earlier"]).join(ranks("later"), ["measure", "later"])
    n = F.sum("c")
    middle = n.cast("double") * (n + 1) * (n + 1) / 4.0  # beyond the range of integers from two million comparisons on
    varied = (F.min("earlier") < F.max("earlier")) & (F.min("later") < F.max("later"))
    spread = F.sqrt((F.sum(c * x * x) - middle) * (F.sum(c * y * y) - middle))
    return ranked.groupBy("measure").agg(
        n.alias("n"), (F.sum(F.when(F.col("earlier") == F.col("later"), c).otherwise(0)) / n).alias("same_share"),
        F.percentile(F.abs(F.col("later") - F.col("earlier")), F.lit(0.5), c).alias("median_abs_diff"),
        F.when(varied, F.try_divide(F.sum(c * x * y) - middle, spread)).alias("rank_corr"),
    )


def answer_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the model repeats itself: each valid reply against the one before it to the same question, per measure.

    Comparisons are counted by their two values first.  Ranks and medians then need one row per distinct value,
    not one per reply.
    """
    log = tables.call_archive(spark, data_dir).where(F.col("status") == STATUS_OK)
    replies = parse_replies(distinct_calls(log.select(
        "call_id", UNIT, ITEM, "called_at", F.sha2("system_prompt", 256).alias("persona"), F.sha2("task_prompt", 256).alias("task"),
        F.col("raw_response").alias("_raw"),
    )), "_raw")
    answer = F.struct(UNIT, ITEM, "persona", "task", "called_at", "call_id", F.struct(*MEASURES).alias("answer"))
    valid = replies.select(F.explode(F.when(F.col("valid"), F.array(answer))).alias("r")).select("r.*")
    same_question = Window.partitionBy(UNIT, ITEM, "persona", "task").orderBy("called_at", "call_id")
    compared = valid.select("answer", F.lag("answer").over(same_question).alias("before")).where("before is not null")
    pairs = compared.select(F.inline(F.array(*(
        F.struct(F.lit(m).alias("measure"), F.col(f"before.{m}").cast("double").alias("earlier"),
                 F.col(f"answer.{m}").cast("double").alias("later")) for m in MEASURES
    )))).where("earlier is not null and later is not null")
    counts = pairs.groupBy("measure", "earlier", "later").agg(F.count("*").alias("c")).persist(StorageLevel.MEMORY_AND_DISK)
    found = agreement(counts)
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, MEASURES))).alias("measure"))
    result = every.join(found, "measure", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))
    return release_after(result, counts)
