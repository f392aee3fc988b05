"""Accept or reject web addresses by rules, and by the language of addresses where no rule applies.

Two Markov models of variable order predict the next character of an address from up to five before it: one
learned from the addresses that the rules allow, one from those that they block.  Longer contexts
lean on shorter ones as far as they were seen (Witten-Bell smoothing).  An address that no rule decides is
judged by the difference of its mean log-likelihoods, against a threshold set on addresses kept from training.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlab.llm.staging import read_table, staged

#: Verdict, and host and path that an address must end and start with; the longest rule that fits decides.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
ORDER = 5
#: Characters that are assumed to exist, for those that a model never saw.
ALPHABET = 256
CLASSES = ("allow", "block")


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, its ASCII letters in lower case, and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], of_rule: int) -> Column:
    """Verdict (0) or text (1) of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        end, slash, start = rule[1].partition("/")
        fits = ((host == end) | host.endswith("." + end)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule[of_rule])).otherwise(found)
    return found


def _grams(address: Column) -> Column:
    """Every character of the address with the ones before it, its end included."""
    padded = F.concat(F.lit("^" * ORDER), address, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(address) + 1), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))


def _likelihood_ratios(training: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each distinct ``gram`` of ``wanted``, the log of its last character's probability ratio, allowed to blocked."""
    lengths = F.explode(F.sequence(F.lit(1), F.lit(ORDER + 1)))
    counts = training.groupBy("gram").agg(*(F.count_if(F.col("verdict") == c).alias(c) for c in CLASSES))
    seen = staged(
        counts.select("*", lengths.alias("n")).groupBy(F.expr("right(gram, n)").alias("part"))
        .agg(*(F.sum(c).alias(c) for c in CLASSES))
    )
    contexts = staged(
        seen.groupBy(F.expr("left(part, length(part) - 1)").alias("context"), F.length("part").alias("m"))
        .agg(*(F.sum(c).alias(f"{c}_all") for c in CLASSES), *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in CLASSES))
    )
    steps = (
        wanted.select("gram", lengths.alias("n"))
        .withColumns({"part": F.expr("right(gram, n)"), "context": F.expr("left(right(gram, n), n - 1)")})
        .join(contexts, "context").join(seen, "part", "left")
        .groupBy("gram").agg(F.sort_array(F.collect_list(F.struct(
            "n", *(F.coalesce(c, F.lit(0)).alias(c) for c in CLASSES), *(f"{c}_{x}" for c in CLASSES for x in ("all", "kinds"))
        ))).alias("steps"))
    )

    def log_probability(c: str) -> Column:
        return F.log(F.aggregate("steps", F.lit(1.0 / ALPHABET), lambda shorter, s: F.when(
            s[f"{c}_all"] > 0, (s[c] + s[f"{c}_kinds"] * shorter) / (s[f"{c}_all"] + s[f"{c}_kinds"])
        ).otherwise(shorter)))

    return steps.select("gram", (log_probability("allow") - log_probability("block")).alias("ratio"))


def judged_addresses(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Host, path, rule and verdict (allow or block) of every row of ``pages`` (page_id, url; no other columns are read).

    Also returns score, the difference of the models' mean log-likelihoods per character; a page without a rule is blocked if
    it is below the calibrated threshold.  Digits are alike to the models, and every distinct address counts once.
    An address that is null or has no ``://`` has empty host and path, and is judged like any other without a rule.
    If the rules decide no address one way or the other, the models say nothing and pages without a rule are allowed.
    """
    host, path = address_parts(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns({
        "rule": matching_rule(F.col("host"), F.col("path"), rules, 1),
        "decided": matching_rule(F.col("host"), F.col("path"), rules, 0),
        "address": F.regexp_replace(F.concat("host", "path"), "[0-9]", "0"),
    })
    addresses = staged(
        parts.groupBy("address").agg(F.min("decided").alias("verdict"))
        .withColumn("calibrates", F.pmod(F.xxhash64("address"), F.lit(5)) == 0)
    )
    grams = addresses.select("address", "verdict", "calibrates", F.explode(_grams(F.col("address"))).alias("gram"))
    ratios = staged(_likelihood_ratios(grams.where("verdict is not null and not calibrates"), grams.select("gram").distinct()))
    scores = staged(
        grams.join(ratios, "gram").groupBy("address").agg(F.avg("ratio").alias("score")).join(addresses, "address")
    )
    # Hundredths of a nat between -8 and 8 are at most 1,601 rows, however many addresses there are.
    level = F.round(F.least(F.greatest("score", F.lit(-8.0)), F.lit(8.0)), 2)
    levels = scores.where("calibrates and verdict is not null").groupBy(level.alias("level")).agg(
        *(F.count_if(F.col("verdict") == c).alias(c) for c in CLASSES)
    )
    below, every = Window.orderBy("level").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = lambda c, window: F.coalesce(F.try_divide(F.sum(c).over(window), F.sum(c).over(every)), F.lit(0.0))
    # The threshold lies midway between the levels that it parts; it is 0 if no level parts the classes.
    middle = (F.col("level") + F.coalesce(F.lag("level").over(Window.orderBy("level")), F.col("level"))) / 2
    threshold = levels.select(middle.alias("level"), (share("block", below) - share("allow", below)).alias("gain")).where("gain > 0").agg(
        F.coalesce(F.max_by("level", F.struct("gain", -F.abs("level"))), F.lit(0.0)).alias("threshold")
    ).first()["threshold"]
    verdict = F.when(F.coalesce("score", F.lit(0.0)) < threshold, "block").otherwise("allow")
    return parts.join(scores.select("address", "score"), "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decided", verdict).alias("verdict"), "score"
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the addresses of all pages."""
    return judged_addresses(read_table(spark, folder, "pages"))
