"""Flatten the nested study spec into small dimension tables.

The spec is one row per study; its products, arms and questions become
dimensions with one row per entry.  They are bounded by the size of the spec
document, not by the number of participants or answers, which is why joins
against them may broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def products(spec: DataFrame) -> DataFrame:
    """One row per distinct product id; the last listed entry of an id supplies its fields."""
    entries = spec.select("study_id", F.posexplode("products").alias("pos", "p")).select(
        "study_id",
        F.col("p.product_id").alias("product_id"),
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("p.product_name").alias("product_name"),
        F.col("p.product_category").alias("product_category"),
        F.col("p.list_price").alias("list_price"),
        F.col("p.description").alias("description"),
    )
    last = F.max_by(
        F.struct("position", "product_name", "product_category", "list_price", "description"), F.col("position")
    )
    return (
        entries.where(F.col("product_id").isNotNull())
        .groupBy("study_id", "product_id")
        .agg(last.alias("e"))
        .select("study_id", "product_id", "e.*")
    )


def product_ids(spec: DataFrame) -> DataFrame:
    """Distinct product ids of the spec."""
    return (
        spec.select(F.explode("products").alias("p"))
        .select(F.col("p.product_id").alias("product_id"))
        .where(F.col("product_id").isNotNull())
        .distinct()
    )


def arms(spec: DataFrame) -> DataFrame:
    """One row per arm of the manipulation map, with its label and stimulus text."""
    return spec.select("study_id", F.explode("manipulation").alias("arm", "m")).select(
        "study_id", "arm", F.col("m.label").alias("label"), F.col("m.prompt_text").alias("prompt_text")
    )


def questions(spec: DataFrame) -> DataFrame:
    """Every question of the spec: manipulation checks, outcome items, mediators and the attention check."""
    s = F.lit(None).cast("string")
    n = F.lit(None).cast("int")
    mc = spec.select("study_id", F.explode("manipulation_checks").alias("q")).select(
        "study_id", F.lit("manipulation_check").alias("section"), F.col("q.item_id").cast("string").alias("item"),
        F.col("q.item_text").alias("item_text"), F.col("q.scale").alias("scale"), n.alias("correct_answer"),
    )
    appeal = spec.select("study_id", F.explode("dv_measures.appeal").alias("q")).select(
        "study_id", F.lit("appeal").alias("section"), F.col("q.item_id").cast("string").alias("item"),
        F.col("q.item_text").alias("item_text"), F.col("q.scale").alias("scale"), n.alias("correct_answer"),
    )
    mediators = spec.select("study_id", F.explode("mediators").alias("k", "q")).select(
        "study_id", F.lit("mediator").alias("section"), F.col("k").alias("item"),
        F.col("q.item_text").alias("item_text"), F.col("q.scale").alias("scale"), n.alias("correct_answer"),
    )
    intention = spec.where(F.col("dv_measures.purchase_intention").isNotNull()).select(
        "study_id", F.lit("purchase_intention").alias("section"), F.lit("purchase_intention").alias("item"),
        F.col("dv_measures.purchase_intention.item_text").alias("item_text"),
        F.col("dv_measures.purchase_intention.scale").alias("scale"), n.alias("correct_answer"),
    )
    wtp = spec.where(F.col("dv_measures.wtp").isNotNull()).select(
        "study_id", F.lit("wtp").alias("section"), F.lit("wtp").alias("item"),
        F.col("dv_measures.wtp.description").alias("item_text"), s.alias("scale"), n.alias("correct_answer"),
    )
    attention = spec.where(F.col("attention_check").isNotNull()).select(
        "study_id", F.lit("attention_check").alias("section"), F.lit("attention_check").alias("item"),
        F.col("attention_check.item_text").alias("item_text"), F.col("attention_check.scale").alias("scale"),
        F.col("attention_check.correct_answer").alias("correct_answer"),
    )
    return mc.unionByName(appeal).unionByName(mediators).unionByName(intention).unionByName(wtp).unionByName(attention)


def product_list_text(spec: DataFrame) -> DataFrame:
    """The product list as one line: ``name (category)`` per entry, in list order, joined by ``, ``."""
    def entry(p):
        return F.concat(p["product_name"], F.lit(" ("), p["product_category"], F.lit(")"))

    return spec.select("study_id", F.array_join(F.transform("products", entry), ", ").alias("text"))

