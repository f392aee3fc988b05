"""Load a study kept as a folder of CSV and JSON files into the tables that every analysis reads."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.columns import ITEM, UNIT
from cohortlab.sources import files, sinks, tables
from cohortlab.sources import spec as specs

RESPONSES = "results/responses.csv"
PROFILES = "experiment_setting/profiles.csv"
SPEC = "experiment_setting/materials.json"
CALLS = "results/api_calls"


def import_study_folder(spark: SparkSession, folder: str, target: str | None = None, calls: str = CALLS) -> DataFrame:
    """Write the study in ``folder`` as tables below ``target``; return its answers with age, income and product name.

    ``target`` is then a data folder for every other job.  Lines that do not fit their columns' types go to
    ``<name>_set_aside`` beside the tables.  Per-pair call files below ``calls`` become the call log, where the folder has them.
    ``target`` must not hold these tables yet and defaults to a fresh folder in the shared checkpoint folder.
    """
    target = target or sinks.new_folder(spark, "study")
    for name, path in (("responses", RESPONSES), ("participants", PROFILES)):
        fitting, others = files.read_typed_csv(spark, os.path.join(folder, path), tables.SCHEMAS[name])
        fitting.write.parquet(tables.table_path(target, name))
        others.write.parquet(tables.table_path(target, f"{name}_set_aside"))
    files.read_json_document(spark, os.path.join(folder, SPEC), tables.STUDY_SPEC_SCHEMA).write.parquet(
        tables.table_path(target, "study_specs")
    )
    try:
        found = files.read_call_files(spark, os.path.join(folder, calls))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        files.call_log(found, F.col("written_at")).write.parquet(tables.table_path(target, "call_archive"))
    people = tables.participants(spark, target).select(UNIT, "age", "income")
    names = specs.products(tables.study_specs(spark, target)).select(ITEM, "product_name")
    answers = tables.responses(spark, target).join(people, UNIT, "left").join(F.broadcast(names), ITEM, "left")
    return answers.select(*tables.RESPONSES_SCHEMA.names, "age", "income", "product_name")
