"""Readers and writers round-trip nulls and non-ASCII text."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from cohortlab.plans.report import write_results_document
from cohortlab.sources import files, sinks, tables


def test_csv_round_trip(spark, sf0001, scratch):
    people = tables.participants(spark, sf0001)
    path = os.path.join(scratch, "profiles.csv")
    sinks.write_csv(people, path)
    back = files.read_csv(spark, path, tables.PARTICIPANTS_SCHEMA)
    assert back.count() == people.count()
    assert back.exceptAll(people).count() == 0


def test_spec_document_round_trip(spark, sf0001, scratch):
    spec = tables.study_specs(spark, sf0001)
    path = os.path.join(scratch, "spec")
    spec.coalesce(1).write.json(path)
    back = files.read_json_document(spark, path, tables.STUDY_SPEC_SCHEMA)
    assert back.select(F.size("products")).first()[0] == spec.select(F.size("products")).first()[0]
    assert back.select("manipulation").first()[0] == spec.select("manipulation").first()[0]


def test_call_files_skip_other_json(spark, scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    # Call files made up for the test; the folder also holds one unrelated JSON file.
    for unit, item in ((1, 1), (2, 1), (10, 1)):
        record = {"participant_id": unit, "product_id": item, "condition": "control", "system_prompt": "s",
                  "task_prompt": "tâche ✓", "raw_response": "{}", "parsed_response": {"wtp": 1.5}}
        with open(os.path.join(folder, f"p{unit}_prod{item}.json"), "w", encoding="utf-8") as fh:
            json.dump(record, fh, indent=2, ensure_ascii=False)
    with open(os.path.join(folder, "materials_raw.json"), "w", encoding="utf-8") as fh:
        json.dump({"prompt": "x", "raw_response": "y"}, fh)
    calls = files.read_call_files(spark, folder)
    names = [r.file_name for r in calls.orderBy("file_name").collect()]
    assert names == ["p10_prod1.json", "p1_prod1.json", "p2_prod1.json"]
    assert calls.where("task_prompt = 'tâche ✓'").count() == 3
    assert calls.select("parsed_response.wtp").first()[0] == 1.5


def test_results_document_written_as_json(spark, scratch):
    doc = spark.createDataFrame([(1, None, "é")], "a int, b double, c string")
    path = os.path.join(scratch, "doc")
    write_results_document(doc, path)
    back = spark.read.json(path).first()
    assert back.a == 1 and back.c == "é"


def test_csv_nan_reads_as_null(spark, scratch):
    path = os.path.join(scratch, "answers.csv")
    with open(path, "w") as fh:
        fh.write("participant_id,wtp\n1,NaN\n2,\n3,4.5\n")
    schema = tables.T.StructType([tables.T.StructField("participant_id", tables.T.LongType()),
                                  tables.T.StructField("wtp", tables.T.DoubleType())])
    rows = files.read_csv(spark, path, schema).orderBy("participant_id").collect()
    assert [r.wtp for r in rows] == [None, None, 4.5]
