"""Explicit schemas and readers for the four study tables.

Every read names its schema, so a drifted file fails loudly instead of being
re-inferred, and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlab.columns import MEASURES, SCALE_MEASURES
from cohortlab.sources.sinks import read_committed

STUDY_SPEC_SCHEMA = T.StructType([
    T.StructField("study_id", T.LongType()),
    T.StructField("study_name", T.StringType()),
    T.StructField("hypothesis", T.StringType()),
    T.StructField("design", T.StringType()),
    T.StructField("manipulation", T.MapType(T.StringType(), T.StructType([
        T.StructField("label", T.StringType()),
        T.StructField("prompt_text", T.StringType()),
    ]))),
    T.StructField("products", T.ArrayType(T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("description", T.StringType()),
    ]))),
    T.StructField("manipulation_checks", T.ArrayType(T.StructType([
        T.StructField("item_id", T.IntegerType()),
        T.StructField("item_text", T.StringType()),
        T.StructField("scale", T.StringType()),
        T.StructField("construct", T.StringType()),
    ]))),
    T.StructField("dv_measures", T.StructType([
        T.StructField("wtp", T.StructType([T.StructField("description", T.StringType())])),
        T.StructField("purchase_intention", T.StructType([
            T.StructField("item_text", T.StringType()),
            T.StructField("scale", T.StringType()),
        ])),
        T.StructField("appeal", T.ArrayType(T.StructType([
            T.StructField("item_id", T.IntegerType()),
            T.StructField("item_text", T.StringType()),
            T.StructField("scale", T.StringType()),
        ]))),
    ])),
    T.StructField("mediators", T.MapType(T.StringType(), T.StructType([
        T.StructField("item_text", T.StringType()),
        T.StructField("scale", T.StringType()),
    ]))),
    T.StructField("attention_check", T.StructType([
        T.StructField("item_text", T.StringType()),
        T.StructField("correct_answer", T.IntegerType()),
        T.StructField("scale", T.StringType()),
    ])),
    T.StructField("control_variables", T.ArrayType(T.StringType())),
])

PARTICIPANTS_SCHEMA = T.StructType([
    T.StructField("participant_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("income", T.LongType()),
    T.StructField("education", T.StringType()),
    T.StructField("employment", T.StringType()),
    T.StructField("relationship_status", T.StringType()),
    T.StructField("condition", T.StringType()),
])

RESPONSES_SCHEMA = T.StructType(
    [T.StructField(m, T.IntegerType() if m in SCALE_MEASURES else T.DoubleType()) for m in MEASURES]
    + [
        T.StructField("participant_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("condition", T.StringType()),
    ]
)

CALL_ARCHIVE_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("participant_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("condition", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("called_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("system_prompt", T.StringType()),
    T.StructField("task_prompt", T.StringType()),
    T.StructField("raw_response", T.StringType()),
    T.StructField("error", T.StringType()),
])

SCHEMAS = {
    "study_specs": STUDY_SPEC_SCHEMA,
    "participants": PARTICIPANTS_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "call_archive": CALL_ARCHIVE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of a study table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one study table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def current_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table that jobs have committed to ``<data_dir>/<name>``, or the stored file where there is none."""
    committed = read_committed(spark, os.path.join(data_dir, name), SCHEMAS[name])
    return read_table(spark, data_dir, name) if committed is None else committed


def study_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "study_specs")


def participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_table(spark, data_dir, "participants")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_table(spark, data_dir, "responses")


def call_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_archive")
