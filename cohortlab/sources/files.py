"""Readers for the file layouts a study folder may hold besides Parquet.

* profile and answer tables as CSV with a header row (empty field = missing),
* the spec or a results document as one multi-line JSON document,
* a folder of per-call JSON files named ``p{unit}_prod{item}.json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.columns import MEASURES
from cohortlab.functions.scores import null_if_nan
from cohortlab.sources.tables import CALL_ARCHIVE_SCHEMA

CALL_FILE_GLOB = "p*_prod*.json"

CALL_FILE_SCHEMA = T.StructType([
    T.StructField("participant_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("condition", T.StringType()),
    T.StructField("system_prompt", T.StringType()),
    T.StructField("task_prompt", T.StringType()),
    T.StructField("raw_response", T.StringType()),
    T.StructField("parsed_response", T.StructType([T.StructField(m, T.DoubleType()) for m in MEASURES])),
])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV table with a header row, read with an explicit schema; empty fields and NaN are null.

    NaN becomes null because Spark's averages propagate NaN, whereas a missing
    answer must be skipped.
    """
    df = spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: null_if_nan(c) for c in doubles}) if doubles else df


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The lines of a CSV table that fit ``schema``, and the lines set aside because they do not, as text.

    Columns are found by their names in the header.  Whole numbers may end in ``.0``, as tools write them
    that keep columns with missing values as decimals.  Quotes inside a text are doubled, and a text may hold line breaks.
    An empty field is null.
    """
    lines = spark.read.csv(path, header=True, multiLine=True, escape='"', quote='"', inferSchema=False)
    text = {f.name: F.nullif(F.col(f"`{f.name}`"), F.lit("")) for f in schema}
    whole = (T.LongType, T.IntegerType)
    typed = {
        f.name: F.regexp_replace(text[f.name], r"\.0+$", "").try_cast(f.dataType) if isinstance(f.dataType, whole)
        else text[f.name].try_cast(f.dataType) for f in schema
    }
    fits = F.forall(F.array(*(text[c].isNull() | typed[c].isNotNull() for c in typed)), lambda ok: ok)
    return lines.where(fits).select(*(c.alias(n) for n, c in typed.items())), lines.where(~fits)


def call_log(files: DataFrame, archived_at: Column) -> DataFrame:
    """Per-call files as records of the call log: one successful attempt each, numbered by a hash of the file name."""
    reply = F.col("raw_response")
    record = {
        "call_id": F.xxhash64("file_name").bitwiseAND(F.lit(2 ** 63 - 1)), "attempt": F.lit(1),
        "status": F.when(reply.isNull(), "server_error").otherwise("ok"), "called_at": archived_at, "logged_at": archived_at,
        "error": F.when(reply.isNull(), "no reply in the file"),
    }
    return files.withColumns(record).select(*(F.col(f.name).cast(f.dataType) for f in CALL_ARCHIVE_SCHEMA))


def read_json_document(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One multi-line JSON document (spec or results) as a one-row DataFrame."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_call_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per-call JSON files of a folder, with the file name; other JSON files in the folder are skipped."""
    return (
        spark.read.schema(CALL_FILE_SCHEMA)
        .option("multiLine", True)
        .option("pathGlobFilter", CALL_FILE_GLOB)
        .json(folder)
        .withColumns({"file_name": F.col("_metadata.file_name"), "written_at": F.col("_metadata.file_modification_time")})
    )
