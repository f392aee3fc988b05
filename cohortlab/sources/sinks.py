"""Committed table writes.

A table is a folder of immutable snapshot folders plus an append-only commit
log.  A job writes its whole result into a fresh snapshot folder first; only
after that write has succeeded does it append one commit record naming the
snapshot.  Readers take the snapshot of the newest commit record, so they see
the old table or the new one, never a half-written mix, and a job stopped
midway leaves the current table untouched.  Each append is its own Spark
write, made visible by the output committer only when it completes.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import checkpoint_dir

COMMITS = "_commits"


def current_snapshot(spark: SparkSession, table: str) -> str | None:
    """Folder of the current snapshot of ``table``, or None if nothing was committed."""
    try:
        log = spark.read.schema("seq long, snapshot string").json(os.path.join(table, COMMITS))
        latest = log.agg(F.max_by("snapshot", "seq").alias("s")).first()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    if latest is None or latest["s"] is None:
        return None
    return os.path.join(table, latest["s"])


def commit_table(df: DataFrame, table: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of ``table``, then record it as current."""
    spark = df.sparkSession
    seq = time.time_ns()
    name = f"snapshot-{seq}-{uuid.uuid4().hex[:12]}"
    target = os.path.join(table, name)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    record = spark.createDataFrame([(seq, name)], "seq long, snapshot string")
    record.coalesce(1).write.mode("append").json(os.path.join(table, COMMITS))
    return target


def read_committed(spark: SparkSession, table: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """The current snapshot of ``table``, or None when the table has no commit yet."""
    snap = current_snapshot(spark, table)
    if snap is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(snap)


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows appended to the Parquet folder ``path`` so far; none if nothing was."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's tables, in the shared checkpoint folder, for callers that name none."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header row."""
    df.write.mode("overwrite").option("header", True).csv(path)
