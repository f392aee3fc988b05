"""Intermediate tables in the shared checkpoint folder, and plain table reads.

A long job writes its intermediate results as Parquet below the folder that
``spark.checkpoint.dir`` names.  Every executor reaches it, so a lost executor
costs the tasks it was running and nothing that was finished before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlab.session import checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unused_name(name: str, columns: list[str]) -> str:
    """``name``, lengthened until no column has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read from there.

    The written files go when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)
