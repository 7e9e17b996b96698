"""Parquet tables in a job folder: write, read back, upsert by partition.

Tables live under a folder on shared storage (see
:func:`probelake.session.workspace`).  Every write is a whole Spark job with
task retries, so a lost executor re-runs its tasks; reading a written table
back also cuts the lineage of the plan that produced it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from probelake.session import checkpoint_root, workspace


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, name)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def exists_any(spark: SparkSession, path: str) -> bool:
    """True when anything exists at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new job folder and read it back: compressed, unlike a checkpoint, and Spark knows its size."""
    path = table_path(workspace(df.sparkSession, job), "table")
    write(df, path)
    return read(df.sparkSession, path, df.schema)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read(spark, path, schema) if exists(spark, path) else spark.createDataFrame([], schema)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append_new(df: DataFrame, path: str, key: list[str], schema: T.StructType,
               partition_by: list[str] | None = None) -> DataFrame:
    """Append the rows of ``df`` whose key is not in the table yet; returns what was appended.

    Re-running with the same input appends nothing.
    """
    spark = df.sparkSession
    if exists(spark, path):
        current = read(spark, path, schema).select(*key)
        fresh = df.join(current, key, "left_anti")
    else:
        fresh = df
    checkpoint_root(spark)
    fresh = fresh.checkpoint(eager=True)
    write(fresh, path, partition_by, mode="append")
    return fresh
