"""Readers for the stored tables.

``Tables(spark, base)`` reads ``{base}/{name}.parquet`` (a file or a folder
of files, partitioned or not) with the fixed schema of each table.  Reads
are lazy: a job pays only for the tables and columns it uses.
"""

from __future__ import annotations

import os
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.params import date_lit, ts_lit
from probelake.sources import schemas


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(os.path.join(base, f"{name}.parquet"))


def checked_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but an error when a stored column is missing or has another type."""
    stored = {f.name: f.dataType for f in spark.read.parquet(os.path.join(base, f"{name}.parquet")).schema}
    wrong = [f"{f.name}: {f.dataType.simpleString()} declared,"
             f" {stored[f.name].simpleString() if f.name in stored else 'nothing'} stored"
             for f in schemas.TABLES[name] if stored.get(f.name) != f.dataType]
    if wrong:
        raise TypeError(f"{name} does not have its declared columns: " + "; ".join(wrong))
    return read_table(spark, base, name)


def between(history: DataFrame, since: datetime, until: datetime) -> DataFrame:
    """Probe rows from ``since`` to ``until``; of a history stored by date, only those days are read."""
    rows = history.where(F.col("created_at").between(ts_lit(since), ts_lit(until)))
    return rows.where(F.col("date").between(date_lit(since), date_lit(until))) if "date" in history.columns else rows


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def dated_history(self) -> DataFrame:
        """Probe history, with its ``date`` column when it is stored by date."""
        return self.read("probe_history")

    @cached_property
    def probe_history(self) -> DataFrame:
        return self.dated_history.select(*schemas.PROBE_HISTORY.fieldNames())

    @cached_property
    def submissions(self) -> DataFrame:
        return self.read("submissions")

    @cached_property
    def monitors(self) -> DataFrame:
        return self.read("monitors")

    @cached_property
    def monitor_groups(self) -> DataFrame:
        return self.read("monitor_groups")

    @cached_property
    def checkers(self) -> DataFrame:
        return self.read("checkers")

    @cached_property
    def alert_targets(self) -> DataFrame:
        return self.read("alert_targets")

    @cached_property
    def alert_messages(self) -> DataFrame:
        return self.read("alert_messages")

    @cached_property
    def delivery_attempts(self) -> DataFrame:
        return self.read("delivery_attempts")
