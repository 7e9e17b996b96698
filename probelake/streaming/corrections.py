"""Publish every minute's verdict live, and again when late results correct it.

All versions of a bucket follow from its rows and the times they came in, so a
micro-batch keeps no state of its own: it computes the versions of the buckets that
are still open to correction and publishes those of its span of time.
Spans of successive batches adjoin, so each version goes out once.

Tables under ``folder``, besides those that :mod:`probelake.streaming.ingest`
writes: ``held`` (submissions of the newest moment) and ``verdicts``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from probelake.operators.verdict_versions import promoting_run, verdict_versions
from probelake.params import DEFAULT_THRESHOLDS, Thresholds, date_lit, ts_lit
from probelake.plans import storage
from probelake.session import checkpoint_root
from probelake.sources.schemas import PROBE_HISTORY, SUBMISSIONS
from probelake.streaming import ingest, versions
from probelake.streaming.live import EPOCH, STORED, whole_moments

VERSION = T.StructType([
    T.StructField("monitor_id", T.StringType()), T.StructField("bucket_start", T.TimestampType()),
    T.StructField("version", T.IntegerType()), T.StructField("published_at", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("scope", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("affected_regions", T.ArrayType(T.StringType())),
])


def process(spark: SparkSession, batch: DataFrame, batch_id: int, checkers: DataFrame, monitors: DataFrame, folder: str,
            th: Thresholds = DEFAULT_THRESHOLDS, end: bool = False) -> None:
    """Store one batch of submissions and publish the verdicts from the last batch's newest moment up to its own."""
    checkpoint_root(spark)
    ready, since, until = whole_moments(spark, batch, batch_id, folder, end)
    ingest.ingest_batch(ready, batch_id, spark.createDataFrame([], PROBE_HISTORY), checkers, monitors, folder)
    # The oldest bucket open to correction, and those before it that may promote it.
    oldest = EPOCH + timedelta(microseconds=since, minutes=-th.lookback_minutes - promoting_run(th) * th.width_minutes)
    path = storage.table_path(folder, "history_new")
    rows = spark.read.schema(STORED).option("basePath", path).parquet(path)
    if since:
        rows = rows.where((F.col("created_at") >= ts_lit(oldest)) & (F.col("date") >= date_lit(oldest)))
    at = F.unix_micros("published_at")
    due = (at >= since) & (F.lit(True) if until is None else at < until)
    versions.write(verdict_versions(rows, monitors, th).where(due), folder, "verdicts", batch_id)


def start(spark: SparkSession, source: str, checkers: DataFrame, monitors: DataFrame, folder: str, checkpoint: str,
          th: Thresholds = DEFAULT_THRESHOLDS, files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Follow the submission queue in ``source``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        process(spark, batch, batch_id, checkers, monitors, folder, th)

    w = ingest.read_queue(spark, source, files_per_batch).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def flush(spark: SparkSession, checkers: DataFrame, monitors: DataFrame, folder: str, th: Thresholds = DEFAULT_THRESHOLDS) -> None:
    """Publish what is left at the end of the input."""
    stored = versions.numbers(spark, storage.table_path(folder, "held"))
    if stored:
        process(spark, spark.createDataFrame([], SUBMISSIONS), stored[-1] + 1, checkers, monitors, folder, th, end=True)


def published(spark: SparkSession, folder: str) -> DataFrame:
    """All versions published so far."""
    path = storage.table_path(folder, "verdicts")
    return spark.read.schema(VERSION).option("basePath", path).parquet(path).select(*VERSION.fieldNames())
