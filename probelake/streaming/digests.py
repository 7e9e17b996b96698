"""Collect degraded alerts per push target and monitor, and send each digest when it is due.

Alerts are stored as they come.  A micro-batch works out the digests of the
recent ones and sends those that fell due since the last batch; the
spans of successive batches adjoin, so each digest goes out once.

Time passes with the alerts and, in a running service, with a clock stream
beside them, so a digest is sent even if no further alert arrives.

Tables under ``folder``: ``messages`` (alerts by UTC day), ``clock`` (time up to
which digests have been sent) and ``digests``; each with one part for each micro-batch.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from probelake.operators.alerts import DEFAULT_SUPPRESS_MINUTES
from probelake.operators.digests import DEFAULT_DIGEST_MINUTES, degraded_digests
from probelake.params import date_lit, ts_lit
from probelake.plans import storage
from probelake.session import checkpoint_root
from probelake.sources.schemas import ALERT_MESSAGES
from probelake.streaming import versions

DIGEST = T.StructType([
    T.StructField("target_name", T.StringType()), T.StructField("monitor_id", T.StringType()),
    T.StructField("message_id", T.LongType()), T.StructField("sent_at", T.TimestampType()),
    T.StructField("alerts", T.LongType()), T.StructField("reason", T.StringType()),
])
CLOCK = T.StructType([T.StructField("sent_to", T.LongType())])
STORED = T.StructType([*ALERT_MESSAGES.fields, T.StructField("date", T.DateType())])
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _reach(targets: DataFrame) -> int:
    """Minutes before a digest that can matter to it: the longest interval and the longest suppression."""
    longest = targets.agg(F.max(F.coalesce("digest_interval_minutes", F.lit(DEFAULT_DIGEST_MINUTES))),
                          F.max(F.coalesce("suppress_window_minutes", F.lit(DEFAULT_SUPPRESS_MINUTES)))).first()
    return sum(minutes or 0 for minutes in longest)


def process(spark: SparkSession, batch: DataFrame, batch_id: int, targets: DataFrame, folder: str, patience: int = 60,
            end: bool = False) -> None:
    """Store the alerts of one batch and send the digests that have fallen due.

    Rows without a ``message_id`` are ticks of a clock; alerts may arrive ``patience``
    seconds after their time.  At the ``end`` of the input everything is sent.
    """
    checkpoint_root(spark)
    batch = batch.select(*ALERT_MESSAGES.fieldNames()).withColumn("date", F.to_date("occurred_at")).checkpoint()
    storage.write(batch.where("message_id IS NOT NULL"), storage.table_path(folder, f"messages/batch_id={batch_id}"), ["date"])
    clock = versions.read_before(spark, folder, "clock", CLOCK, batch_id).first()
    since = clock.sent_to if clock else None
    at = F.unix_micros("occurred_at")
    alert, tick = batch.agg(F.max(F.when(F.col("message_id").isNotNull(), at)), F.max(F.when(F.col("message_id").isNull(), at))).first()
    until = max((t for t in (since, alert, tick and tick - patience * 1_000_000) if t is not None), default=None)
    if until is None:
        return
    path = storage.table_path(folder, "messages")
    recent = spark.read.schema(STORED).option("basePath", path).parquet(path)
    if since is not None:
        oldest = EPOCH + timedelta(microseconds=since, minutes=-_reach(targets))
        recent = recent.where((F.col("occurred_at") >= ts_lit(oldest)) & (F.col("date") >= date_lit(oldest)))
    sent_at = F.unix_micros("sent_at")
    due = (F.lit(True) if since is None else sent_at >= since) & (F.lit(True) if end else sent_at < until)
    versions.write(degraded_digests(recent, targets).where(due), folder, "digests", batch_id)
    versions.write(spark.createDataFrame([(until,)], CLOCK), folder, "clock", batch_id)


def start(spark: SparkSession, source: str, targets: DataFrame, folder: str, checkpoint: str, patience: int = 60,
          available_now: bool = True, every: str = "10 seconds") -> StreamingQuery:
    """Follow the alerts in ``source``: up to its end when ``available_now``, else for good and with a clock beside them."""
    alerts = spark.readStream.schema(ALERT_MESSAGES).parquet(source)
    if not available_now:
        ticks = spark.readStream.format("rate").load().select(
            *[F.col("timestamp").alias(f.name) if f.name == "occurred_at" else F.lit(None).cast(f.dataType).alias(f.name)
              for f in ALERT_MESSAGES.fields])
        alerts = alerts.unionByName(ticks)
    w = alerts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: process(spark, batch, batch_id, targets, folder, patience))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
    return w.start()


def flush(spark: SparkSession, targets: DataFrame, folder: str) -> None:
    """Send all digests that are still waiting, at the end of the input."""
    stored = versions.numbers(spark, storage.table_path(folder, "clock"))
    if stored:
        process(spark, spark.createDataFrame([], ALERT_MESSAGES), stored[-1] + 1, targets, folder, end=True)


def sent(spark: SparkSession, folder: str) -> DataFrame:
    """All digests sent so far."""
    path = storage.table_path(folder, "digests")
    if not storage.exists_any(spark, path):
        return spark.createDataFrame([], DIGEST)
    return spark.read.schema(DIGEST).option("basePath", path).parquet(path).select(*DIGEST.fieldNames())
