"""Continuous repeat-down suppression of the alert stream.

Decisions are stored by UTC day.  A micro-batch reads back only the days its
alerts and their suppression windows touch, which gives it both the downs that
came before and the messages already decided.  A redelivered message, a batch
run again after a failure, and an alert that arrives any time late therefore
need no watermark and no state that grows.  A late alert is judged against the
downs before it; decisions already taken stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from probelake.operators.alerts import push_downs
from probelake.plans import storage
from probelake.session import checkpoint_root
from probelake.sources.schemas import ALERT_MESSAGES

DECISION = T.StructType([
    T.StructField("target_name", T.StringType()), T.StructField("message_id", T.LongType()),
    T.StructField("monitor_id", T.StringType()), T.StructField("occurred_at", T.TimestampType()),
    T.StructField("suppressed", T.BooleanType()),
])
STORED = T.StructType([*DECISION.fields, T.StructField("date", T.DateType())])


def decide(messages: DataFrame, targets: DataFrame, path: str) -> None:
    """Append the decision of every down alert of ``messages`` that has none at ``path`` yet."""
    spark = messages.sparkSession
    checkpoint_root(spark)
    downs = push_downs(messages, targets).withColumn("date", F.to_date("occurred_at")).checkpoint()
    touched = downs.select(F.explode(F.sequence(F.to_date("window_start"), F.col("date"))).alias("date")).distinct()
    days = [r.date for r in touched.collect()]  # calendar days, so partitions are pruned when planning
    stored = storage.read_or_empty(spark, path, STORED).where(
        F.col("date").isin(days) | F.col("date").isNull())
    fresh = downs.join(stored, ["target_name", "message_id"], "left_anti").withColumn("fresh", F.lit(True))
    before = Window.partitionBy("target_name", "monitor_id").orderBy("occurred_at", "message_id")
    judged = (fresh.unionByName(stored.drop("suppressed"), allowMissingColumns=True)
              .withColumn("previous", F.lag("occurred_at").over(before))
              .where("fresh")
              .withColumn("suppressed", F.coalesce(F.col("previous") > F.col("window_start"), F.lit(False))))
    storage.write(judged.select(*STORED.fieldNames()).checkpoint(), path, ["date"], mode="append")


def decisions(spark: SparkSession, path: str) -> DataFrame:
    """All decisions taken so far."""
    return storage.read_or_empty(spark, path, STORED).select(*DECISION.fieldNames())


def start(spark: SparkSession, source: str, targets: DataFrame, sink: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Stream alert messages from parquet files in ``source`` and store decisions at ``sink``."""
    w = (spark.readStream.schema(ALERT_MESSAGES).parquet(source).writeStream
         .option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, _: decide(batch, targets, sink)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
