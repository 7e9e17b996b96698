"""Continuous verdicts: probe rows stream in (in probe-time order), buckets close, changes become alerts.

State kept under ``folder`` as small versioned tables, one version per
micro-batch (``batch_id=N``); a batch reads the newest version below its
own id, so a replayed batch recomputes from the same state and overwrites
its own outputs:

- ``open_buckets``  per (monitor, bucket, region) counts of buckets that may
                    still receive rows (the bucket of the newest probe time)
- ``cursor``        per monitor: last closed bucket, its degraded flag, the
                    start of its degraded run, its effective verdict and the
                    start of the latest incident
- ``state``         the incident-state table (last change per monitor)
- ``alerts``, ``events``  outputs of each batch
- ``late_buckets``  counts that came after a later bucket of their monitor had
                    closed; they change no verdict and raise no alert

A bucket is closed once a probe time at or after its end, plus the allowed
lateness, has been seen.  More lateness takes in more late rows and delays alerts.
The windows over the new closed buckets are seeded with the cursor row, so
streaks and changes continue across batches exactly as in the batch replay.
``flush`` closes the remaining buckets at the end of the input.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from probelake.operators import incidents as inc
from probelake.operators import verdicts as vd
from probelake.operators.continued_timeline import CURSOR, changes_in, continued, last_buckets
from probelake.operators.results import with_monitor_rule
from probelake.params import DEFAULT_THRESHOLDS, Thresholds
from probelake.plans import storage
from probelake.session import checkpoint_root
from probelake.sources.schemas import PROBE_HISTORY
from probelake.streaming import versions

OPEN = T.StructType([
    T.StructField("monitor_id", T.StringType()), T.StructField("bucket_start", T.TimestampType()),
    T.StructField("region", T.StringType()), T.StructField("total", T.LongType()),
    T.StructField("failures", T.LongType()),
])
STATE = T.StructType([
    T.StructField("monitor_id", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("scope", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("affected_regions", T.ArrayType(T.StringType())),
    T.StructField("last_transition_at", T.TimestampType()),
])
MARK = T.StructType([T.StructField("high_water", T.TimestampType())])


def process(spark: SparkSession, rows: DataFrame, batch_id: int, folder: str, monitors: DataFrame,
            th: Thresholds = DEFAULT_THRESHOLDS, close_all: bool = False, late_minutes: int = 0) -> None:
    """Fold one batch of probe rows into the state and emit the changes of the buckets it closes."""
    checkpoint_root(spark)
    judged = with_monitor_rule(rows.select("monitor_id", "region", "created_at", "status_code", "success"), monitors)
    partial = (judged.groupBy("monitor_id", vd.bucket_start(F.col("created_at"), th).alias("bucket_start"), "region")
               .agg(F.count("*").alias("total"), F.count_if(~F.col("ok")).alias("failures")))
    merged = (versions.read_before(spark, folder, "open_buckets", OPEN, batch_id).unionByName(partial)
              .groupBy("monitor_id", "bucket_start", "region")
              .agg(F.sum("total").alias("total"), F.sum("failures").alias("failures"))).checkpoint(eager=True)

    mark = versions.read_before(spark, folder, "high_water", MARK, batch_id)
    seen = rows.agg(F.max("created_at").alias("high_water")).unionByName(mark).agg(F.max("high_water").alias("high_water"))
    high_water: datetime | None = seen.first()["high_water"]
    if close_all or high_water is None:
        closed, still_open = merged, merged.limit(0)
    else:
        edge = F.lit(high_water - timedelta(minutes=late_minutes))
        open_from = vd.bucket_start(edge, th)
        closed = merged.where(F.col("bucket_start") < open_from)
        still_open = merged.where(F.col("bucket_start") >= open_from)

    cursor = versions.read_before(spark, folder, "cursor", CURSOR, batch_id)
    closed = closed.join(cursor.select("monitor_id", F.col("bucket_start").alias("done")), "monitor_id", "left")
    is_late = F.coalesce(F.col("bucket_start") <= F.col("done"), F.lit(False))
    late, closed = closed.where(is_late).drop("done"), closed.where(~is_late).drop("done")
    regions = closed.withColumn("region_ok", F.col("failures") / F.col("total") < F.lit(th.per_region / 100.0))
    verdicts = vd.bucket_verdict(vd.bucket_rollup(regions), th)
    timeline = continued(verdicts, cursor, th)
    changes, new_cursor = changes_in(timeline).checkpoint(eager=True), last_buckets(timeline)

    kept_cursor = cursor.join(new_cursor.select("monitor_id"), "monitor_id", "left_anti")
    versions.write(kept_cursor.unionByName(new_cursor), folder, "cursor", batch_id)
    versions.write(still_open, folder, "open_buckets", batch_id)
    versions.write(late, folder, "late_buckets", batch_id)
    versions.write(spark.createDataFrame([(high_water,)], MARK), folder, "high_water", batch_id)
    plain = changes.drop("incident_started_at")
    state = inc.upsert_state(versions.read_before(spark, folder, "state", STATE, batch_id), plain)
    versions.write(state.select(*STATE.fieldNames()), folder, "state", batch_id)
    versions.write(inc.alert_outbox(plain, monitors, annotated=changes), folder, "alerts", batch_id)
    versions.write(inc.incident_events(plain, monitors, annotated=changes), folder, "events", batch_id)


def start(spark: SparkSession, source: str, monitors: DataFrame, folder: str, checkpoint: str,
          th: Thresholds = DEFAULT_THRESHOLDS, files_per_batch: int | None = None,
          available_now: bool = True, late_minutes: int = 0) -> StreamingQuery:
    """Stream probe rows from parquet files in ``source`` (probe-time order) through the verdict state."""
    r = spark.readStream.schema(PROBE_HISTORY)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process(spark, batch, batch_id, folder, monitors, th, late_minutes=late_minutes)

    w = r.parquet(source).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def flush(spark: SparkSession, folder: str, monitors: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> None:
    """Close every open bucket (end of input) as one more batch."""
    stored = versions.numbers(spark, storage.table_path(folder, "cursor"))
    batch_id = (stored[-1] + 1) if stored else 0
    process(spark, spark.createDataFrame([], PROBE_HISTORY), batch_id, folder, monitors, th, close_all=True)


def final_state(spark: SparkSession, folder: str, monitors: DataFrame) -> DataFrame:
    """Incident state of every configured monitor after the last batch (healthy when never changed)."""
    latest = versions.read_before(spark, folder, "state", STATE, 1 << 62)
    return inc.default_state(monitors.select("monitor_id").distinct().join(latest, "monitor_id", "left"))


def emitted(spark: SparkSession, folder: str, table: str = "alerts") -> DataFrame:
    path = storage.table_path(folder, table)
    return spark.read.option("basePath", path).parquet(path).drop("batch_id")
