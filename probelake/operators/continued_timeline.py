"""Continue a verdict timeline from where it stopped, instead of replaying all history.

One row per monitor is enough: its last bucket with the effective verdict, the
run of degraded buckets that it may belong to, and the start of its incident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.operators import incidents as inc
from probelake.operators import verdicts as vd
from probelake.params import DEFAULT_THRESHOLDS, Thresholds

CURSOR = T.StructType([
    T.StructField("monitor_id", T.StringType()), T.StructField("bucket_start", T.TimestampType()),
    T.StructField("dl", T.BooleanType()), T.StructField("run_start_no", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("scope", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("affected_regions", T.ArrayType(T.StringType())),
    T.StructField("incident_started_at", T.TimestampType()),
])


def continued(verdicts: DataFrame, cursor: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Effective verdicts of new buckets, with changes and incident starts, after the last bucket known of each monitor."""
    no = vd.bucket_no(F.col("bucket_start"), th)
    fresh = verdicts.select("monitor_id", "bucket_start", "status", "scope", "reason", "affected_regions",
                            F.lit(False).alias("_seed"), no.alias("_no"),
                            ((F.col("status") == "degraded") & (F.col("scope") == "local")).alias("_dl"),
                            F.lit(None).cast("long").alias("_run_start"),
                            F.lit(None).cast("timestamp").alias("_seed_incident"))
    seed = cursor.select("monitor_id", "bucket_start", "status", "scope", "reason", "affected_regions",
                         F.lit(True).alias("_seed"), no.alias("_no"), F.col("dl").alias("_dl"),
                         F.col("run_start_no").alias("_run_start"), F.col("incident_started_at").alias("_seed_incident"))
    both = seed.join(fresh.select("monitor_id").distinct(), "monitor_id", "left_semi").unionByName(fresh)
    w = Window.partitionBy("monitor_id").orderBy("bucket_start")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = F.when(F.col("_seed"), F.col("_run_start")).when(
        F.col("_dl") & ~(F.coalesce(F.lag("_dl").over(w), F.lit(False)) & (F.lag("_no").over(w) == F.col("_no") - 1)),
        F.col("_no"))
    s = both.withColumn("_marker", starts)
    s = s.withColumn("_run", F.when(F.col("_dl"), F.max("_marker").over(running)))
    streak = F.col("_no") - F.col("_run") + 1
    promoted = (streak >= th.degraded_count) | (streak * th.width_minutes >= th.degraded_minutes)
    demote = ~F.col("_seed") & F.col("_dl") & ~promoted
    t = s.select(
        "monitor_id", "bucket_start", "_seed", "_no", "_dl", "_run", "_seed_incident",
        F.when(demote, "healthy").otherwise(F.col("status")).alias("status"),
        F.when(demote, "healthy").otherwise(F.col("scope")).alias("scope"),
        F.when(demote, "").otherwise(F.col("reason")).alias("reason"),
        F.when(demote, vd.empty_regions()).otherwise(F.col("affected_regions")).alias("affected_regions"))
    prev = {c: F.lag(c).over(w) for c in inc.VERDICT_COLUMNS}
    t = t.select("*",
                 F.coalesce(prev["status"], F.lit("healthy")).alias("prev_status"),
                 F.coalesce(prev["scope"], F.lit("healthy")).alias("prev_scope"),
                 F.coalesce(prev["reason"], F.lit("")).alias("prev_reason"),
                 F.coalesce(prev["affected_regions"], vd.empty_regions()).alias("prev_regions"))
    changed = ~F.col("_seed") & ((F.col("status") != F.col("prev_status")) | (F.col("scope") != F.col("prev_scope"))
                                 | (F.col("reason") != F.col("prev_reason"))
                                 | (F.array_sort("affected_regions") != F.array_sort("prev_regions")))
    opening = changed & (F.col("status") != "healthy") & (F.col("prev_status") == "healthy")
    t = t.withColumn("_changed", changed).withColumn(
        "incident_started_at",
        F.max(F.when(F.col("_seed"), F.col("_seed_incident")).when(opening, F.col("bucket_start"))).over(running))
    return t


def changes_in(timeline: DataFrame) -> DataFrame:
    """Verdict changes of a continued timeline, each with the start of its incident."""
    return timeline.where("_changed").select(
        "monitor_id", F.col("bucket_start").alias("changed_at"), *inc.VERDICT_COLUMNS,
        "prev_status", "prev_scope", "prev_reason", "incident_started_at")


def last_buckets(timeline: DataFrame, by: tuple[str, ...] = ("monitor_id",)) -> DataFrame:
    """The last bucket of each monitor, from which the timeline can be continued."""
    return (timeline.groupBy(*by)
            .agg(F.max_by(F.struct("bucket_start", F.col("_dl").alias("dl"), F.col("_run").alias("run_start_no"),
                                   *inc.VERDICT_COLUMNS, "incident_started_at"), F.col("bucket_start")).alias("c"))
            .select(*by, "c.*"))
