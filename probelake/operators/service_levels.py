"""Reports for tuning and service levels: incident time, flapping, slow regions, faulty regions, delivery time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.operators.alerts import routed_pairs
from probelake.operators.results import with_monitor_rule


def incident_durations(records: DataFrame) -> DataFrame:
    """Per monitor and month of the start: incidents, those still open, total and longest time to resolution."""
    seconds = F.timestamp_diff("SECOND", "started_at", "resolved_at")
    return (records.groupBy("monitor_id", F.trunc("started_at", "month").alias("month"))
            .agg(F.count("*").alias("incidents"), F.count_if(F.col("resolved_at").isNull()).alias("open_incidents"),
                 F.sum(seconds).alias("total_seconds"), F.max(seconds).alias("longest_seconds")))


def flapping_monitors(changes: DataFrame, n: int = 10, minutes: int = 60) -> DataFrame:
    """Monitors with more than ``n`` verdict changes within ``minutes`` of any change, and the first such peak."""
    span = minutes * 60_000_000
    ahead = Window.partitionBy("monitor_id").orderBy(F.unix_micros("changed_at")).rangeBetween(0, span - 1)
    degraded = (F.col("status") == "degraded") | (F.col("prev_status") == "degraded")
    return (changes.withColumn("in_span", F.count("*").over(ahead))
            .groupBy("monitor_id")
            .agg(F.max("in_span").alias("peak_changes"),
                 F.max_by("changed_at", F.struct("in_span", -F.unix_micros("changed_at"))).alias("peak_start"),
                 F.count("*").alias("changes"), F.count_if(degraded).alias("degraded_changes"))
            .where(F.col("peak_changes") > n))


def latency_shift(history: DataFrame, monitors: DataFrame, days: int = 7, accuracy: int = 1000) -> DataFrame:
    """Each day's median latency of successful probes against the days before, per monitor and region.

    A row counts for its own day and for the baseline of the following days.
    Both medians come from sketches that merge before the shuffle, so the
    repeated rows never leave their task.
    """
    ok = with_monitor_rule(history.select("monitor_id", "region", "created_at", "status_code", "latency_ms", "success"),
                           monitors).where("ok")
    own = F.col("ahead") == 0
    return (ok.select("monitor_id", "region", "latency_ms", F.to_date("created_at").alias("day"),
                      F.explode(F.sequence(F.lit(0), F.lit(days))).alias("ahead"))
            .groupBy("monitor_id", "region", F.date_add("day", F.col("ahead")).alias("date"))
            .agg(F.count_if(own).alias("checks"), F.count_if(~own).alias("baseline_checks"),
                 F.percentile_approx(F.when(own, F.col("latency_ms")), 0.5, accuracy).alias("median_ms"),
                 F.percentile_approx(F.when(~own, F.col("latency_ms")), 0.5, accuracy).alias("baseline_ms"))
            .where("checks > 0 AND baseline_checks > 0")
            .withColumn("ratio", F.try_divide(F.col("median_ms").cast("double"), F.col("baseline_ms"))))


def lone_region_failures(buckets: DataFrame, monitors: DataFrame) -> DataFrame:
    """Per region and day, how often it alone sees a monitor fail; monitors configured twice are left out."""
    once = monitors.groupBy("monitor_id").count().where("count = 1").select("monitor_id")
    regions = F.collect_list(F.struct("region", "region_ok"))
    seen = (buckets.join(once, "monitor_id", "left_semi")
            .groupBy("monitor_id", "bucket_start")
            .agg(regions.alias("regions"), F.count_if(~F.col("region_ok")).alias("failing"))
            .where(F.size("regions") > 1)
            .select("monitor_id", F.to_date("bucket_start").alias("date"), "failing", F.inline("regions")))
    lone = ~F.col("region_ok") & (F.col("failing") == 1)
    # By monitor first, so that counting distinct monitors needs no second pass over the buckets.
    return (seen.groupBy("region", "date", "monitor_id")
            .agg(F.count("*").alias("checks"), F.count_if(~F.col("region_ok")).alias("failed"),
                 F.count_if(lone).alias("lone"))
            .groupBy("region", "date")
            .agg(F.sum("checks").alias("checks"), F.sum("failed").alias("failed"), F.sum("lone").alias("lone_failures"),
                 F.count_if(F.col("lone") > 0).alias("lone_monitors"))
            .withColumn("lone_rate", F.col("lone_failures") / F.col("checks")))


def delivery_delays(messages: DataFrame, targets: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per target and day: alerts routed, delivered, failed and never tried, and the time to delivery."""
    tries = (attempts.groupBy("message_id", "target_name")
             .agg(F.count("*").alias("tries"), F.max(F.coalesce("delivered", F.lit(False))).alias("got"),
                  F.min(F.when(F.col("delivered"), F.col("attempted_at"))).alias("got_at")))
    pairs = (routed_pairs(messages, targets, ["occurred_at"]).select("message_id", "target_name", "occurred_at").distinct()
             .join(tries, ["message_id", "target_name"], "left"))
    got, tried = F.coalesce("got", F.lit(False)), F.col("tries").isNotNull()
    delay = (F.unix_micros("got_at") - F.unix_micros("occurred_at")) / 1e6
    return (pairs.groupBy("target_name", F.to_date("occurred_at").alias("date"))
            .agg(F.count("*").alias("routed"), F.count_if(got).alias("delivered"), F.count_if(tried & ~got).alias("failed"),
                 F.count_if(~tried).alias("unattempted"),
                 F.coalesce(F.sum(F.col("tries") - 1), F.lit(0)).alias("retries"),
                 F.avg(delay).alias("mean_delay_s"), F.max(delay).alias("max_delay_s")))
