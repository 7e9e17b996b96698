"""Every minute's verdict as it was known: first published live, then corrected when late results change it.

A bucket's own verdict changes only when one of its rows comes in, and whether
a regional degradation counts depends on the few buckets before it as well.
So the versions of each bucket are found from its own rows, and handed on to
the buckets they can promote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.operators import verdicts as vd
from probelake.operators.results import with_monitor_rule
from probelake.params import DEFAULT_THRESHOLDS, Thresholds

KNOWN = ("monitor_id", "known_at")
VALUES = ("status", "scope", "reason", "affected_regions")


def promoting_run(th: Thresholds = DEFAULT_THRESHOLDS) -> int:
    """Degraded buckets in a row that make a regional degradation count."""
    return max(1, min(th.degraded_count, -(-th.degraded_minutes // th.width_minutes)))


def _own_versions(rows: DataFrame, monitors: DataFrame, th: Thresholds) -> DataFrame:
    """``monitor_id, bucket_start, known_at`` and the verdict of a bucket by itself, whenever rows of it came in."""
    judged = with_monitor_rule(rows.select("monitor_id", "region", "created_at", "status_code", "success", "received_at"), monitors)
    bucket = vd.bucket_start(F.col("created_at"), th)
    ends = bucket + F.make_dt_interval(mins=F.lit(th.width_minutes))
    counts = (judged.groupBy("monitor_id", bucket.alias("bucket_start"), "region", F.greatest("received_at", ends).alias("known_at"))
              .agg(F.count("*").alias("total"), F.count_if(~F.col("ok")).alias("failures"))
              .groupBy("monitor_id", "bucket_start")
              .agg(F.collect_list(F.struct("known_at", "region", "total", "failures")).alias("rows")))
    # The rows of one monitor and minute: as many as it has regions, and retries.
    moments = counts.select("*", F.explode(F.array_distinct("rows.known_at")).alias("at"))
    regions = (moments.selectExpr("monitor_id", "bucket_start", "at", "inline(filter(rows, r -> r.known_at <= at))")
               .groupBy("monitor_id", "bucket_start", F.col("at").alias("known_at"), "region")
               .agg((F.sum("failures") / F.sum("total") < th.per_region / 100.0).alias("region_ok")))
    failing = F.array_sort(F.collect_list(F.when(~F.col("region_ok"), F.col("region"))))
    rollup = (regions.groupBy(*KNOWN, "bucket_start")
              .agg(F.count("*").cast("int").alias("regions_reporting"), failing.alias("failing_regions"))
              .withColumn("regions_failing", F.size("failing_regions")))
    return vd.bucket_verdict(rollup, th, KNOWN)


def verdict_versions(rows: DataFrame, monitors: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """``monitor_id, bucket_start, version, published_at`` and the effective verdict at that time.

    ``rows`` are probe rows with ``received_at``.  A bucket is first published
    when it ends, or when its first row comes in after that, and again whenever its
    verdict changes until the look-back window has passed it.
    """
    run = promoting_run(th)
    own = _own_versions(rows, monitors, th).withColumn("local", F.expr("status = 'degraded' AND scope = 'local'"))
    width = F.make_dt_interval(mins=F.lit(th.width_minutes))
    # A version counts for its own bucket (ahead 0) and for whether the next ones are promoted.
    handed = own.select("*", F.explode(F.sequence(F.lit(0), F.lit(run - 1))).alias("ahead")).withColumn(
        "bucket_start", F.expr(f"bucket_start + make_dt_interval(0, 0, ahead * {th.width_minutes})"))
    so_far = "OVER (PARTITION BY monitor_id, bucket_start ORDER BY known_at)"
    promoted = " AND ".join(f"coalesce(last(CASE WHEN ahead = {k} THEN local END, true) {so_far}, false)" for k in range(run))
    current = f"last(CASE WHEN ahead = 0 THEN struct({', '.join(VALUES)}, local) END, true) {so_far}"
    seen = handed.selectExpr("monitor_id", "bucket_start", "known_at", f"{current} AS own", f"{promoted} AS promoted")
    published = (seen.where("own IS NOT NULL")
                 .withColumn("published_at", F.greatest("known_at", F.col("bucket_start") + width))
                 .where(F.col("published_at") <= F.col("bucket_start") + F.make_dt_interval(mins=F.lit(th.lookback_minutes)))
                 .groupBy("monitor_id", "bucket_start", "published_at")
                 .agg(F.max_by(F.struct("own", "promoted"), "known_at").alias("v"))
                 .selectExpr("monitor_id", "bucket_start", "published_at",
                             "CASE WHEN v.own.local AND NOT v.promoted THEN named_struct('status', 'healthy', 'scope', 'healthy', "
                             "'reason', '', 'affected_regions', CAST(array() AS ARRAY<STRING>)) ELSE named_struct("
                             + ", ".join(f"'{name}', v.own.{name}" for name in VALUES) + ") END AS verdict"))
    order = "OVER (PARTITION BY monitor_id, bucket_start ORDER BY published_at)"
    changed = published.selectExpr("*", f"lag(verdict) {order} AS before").where("before IS NULL OR before != verdict")
    return changed.selectExpr("monitor_id", "bucket_start", f"CAST(row_number() {order} AS INT) AS version", "published_at", "verdict.*")
