"""Uptime summaries: age, mean latency and downtime minutes keyed by days ago.

Two downtime definitions exist and both are kept: from the daily roll-up a
day's downtime is ``(100 - success_rate) * 1440 / 100`` minutes; from raw
rows every failed probe counts as one minute.  Latency is the unweighted
mean of daily means.  All divisions truncate (integer division).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.operators.results import CONFIGURED_RESULTS_SQL, with_monitor_rule
from probelake.operators.rollups import DAILY_AGGREGATE_SQL, REGION_DAILY_AGGREGATE_SQL, daily_aggregate
from probelake.params import AS_OF, date_lit, ts_lit

SUMMARY_COLUMNS = ["monitor_age", "latency_ms", "daily_downtime"]


def days_ago(day: Column, as_of: datetime) -> Column:
    return F.datediff(date_lit(as_of), day)


def _summarize(df: DataFrame, keys: list[str], day_latency: str, downtime: Column, as_of: datetime) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.count("*").cast("int").alias("monitor_age"),
                 F.expr(f"sum({day_latency}) div count(*)").cast("long").alias("latency_ms"),
                 F.map_from_entries(F.collect_list(F.struct(days_ago(F.col("date"), as_of).alias("k"),
                                                            downtime.cast("int").alias("v")))).alias("daily_downtime")))


def summary_from_rollup(daily: DataFrame, as_of: datetime = AS_OF, keys: tuple[str, ...] = ("monitor_id",)) -> DataFrame:
    """Summary over daily (or region-daily) roll-up rows up to the day of ``as_of``."""
    d = daily.where(F.col("date") <= date_lit(as_of))
    downtime = F.expr("((100 - success_rate) * 1440) div 100")
    return _summarize(d, list(keys), "avg_latency_ms", downtime, as_of)


def summary_from_raw(rows: DataFrame, as_of: datetime = AS_OF, keys: tuple[str, ...] = ("monitor_id",),
                     rule: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Summary straight from probe rows before ``as_of``; each row failing ``rule`` is one minute down.

    ``rule(status_code, success)`` is a Column predicate; the default is the
    monitor success rule (column ``ok``).
    """
    ok = F.col("ok") if rule is None else rule(F.col("status_code"), F.col("success"))
    r = rows.where(F.col("created_at") < ts_lit(as_of)).withColumn("date", F.to_date("created_at"))
    per_day = (r.groupBy(*keys, "date")
               .agg(F.expr("sum(latency_ms) div count(*)").alias("day_latency"),
                    F.count_if(~F.coalesce(ok, F.lit(False))).alias("downtime")))
    return _summarize(per_day, list(keys), "day_latency", F.col("downtime"), as_of)


def raw_rows(history: DataFrame, monitors: DataFrame) -> DataFrame:
    narrow = history.select("monitor_id", "region", "created_at", "status_code", "latency_ms", "success")
    return with_monitor_rule(narrow, monitors)


def uptime_with_fallback(history: DataFrame, monitors: DataFrame, as_of: datetime = AS_OF,
                         refreshed_at: datetime | None = None) -> DataFrame:
    """Summary per configured monitor seen before ``as_of``: from roll-ups if any, else raw.

    The roll-up table holds rows computed from history before
    ``refreshed_at`` (default: ``as_of``); monitors without roll-up rows are
    summarized from raw rows.  Both paths come from one scan and one
    per-(monitor, day) aggregation with conditional sums, then one
    per-monitor aggregation that builds both summaries and keeps one.
    """
    refreshed_at = refreshed_at or as_of
    r = raw_rows(history, monitors).where(F.col("created_at") < ts_lit(max(as_of, refreshed_at)))
    before_as_of = F.col("created_at") < ts_lit(as_of)
    refreshed = F.col("created_at") < ts_lit(refreshed_at)
    per_day = (r.groupBy("monitor_id", F.to_date("created_at").alias("date"))
               .agg(F.count_if(before_as_of).alias("n"),
                    F.sum(F.when(before_as_of, F.col("latency_ms"))).alias("lat"),
                    F.count_if(before_as_of & ~F.col("ok")).alias("down"),
                    F.count_if(refreshed).alias("n_r"),
                    F.avg(F.when(refreshed, F.col("latency_ms"))).alias("avg_r"),
                    F.count_if(refreshed & F.col("ok")).alias("ok_r")))
    days = F.datediff(date_lit(as_of), F.col("date"))
    in_rollup = (F.col("n_r") > 0) & (F.col("date") <= date_lit(as_of))
    day_avg = F.bround(F.col("avg_r")).cast("int")
    day_rate = F.bround(F.col("ok_r") * 100.0 / F.col("n_r")).cast("smallint")
    agg_down = F.expr("((100 - CAST(bround(ok_r * 100.0 / n_r) AS SMALLINT)) * 1440) div 100").cast("int")
    raw_day = F.col("n") > 0
    summary = per_day.groupBy("monitor_id").agg(
        F.count_if(in_rollup).cast("int").alias("age_a"),
        F.sum(F.when(in_rollup, day_avg)).alias("sum_a"),
        F.map_from_entries(F.collect_list(F.when(in_rollup, F.struct(days.alias("k"), agg_down.alias("v"))))).alias("dt_a"),
        F.count_if(raw_day).cast("int").alias("age_r"),
        F.sum(F.when(raw_day, F.expr("lat div n"))).alias("sum_r"),
        F.map_from_entries(F.collect_list(F.when(raw_day, F.struct(days.alias("k"), F.col("down").cast("int").alias("v"))))).alias("dt_r"),
    )
    use_agg = F.col("age_a") > 0
    return (summary.where(F.col("age_r") > 0).select(
        "monitor_id",
        F.when(use_agg, "aggregate").otherwise("raw").alias("source"),
        F.when(use_agg, F.col("age_a")).otherwise(F.col("age_r")).alias("monitor_age"),
        F.when(use_agg, F.expr("sum_a div age_a")).otherwise(F.expr("sum_r div age_r")).cast("long").alias("latency_ms"),
        F.when(use_agg, F.col("dt_a")).otherwise(F.col("dt_r")).alias("daily_downtime"),
    ))


def day_availability(summary: DataFrame, failure_minutes: int = 15, degraded_minutes: int = 10) -> DataFrame:
    """One row per summary day: availability ratio and day status from downtime minutes."""
    d = summary.select("monitor_id", F.explode("daily_downtime").alias("days_ago", "minutes"))
    return d.select("monitor_id", "days_ago", "minutes", *day_status(F.col("minutes"), failure_minutes, degraded_minutes))


def day_status(minutes: Column, failure_minutes: int = 15, degraded_minutes: int = 10) -> list[Column]:
    ratio = 1 - F.least(F.greatest(minutes, F.lit(0)), F.lit(1440)) / 1440.0
    status = F.when(minutes > failure_minutes, "down").when(minutes > degraded_minutes, "degraded").otherwise("healthy")
    return [ratio.alias("ratio"), status.alias("status")]


# Reference SQL (DuckDB) of the summaries at as_of = 2026-03-01 00:00 UTC; '//' truncates like Spark's div.
UPTIME_SUMMARY_SQL = f"""
WITH d AS ({DAILY_AGGREGATE_SQL}), r AS (SELECT * FROM d WHERE date <= DATE '2026-03-01')
SELECT monitor_id, CAST(count(*) AS INTEGER) AS monitor_age, CAST(sum(avg_latency_ms) // count(*) AS BIGINT) AS latency_ms,
  map_from_entries(list({{'k': CAST(DATE '2026-03-01' - date AS INTEGER),
                          'v': CAST(((100 - CAST(success_rate AS INTEGER)) * 1440) // 100 AS INTEGER)}})) AS daily_downtime
FROM r GROUP BY monitor_id
"""

UPTIME_SUMMARY_RAW_SQL = f"""
WITH c AS ({CONFIGURED_RESULTS_SQL}),
d AS (SELECT monitor_id, CAST(created_at AS DATE) AS date, sum(latency_ms) // count(*) AS day_latency,
             count_if(NOT ok) AS downtime
      FROM c WHERE created_at < TIMESTAMPTZ '2026-03-01 00:00:00+00' GROUP BY ALL)
SELECT monitor_id, CAST(count(*) AS INTEGER) AS monitor_age, CAST(sum(day_latency) // count(*) AS BIGINT) AS latency_ms,
  map_from_entries(list({{'k': CAST(DATE '2026-03-01' - date AS INTEGER), 'v': CAST(downtime AS INTEGER)}})) AS daily_downtime
FROM d GROUP BY monitor_id
"""

REGION_SUMMARY_SQL = f"""
WITH d AS ({REGION_DAILY_AGGREGATE_SQL}), r AS (SELECT * FROM d WHERE date <= DATE '2026-03-01')
SELECT monitor_id, region, CAST(count(*) AS INTEGER) AS monitor_age,
  CAST(sum(avg_latency_ms) // count(*) AS BIGINT) AS latency_ms,
  map_from_entries(list({{'k': CAST(DATE '2026-03-01' - date AS INTEGER),
                          'v': CAST(((100 - CAST(success_rate AS INTEGER)) * 1440) // 100 AS INTEGER)}})) AS daily_downtime
FROM r GROUP BY monitor_id, region
"""

REGION_SUMMARY_RAW_SQL = f"""
WITH c AS ({CONFIGURED_RESULTS_SQL}),
d AS (SELECT monitor_id, region, CAST(created_at AS DATE) AS date, sum(latency_ms) // count(*) AS day_latency,
             count_if(NOT ok) AS downtime
      FROM c WHERE created_at < TIMESTAMPTZ '2026-03-01 00:00:00+00' GROUP BY ALL)
SELECT monitor_id, region, CAST(count(*) AS INTEGER) AS monitor_age,
  CAST(sum(day_latency) // count(*) AS BIGINT) AS latency_ms,
  map_from_entries(list({{'k': CAST(DATE '2026-03-01' - date AS INTEGER), 'v': CAST(downtime AS INTEGER)}})) AS daily_downtime
FROM d GROUP BY monitor_id, region
"""

# Roll-ups refreshed up to 2026-02-27 00:00 UTC; newer monitors fall back to raw rows.
UPTIME_WITH_FALLBACK_SQL = f"""
WITH c AS ({CONFIGURED_RESULTS_SQL}),
daily AS (SELECT monitor_id, CAST(created_at AS DATE) AS date, CAST(avg(latency_ms) AS INTEGER) AS avg_latency_ms,
                 CAST(count_if(ok) * 100 / count(*) AS SMALLINT) AS success_rate
          FROM c WHERE created_at < TIMESTAMPTZ '2026-02-27 00:00:00+00' GROUP BY ALL),
agg AS (SELECT monitor_id, 'aggregate' AS source, CAST(count(*) AS INTEGER) AS monitor_age,
          CAST(sum(avg_latency_ms) // count(*) AS BIGINT) AS latency_ms,
          map_from_entries(list({{'k': CAST(DATE '2026-03-01' - date AS INTEGER),
                                  'v': CAST(((100 - CAST(success_rate AS INTEGER)) * 1440) // 100 AS INTEGER)}}))
          AS daily_downtime
        FROM daily WHERE date <= DATE '2026-03-01' GROUP BY monitor_id),
raw AS ({UPTIME_SUMMARY_RAW_SQL})
SELECT * FROM agg
UNION ALL
SELECT monitor_id, 'raw', monitor_age, latency_ms, daily_downtime FROM raw WHERE monitor_id NOT IN (SELECT monitor_id FROM agg)
"""

DAY_AVAILABILITY_SQL = f"""
WITH s AS ({UPTIME_SUMMARY_SQL}), e AS (SELECT monitor_id, unnest(map_entries(daily_downtime)) AS kv FROM s)
SELECT monitor_id, kv.key AS days_ago, kv.value AS minutes,
  1 - least(greatest(kv.value, 0), 1440) / 1440.0 AS ratio,
  CASE WHEN kv.value > 15 THEN 'down' WHEN kv.value > 10 THEN 'degraded' ELSE 'healthy' END AS status
FROM e
"""
