"""Runnable jobs over a data folder: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is a folder holding the stored tables as ``{name}.parquet``.  The
jobs pin the session to UTC (day boundaries are UTC days) and evaluate at
the fixed instant :data:`probelake.params.AS_OF` with default thresholds.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.operators import alerts as al
from probelake.operators import config, digests, quality, results, rollups
from probelake.operators import incidents as inc
from probelake.operators import reports as rp
from probelake.operators import service_levels as levels
from probelake.operators import summaries as sm
from probelake.operators import threshold_replay as replay
from probelake.params import AS_OF, ts_lit
from probelake.plans import keyed_history, latency_summaries, repairs, status_snapshots, storage
from probelake.session import configure, workspace
from probelake.sources.schemas import PROBE_HISTORY_COLUMNS, PROBE_HISTORY_PARTITIONED
from probelake.sources.tables import Tables, checked_table

# Last day with stored rows; the default "today" of the live report part.
LAST_DAY = date(2026, 2, 28)
# The roll-up table of the fallback report is refreshed up to this instant.
ROLLUP_REFRESHED_AT = date(2026, 2, 27)


def _t(spark: SparkSession, base: str) -> Tables:
    configure(spark)
    return Tables(spark, base)


# ---- configuration dimensions -------------------------------------------------

def effective_type(spark: SparkSession, base: str) -> DataFrame:
    return config.effective_type(_t(spark, base).monitors)


def effective_http(spark: SparkSession, base: str) -> DataFrame:
    return config.effective_http(_t(spark, base).monitors)


def effective_alert_names(spark: SparkSession, base: str) -> DataFrame:
    return config.effective_alert_names(_t(spark, base).monitors)


def dim_monitors(spark: SparkSession, base: str) -> DataFrame:
    return config.dim_monitors(_t(spark, base).monitors)


def dim_group_members(spark: SparkSession, base: str) -> DataFrame:
    return config.dim_group_members(_t(spark, base).monitor_groups)


def checker_assignment(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return config.checker_assignment(t.monitors, t.checkers)


def checker_groups(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return config.checker_groups(t.monitors, t.monitor_groups, t.checkers)


def enabled_targets(spark: SparkSession, base: str) -> DataFrame:
    return config.enabled_targets(_t(spark, base).alert_targets).select("provider", "name", "url")


def ungrouped_monitors(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return config.ungrouped_monitors(t.monitors, t.monitor_groups)


def dq_monitor_targets(spark: SparkSession, base: str) -> DataFrame:
    return quality.dq_monitor_targets(_t(spark, base).monitors)


def dq_checker_refs(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return quality.dq_checker_refs(t.monitors, t.checkers)


def dq_checkers(spark: SparkSession, base: str) -> DataFrame:
    return quality.dq_checkers(_t(spark, base).checkers)


def dq_alert_names(spark: SparkSession, base: str) -> DataFrame:
    return quality.dq_alert_names(_t(spark, base).alert_targets)


# ---- history and roll-ups ------------------------------------------------------

def configured_results(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return results.configured_results(t.probe_history, t.monitors)


def stale_monitors(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return results.stale_monitors(t.probe_history, t.monitors)


def daily_aggregate(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rollups.daily_aggregate(t.probe_history, t.monitors)


def region_daily_aggregate(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rollups.region_daily_aggregate(t.probe_history, t.monitors)


def dirty_partitions(spark: SparkSession, base: str) -> DataFrame:
    return rollups.dirty_partitions(_t(spark, base).probe_history, AS_OF)


def history_before(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rollups.history_before(rollups.daily_aggregate(t.probe_history, t.monitors), AS_OF)


def history_for_date(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rollups.history_for_date(rollups.daily_aggregate(t.probe_history, t.monitors), LAST_DAY)


def history_plus_today(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rollups.history_plus_today(t.probe_history, t.monitors, LAST_DAY)


# ---- buckets and verdicts ------------------------------------------------------


def status_history(spark: SparkSession, base: str) -> DataFrame:
    """Services by status at every past hour, from snapshots; the last day continues from the one stored before it."""
    t = _t(spark, base)
    folder = workspace(spark, "status-history")
    for until in (AS_OF - timedelta(days=1), AS_OF):
        status_snapshots.refresh(spark, t.dated_history, t.monitors, folder, until)
    return status_snapshots.status_history(spark, t.monitors, folder, AS_OF)


def threshold_replay(spark: SparkSession, base: str) -> DataFrame:
    """Alerts, incidents and bad minutes that 27 combinations of verdict thresholds would have given."""
    t = _t(spark, base)
    return replay.threshold_replay(t.probe_history, t.monitors)


# ---- changes and incidents -----------------------------------------------------


# ---- summaries and reports -----------------------------------------------------

def _summaries(t: Tables) -> DataFrame:
    from datetime import datetime, timezone
    refreshed = datetime(ROLLUP_REFRESHED_AT.year, ROLLUP_REFRESHED_AT.month, ROLLUP_REFRESHED_AT.day,
                         tzinfo=timezone.utc)
    return sm.uptime_with_fallback(t.probe_history, t.monitors, AS_OF, refreshed)


def _region_summary(t: Tables) -> DataFrame:
    return sm.summary_from_rollup(rollups.region_daily_aggregate(t.probe_history, t.monitors), AS_OF,
                                  ("monitor_id", "region"))


def _entries(t: Tables) -> DataFrame:
    return rp.report_entries(t.monitor_groups, rp.recent_monitors(t.dated_history, t.monitors, AS_OF), _summaries(t))


def uptime_summary(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sm.summary_from_rollup(rollups.daily_aggregate(t.probe_history, t.monitors), AS_OF)


def region_summary(spark: SparkSession, base: str) -> DataFrame:
    return _region_summary(_t(spark, base))


def uptime_summary_raw(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sm.summary_from_raw(sm.raw_rows(t.probe_history, t.monitors), AS_OF)


def region_summary_raw(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sm.summary_from_raw(sm.raw_rows(t.probe_history, t.monitors), AS_OF, ("monitor_id", "region"))


def uptime_with_fallback(spark: SparkSession, base: str) -> DataFrame:
    return _summaries(_t(spark, base))


def day_availability(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sm.day_availability(sm.summary_from_rollup(rollups.daily_aggregate(t.probe_history, t.monitors), AS_OF))


def recent_monitors(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rp.recent_monitors(t.dated_history, t.monitors, AS_OF)


def uptime_report(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rp.uptime_report(t.monitor_groups, rp.recent_monitors(t.dated_history, t.monitors, AS_OF), _summaries(t))


def region_report(spark: SparkSession, base: str, monitor_id: str = "storefront-edge") -> DataFrame:
    """Region breakdown of one monitor: roll-up summaries, else raw ones; an id not configured is an error."""
    from pyspark.sql import functions as F

    t = _t(spark, base)
    if t.monitors.where(F.col("monitor_id") == monitor_id).isEmpty():
        raise ValueError(f"monitor {monitor_id!r} is not configured")
    agg = _region_summary(t).where(F.col("monitor_id") == monitor_id)
    raw = sm.summary_from_raw(sm.raw_rows(t.probe_history, t.monitors), AS_OF, ("monitor_id", "region")).where(
        F.col("monitor_id") == monitor_id)
    rows = agg.unionByName(raw.join(agg.select("monitor_id").distinct(), "monitor_id", "left_anti"))
    return rows.join(t.monitors.select("monitor_id").distinct(), "monitor_id", "left_semi")


def retention_grid(spark: SparkSession, base: str) -> DataFrame:
    return rp.retention_grid(_entries(_t(spark, base)))


def group_day_summary(spark: SparkSession, base: str) -> DataFrame:
    entries = _entries(_t(spark, base))
    return rp.group_day_summary(entries, rp.retention_grid(entries))


def service_entries(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rp.service_entries(_entries(t), _region_summary(t))


def latest_tls(spark: SparkSession, base: str) -> DataFrame:
    return rp.latest_tls(_t(spark, base).probe_history)


def cert_expiry(spark: SparkSession, base: str) -> DataFrame:
    return rp.cert_expiry(rp.latest_tls(_t(spark, base).probe_history), AS_OF)


def lookback_window(spark: SparkSession, base: str, monitor_id: str = "storefront-edge") -> DataFrame:
    return rp.lookback_window(_t(spark, base).dated_history, monitor_id, AS_OF)


# ---- history jobs --------------------------------------------------------------


def _repaired(spark: SparkSession, base: str, *steps: str) -> DataFrame:
    """The history after one-off repairs in place of a copy in the job folder; the source table stays as it is."""
    table = storage.table_path(workspace(spark, "history-repair"), "history")
    storage.write(_t(spark, base).probe_history.withColumn("date", F.to_date("created_at")), table, ["date"])
    for step in steps:
        repairs.repair_in_place(spark, table, step)
    return spark.read.schema(PROBE_HISTORY_PARTITIONED).parquet(table).select(*PROBE_HISTORY_COLUMNS)


def backfill_probe_type(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows without a probe type become HTTP rows."""
    return _repaired(spark, base, "probe_type")


def backfill_success(spark: SparkSession, base: str) -> DataFrame:
    """After that, stored HTTP rows are judged again by their status code."""
    return _repaired(spark, base, "probe_type", "success")


# ---- submissions ---------------------------------------------------------------


# ---- alerts --------------------------------------------------------------------

def alert_dedup_key(spark: SparkSession, base: str) -> DataFrame:
    return al.alert_dedup_key(_t(spark, base).alert_messages)


def alert_render(spark: SparkSession, base: str) -> DataFrame:
    return al.alert_render(_t(spark, base).alert_messages)


def alert_routing(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return al.alert_routing(t.alert_messages, t.alert_targets)


def provider_payloads(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return al.provider_payloads(t.alert_messages, t.alert_targets)


def alert_suppression(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return al.alert_suppression(t.alert_messages, t.alert_targets)


def alert_digest(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return digests.alert_digest(t.alert_messages, t.alert_targets, t.delivery_attempts, AS_OF)


def delivery_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return al.delivery_outcomes(_t(spark, base).delivery_attempts)


def alert_dispatch(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return digests.alert_dispatch(t.alert_messages, t.alert_targets, t.delivery_attempts, AS_OF)


# ---- service levels ---------------------------------------------------------------


def latency_spans(spark: SparkSession, base: str) -> DataFrame:
    """Latency quantiles by week and month, from stored daily summaries."""
    t = _t(spark, base)
    folder = workspace(spark, "latency-summaries")
    latency_summaries.refresh(spark, t.dated_history, t.monitors, folder)
    return latency_summaries.spans(spark, folder)


def latency_shift(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return levels.latency_shift(t.probe_history, t.monitors)


def delivery_delays(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return levels.delivery_delays(t.alert_messages, t.alert_targets, t.delivery_attempts)


# ---- investigations ----------------------------------------------------------------


# ---- table jobs ------------------------------------------------------------------
