"""Status-page reports: one set-based plan for all monitors.

The uptime report nests monitor summaries inside their groups.  Group
membership is exploded with positions, joined with the summaries and
collected back per group row in configured order; the flat form
(:func:`report_entries`) feeds the service list, the day grid and the group
roll-ups without re-exploding the nested report.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.functions.text import blank_to_null, rfc3339, shorten
from probelake.operators.config import monitor_rules, with_row_id
from probelake.operators.summaries import day_status
from probelake.operators.verdicts import empty_regions
from probelake.params import AS_OF, RETENTION_DAYS, ts_lit
from probelake.sources.tables import between

STANDALONE = "Standalone service"
# Characters of a name in the plain-text status page.
NAME_LENGTH = 32


def recent_monitors(history: DataFrame, monitors: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Monitors with a probe in the day before ``as_of``, with configured name and description."""
    seen = (between(history, as_of - timedelta(days=1), as_of)
            .select("monitor_id").distinct())
    dims = monitor_rules(monitors).select("monitor_id", "name", "description", F.lit(True).alias("known"))
    j = seen.join(dims, "monitor_id", "left")
    return j.select("monitor_id", F.when(F.col("known"), F.col("name")).otherwise(F.lit("")).alias("name"),
                    "description")


def _monitor_struct() -> Column:
    return F.struct(F.col("monitor_id").alias("id"), "name", F.col("latency_ms").cast("long").alias("latency_ms"),
                    F.col("monitor_age").cast("int").alias("monitor_age"), "daily_downtime")


def _shown(recent: DataFrame, summaries: DataFrame) -> DataFrame:
    return recent.select("monitor_id", "name").join(
        summaries.select("monitor_id", "latency_ms", "monitor_age", "daily_downtime"), "monitor_id")


def report_entries(groups: DataFrame, recent: DataFrame, summaries: DataFrame) -> DataFrame:
    """Flat report: one row per displayed (parent, monitor) entry.

    Columns: parent_type, parent_id, parent_name, group_row, position,
    monitor_id, name, latency_ms, monitor_age, daily_downtime.
    """
    shown = _shown(recent, summaries)
    members = with_row_id(groups, "group_row").select(
        "group_row", F.col("group_id").alias("parent_id"), F.col("name").alias("parent_name"),
        F.posexplode("monitor_ids").alias("position", "monitor_id"))
    in_groups = (members.join(shown, "monitor_id")
                 .select(F.lit("group").alias("parent_type"), "parent_id", "parent_name", "group_row", "position",
                         "monitor_id", "name", "latency_ms", "monitor_age", "daily_downtime"))
    listed = groups.select(F.explode("monitor_ids").alias("monitor_id"))
    singles = (shown.join(listed, "monitor_id", "left_anti")
               .select(F.lit("single").alias("parent_type"), F.col("monitor_id").alias("parent_id"),
                       F.col("name").alias("parent_name"), F.lit(None).cast("long").alias("group_row"),
                       F.lit(0).alias("position"), "monitor_id", "name", "latency_ms", "monitor_age",
                       "daily_downtime"))
    return in_groups.unionByName(singles)


def uptime_report(groups: DataFrame, recent: DataFrame, summaries: DataFrame) -> DataFrame:
    """Every group with its shown members in configured order, plus each shown ungrouped monitor."""
    shown = _shown(recent, summaries)
    members = with_row_id(groups, "group_row").select(
        "group_row", "group_id", "name", F.posexplode_outer("monitor_ids").alias("position", "monitor_id"))
    joined = members.join(shown.withColumnRenamed("name", "monitor_name"), "monitor_id", "left")
    entry = F.when(F.col("monitor_age").isNotNull(),
                   F.struct("position", _monitor_struct_from("monitor_name").alias("m")))
    grouped = (joined.groupBy("group_row", "group_id", "name")
               .agg(F.array_sort(F.collect_list(entry), _by_position).alias("e"))
               .select(F.lit("group").alias("parent_type"), F.col("group_id").alias("parent_id"), "name",
                       F.col("e.m").alias("monitors")))
    listed = groups.select(F.explode("monitor_ids").alias("monitor_id"))
    singles = (shown.join(listed, "monitor_id", "left_anti")
               .select(F.lit("single").alias("parent_type"), F.col("monitor_id").alias("parent_id"), "name",
                       F.array(_monitor_struct()).alias("monitors")))
    return grouped.unionByName(singles)


def _by_position(a: Column, b: Column) -> Column:
    return F.when(a["position"] < b["position"], -1).when(a["position"] > b["position"], 1).otherwise(0)


def _monitor_struct_from(name_col: str) -> Column:
    return F.struct(F.col("monitor_id").alias("id"), F.col(name_col).alias("name"),
                    F.col("latency_ms").cast("long").alias("latency_ms"),
                    F.col("monitor_age").cast("int").alias("monitor_age"), "daily_downtime")


def incident_report(recent: DataFrame, state: DataFrame, active: DataFrame, monitors: DataFrame) -> DataFrame:
    """Per recently seen monitor: current state, open incident and display reason."""
    configured = monitors.select("monitor_id").distinct().withColumn("configured", F.lit(True))
    j = (recent.select("monitor_id", "name")
         .join(state, "monitor_id", "left")
         .join(active.select("monitor_id", "incident_id", F.col("auto_title").alias("incident_title"),
                             "auto_body", "started_at"), "monitor_id", "left")
         .join(configured, "monitor_id", "left"))
    reason = F.when(F.coalesce(F.col("auto_body"), F.lit("")) != "", F.col("auto_body")).otherwise(
        F.coalesce(F.col("reason"), F.lit("")))
    return j.select(
        "monitor_id", "name",
        F.coalesce("status", F.lit("healthy")).alias("status"),
        F.coalesce("scope", F.lit("healthy")).alias("scope"),
        reason.alias("reason"),
        F.coalesce("affected_regions", empty_regions()).alias("affected_regions"),
        "last_transition_at", "incident_id", "incident_title", "started_at",
        F.col("configured").isNull().alias("stale"),
    )


def status_summary(report: DataFrame) -> DataFrame:
    """Headline counts of services by current status."""
    s = F.col("status")
    return report.agg(
        F.count("*").alias("services"), F.count_if(s == "healthy").alias("healthy"),
        F.count_if(s == "degraded").alias("degraded"), F.count_if(s == "down").alias("down"),
    ).withColumn("incidents", F.col("degraded") + F.col("down"))


def service_status(entries: DataFrame, report: DataFrame, history: DataFrame) -> DataFrame:
    """Service list: each displayed entry with current status, today's downtime and last update."""
    last_probe = history.groupBy("monitor_id").agg(F.max("created_at").alias("last_probe"))
    j = (entries.join(report.select("monitor_id", F.col("status").alias("cur_status"),
                                    F.col("scope").alias("cur_scope"), "last_transition_at"), "monitor_id", "left")
         .join(last_probe, "monitor_id", "left"))
    label = F.when(F.col("parent_type") == "single", F.lit(STANDALONE)).otherwise(F.col("parent_name"))
    return j.select(
        "parent_type", "parent_id", label.alias("group_label"), "monitor_id", "name",
        F.coalesce("cur_status", F.lit("healthy")).alias("status"),
        F.coalesce("cur_scope", F.lit("healthy")).alias("scope"),
        F.col("latency_ms").cast("long").alias("latency_ms"),
        F.coalesce(F.element_at("daily_downtime", F.lit(0)), F.lit(0)).alias("today_downtime"),
        F.greatest("last_probe", "last_transition_at").alias("last_update"),
    )


def group_rollup(services: DataFrame) -> DataFrame:
    """Per group: worst member status and scope, rounded mean latency, member counts by status."""
    g = services.where(F.col("parent_type") == "group")
    s, sc = F.col("status"), F.col("scope")
    return (g.groupBy(F.col("parent_id"))
            .agg(F.max(F.when(s == "down", 2).when(s == "degraded", 1).otherwise(0)).alias("s_rank"),
                 F.max(F.when(sc == "global", 2).when(sc == "local", 1).otherwise(0)).alias("c_rank"),
                 F.floor(F.avg("latency_ms") + 0.5).cast("long").alias("latency_ms"),
                 F.count_if(s == "healthy").alias("healthy"), F.count_if(s == "degraded").alias("degraded"),
                 F.count_if(s == "down").alias("down"))
            .select("parent_id",
                    F.when(F.col("s_rank") == 2, "down").when(F.col("s_rank") == 1, "degraded").otherwise("healthy").alias("status"),
                    F.when(F.col("c_rank") == 2, "global").when(F.col("c_rank") == 1, "local").otherwise("healthy").alias("scope"),
                    "latency_ms", "healthy", "degraded", "down"))


def retention_grid(entries: DataFrame, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Fixed day grid per displayed monitor: no data before its age, else downtime and status."""
    m = entries.select("monitor_id", "monitor_age", "daily_downtime").dropDuplicates(["monitor_id"])
    g = m.select("*", F.explode(F.sequence(F.lit(0), F.lit(retention_days - 1))).alias("days_ago"))
    no_data = F.col("days_ago") >= F.col("monitor_age")
    minutes = F.coalesce(F.element_at("daily_downtime", F.col("days_ago")), F.lit(0))
    status = day_status(minutes)[1]
    return g.select("monitor_id", "days_ago", no_data.alias("no_data"),
                    F.when(~no_data, minutes).alias("minutes"),
                    F.when(no_data, F.lit("no_data")).otherwise(status).alias("status"))


def group_day_summary(entries: DataFrame, grid: DataFrame) -> DataFrame:
    """Per group row and grid day: members healthy, degraded, down or without data."""
    members = entries.where(F.col("parent_type") == "group").select("group_row", "parent_id", "monitor_id")
    s = F.col("status")
    return (members.join(grid, "monitor_id").groupBy("group_row", "parent_id", "days_ago")
            .agg(*[F.count_if(s == v).cast("int").alias(v) for v in ("healthy", "degraded", "down", "no_data")])
            .select(F.col("parent_id").alias("group_id"), "days_ago", "healthy", "degraded", "down", "no_data"))


def service_entries(entries: DataFrame, region_summary: DataFrame) -> DataFrame:
    """One entry per displayed service with its group label and sorted probing regions."""
    regions = region_summary.groupBy("monitor_id").agg(F.array_sort(F.collect_set("region")).alias("regions"))
    j = entries.join(regions, "monitor_id", "left")
    single = F.col("parent_type") == "single"
    return j.select("parent_id", "monitor_id",
                    F.when(single, F.lit(STANDALONE)).otherwise(F.col("parent_name")).alias("group_label"),
                    single.alias("standalone"), F.coalesce("regions", empty_regions()).alias("regions"))


def region_health(region_summary: DataFrame, state: DataFrame) -> DataFrame:
    """Region summary rows flagged when the region is affected by the monitor's current verdict."""
    j = region_summary.join(state.select("monitor_id", "affected_regions"), "monitor_id", "left")
    return j.select("monitor_id", "region", "latency_ms",
                    F.coalesce(F.array_contains("affected_regions", F.col("region")), F.lit(False)).alias("affected"))


def status_text(services: DataFrame, report: DataFrame, events: DataFrame) -> DataFrame:
    """The status page as lines of plain text, for terminals and chat.

    ``section`` (1 services, 2 recent events) and ``position`` give their
    order.  Services that are not healthy come with the reason and the
    affected regions.
    """
    def line(*parts: Column | str) -> Column:
        return F.concat_ws(" | ", *parts).alias("line")  # leaves out missing parts

    bad, minutes = F.col("status") != "healthy", F.col("today_downtime")
    shown = services.join(report.select("monitor_id", "reason", "affected_regions"), "monitor_id", "left").select(
        F.lit(1).alias("section"), F.concat_ws("/", "group_label", "name", "monitor_id").alias("position"),
        line(F.upper("status"), shorten(F.col("name"), NAME_LENGTH), shorten(F.col("group_label"), NAME_LENGTH),
             F.when(F.col("latency_ms") > 0, F.format_string("%d ms", "latency_ms")),
             F.when(minutes > 0, F.format_string("%d min down today", minutes)),
             F.when(bad, blank_to_null(F.col("reason"))),
             F.when(bad, blank_to_null(F.array_join("affected_regions", ", ")))))
    happened = events.select(
        F.lit(2).alias("section"), F.format_string("%03d", "rank").alias("position"),
        line(rfc3339(F.col("created_at")), shorten(F.col("monitor_name"), NAME_LENGTH), "event_type",
             blank_to_null(F.col("title"))))
    return shown.unionByName(happened)


def recent_events(events: DataFrame, monitors: DataFrame, limit: int = 5) -> DataFrame:
    """The newest incident events (top-k by time, ties by incident id then event type)."""
    top = events.orderBy(F.col("created_at").desc(), F.col("incident_id").desc(), F.col("event_type").desc()).limit(limit)
    names = monitor_rules(monitors).select("monitor_id", F.col("name").alias("configured_name"))
    j = top.join(names, "monitor_id", "left")
    name = F.when(F.coalesce(F.trim("configured_name"), F.lit("")) != "", F.col("configured_name")).otherwise(F.col("monitor_id"))
    w = Window.orderBy(F.col("created_at").desc(), F.col("incident_id").desc(), F.col("event_type").desc())
    return j.select(F.row_number().over(w).cast("int").alias("rank"), "incident_id", "monitor_id",
                    name.alias("monitor_name"), "event_type", "title", "created_at")


def latest_tls(history: DataFrame) -> DataFrame:
    """Certificate details of each monitor's latest row (ties: greatest region); NULL without TLS data."""
    cols = ["tls_version", "tls_cipher", "tls_cert_not_before", "tls_expiry", "tls_cert_issuer", "tls_cert_subject",
            "tls_cert_dn", "tls_cert_fingerprint", "tls_cert_is_expired"]
    last = (history.groupBy("monitor_id")
            .agg(F.max_by(F.struct("created_at", *cols), F.struct("created_at", "region")).alias("r"))
            .select("monitor_id", "r.*"))
    has = F.col("tls_version").isNotNull() | F.col("tls_cert_issuer").isNotNull() | F.col("tls_cert_subject").isNotNull()
    tls = F.struct(
        F.col("tls_version").alias("version"), F.col("tls_cipher").alias("cipher"),
        F.col("tls_cert_not_before").alias("not_before"), F.col("tls_expiry").alias("not_after"),
        F.col("tls_cert_issuer").alias("issuer"), F.col("tls_cert_subject").alias("subject"),
        F.col("tls_cert_dn").alias("dn"), F.col("tls_cert_fingerprint").alias("fingerprint"),
        F.coalesce("tls_cert_is_expired", F.lit(False)).alias("is_expired"),
        F.col("tls_version").isNotNull().alias("is_https"))
    return last.select("monitor_id", F.col("created_at").alias("latest_at"), F.when(has, tls).alias("tls"))


def cert_expiry(tls: DataFrame, as_of: datetime = AS_OF, warn_days: int = 30) -> DataFrame:
    """Certificates from the latest TLS details that are expired or expire within ``warn_days``."""
    t = tls.where(F.col("tls").isNotNull() & F.col("tls.not_after").isNotNull())
    micros = F.unix_micros(F.col("tls.not_after")) - F.unix_micros(ts_lit(as_of))
    out = t.select("monitor_id", F.col("tls.not_after").alias("not_after"),
                   (ts_lit(as_of) > F.col("tls.not_after")).alias("expired"),
                   (micros / F.lit(86_400_000_000)).cast("long").cast("int").alias("days_left"))
    return out.where(F.col("expired") | (F.col("days_left") < warn_days))


def lookback_window(history: DataFrame, monitor_id: str, as_of: datetime = AS_OF, lookback_minutes: int = 10) -> DataFrame:
    """Narrow rows of one monitor inside [as_of - lookback, as_of]; both filters reach the scan."""
    return (between(history, as_of - timedelta(minutes=lookback_minutes), as_of)
            .where(F.col("monitor_id") == monitor_id)
            .select("monitor_id", "region", "status_code", "success", "failure_reason", "created_at"))


# Reference SQL (DuckDB) of reports that need no verdict chain.
RECENT_MONITORS_SQL = """
WITH s AS (SELECT DISTINCT monitor_id FROM probe_history
           WHERE created_at BETWEEN TIMESTAMPTZ '2026-02-28 00:00:00+00' AND TIMESTAMPTZ '2026-03-01 00:00:00+00'),
m AS (SELECT * FROM monitors QUALIFY row_number() OVER (PARTITION BY monitor_id) = 1)
SELECT s.monitor_id, CASE WHEN m.monitor_id IS NULL THEN '' ELSE m.name END AS name, m.description
FROM s LEFT JOIN m USING (monitor_id)
"""

LATEST_TLS_SQL = """
WITH l AS (SELECT * FROM probe_history
           QUALIFY row_number() OVER (PARTITION BY monitor_id ORDER BY created_at DESC, region DESC) = 1)
SELECT monitor_id, created_at AS latest_at,
  CASE WHEN tls_version IS NOT NULL OR tls_cert_issuer IS NOT NULL OR tls_cert_subject IS NOT NULL THEN
    {'version': tls_version, 'cipher': tls_cipher, 'not_before': tls_cert_not_before, 'not_after': tls_expiry,
     'issuer': tls_cert_issuer, 'subject': tls_cert_subject, 'dn': tls_cert_dn, 'fingerprint': tls_cert_fingerprint,
     'is_expired': coalesce(tls_cert_is_expired, false), 'is_https': tls_version IS NOT NULL} END AS tls
FROM l
"""

LOOKBACK_WINDOW_SQL = """
SELECT monitor_id, region, status_code, success, failure_reason, created_at FROM probe_history
WHERE monitor_id = 'storefront-edge'
  AND created_at BETWEEN TIMESTAMPTZ '2026-02-28 23:50:00+00' AND TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""


def _recent_events_sql() -> str:
    from probelake.operators.incidents import INCIDENT_EVENTS_SQL

    return f"""
WITH e AS ({INCIDENT_EVENTS_SQL}),
m AS (SELECT * FROM monitors QUALIFY row_number() OVER (PARTITION BY monitor_id) = 1),
t AS (SELECT e.*, CASE WHEN coalesce(trim(m.name), '') <> '' THEN m.name ELSE e.monitor_id END AS monitor_name,
        row_number() OVER (ORDER BY e.created_at DESC, e.incident_id DESC, e.event_type DESC) AS rank
      FROM e LEFT JOIN m USING (monitor_id))
SELECT CAST(rank AS INTEGER) AS rank, incident_id, monitor_id, monitor_name, event_type, title, created_at
FROM t WHERE rank <= 5
"""


RECENT_EVENTS_SQL = _recent_events_sql()
