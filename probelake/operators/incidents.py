"""Verdict changes, incident records, the incident event log and the alert outbox.

Batch replay of the per-message processing: the verdict timeline is scanned
per monitor in bucket order.  A change is a bucket whose verdict differs
from the previous bucket's (a monitor starts healthy).  Incidents are the
runs from a change away from healthy to the change back to healthy.  All
windows here share one partitioning (monitor) and ordering (time) and run
over change rows, a small fraction of the buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.functions.text import rfc3339, sha256_hex
from probelake.operators.config import monitor_rules
from probelake.operators.results import MONITOR_RULES_SQL
from probelake.operators.verdicts import VERDICT_TIMELINE_SQL, empty_regions

VERDICT_COLUMNS = ["status", "scope", "reason", "affected_regions"]


def with_previous(timeline: DataFrame, by: tuple[str, ...] = ("monitor_id",)) -> DataFrame:
    """Every bucket with the verdict of the one before it (a sequence starts healthy) and whether it ``changed``."""
    w = f"PARTITION BY {', '.join(by)} ORDER BY bucket_start"
    t = timeline.selectExpr(
        "*",
        f"coalesce(lag(status) OVER ({w}), 'healthy') AS prev_status",
        f"coalesce(lag(scope) OVER ({w}), 'healthy') AS prev_scope",
        f"coalesce(lag(reason) OVER ({w}), '') AS prev_reason",
        f"coalesce(lag(affected_regions) OVER ({w}), CAST(array() AS ARRAY<STRING>)) AS prev_regions",
    )
    return t.selectExpr("*", "status != prev_status OR scope != prev_scope OR reason != prev_reason "
                             "OR array_sort(affected_regions) != array_sort(prev_regions) AS changed")


def verdict_changes(timeline: DataFrame) -> DataFrame:
    """Buckets whose verdict differs from the previous bucket of the monitor (first vs healthy)."""
    return with_previous(timeline).where("changed").selectExpr(
        "monitor_id", "bucket_start AS changed_at", *VERDICT_COLUMNS, "prev_status", "prev_scope", "prev_reason")


def impact(status: Column, scope: Column) -> Column:
    return (F.when(status == "healthy", "operational")
            .when((status == "down") & (scope == "global"), "major_outage")
            .when(status == "down", "partial_outage")
            .when(status == "degraded", "degraded_performance")
            .otherwise("unknown"))


def auto_title(name: Column, status: Column, scope: Column) -> Column:
    n = F.coalesce(name, F.lit(""))
    return (F.when((status == "down") & (scope == "global"), F.concat(n, F.lit(" is experiencing a global outage")))
            .when(status == "down", F.concat(n, F.lit(" is partially unavailable")))
            .when(status == "degraded", F.concat(n, F.lit(" is experiencing regional degradation")))
            .otherwise(F.concat(n, F.lit(" is healthy"))))


def recovery_text(prev_scope: Column, prev_status: Column) -> Column:
    return F.concat(F.lit("Monitor recovered from "), prev_scope, F.lit(" "), prev_status)


def incident_id(monitor_id: Column, started_at: Column) -> Column:
    """Deterministic incident id, so replays and restarts agree."""
    return sha256_hex(F.concat(monitor_id, F.lit("|"), F.date_format(started_at, "yyyy-MM-dd HH:mm:ss")))


def annotate_changes(changes: DataFrame) -> DataFrame:
    """Add the incident each change opens, updates or resolves, and the event type.

    Changes that already carry ``incident_started_at`` keep it.
    """
    opening = "(status != 'healthy' AND prev_status = 'healthy')"
    c = changes
    if "incident_started_at" not in changes.columns:
        running = "PARTITION BY monitor_id ORDER BY changed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        c = changes.selectExpr("*", f"max(CASE WHEN {opening} THEN changed_at END) OVER ({running}) AS incident_started_at")
    return c.selectExpr(
        "*",
        "CASE WHEN incident_started_at IS NOT NULL THEN sha2(concat(monitor_id, '|', "
        "date_format(incident_started_at, 'yyyy-MM-dd HH:mm:ss')), 256) END AS incident_id",
        f"CASE WHEN {opening} THEN 'created' WHEN status = 'healthy' THEN 'resolved' ELSE 'updated' END AS event_type",
    )


def _names(monitors: DataFrame) -> DataFrame:
    return monitor_rules(monitors).select("monitor_id", "name", "alert_names", "effective_type")


def incidents(changes: DataFrame, monitors: DataFrame) -> DataFrame:
    """One record per incident: opened by a change away from healthy, resolved by the change back."""
    a = annotate_changes(changes).where("incident_id IS NOT NULL")
    g = (a.groupBy("incident_id", "monitor_id", "incident_started_at")
         .agg(F.expr("max(CASE WHEN status = 'healthy' THEN changed_at END)").alias("resolved_at"),
              F.expr("max_by(struct(status, scope, reason, affected_regions), "
                     "CASE WHEN status != 'healthy' THEN changed_at END)").alias("last")))
    g = g.join(_names(monitors).select("monitor_id", "name"), "monitor_id", "left")
    resolved = F.col("resolved_at").isNotNull()
    return g.select(
        "incident_id", "monitor_id", F.lit("programmatic").alias("source"),
        F.when(resolved, "resolved").otherwise("investigating").alias("lifecycle_state"),
        impact(F.col("last.status"), F.col("last.scope")).alias("auto_impact"),
        auto_title(F.col("name"), F.col("last.status"), F.col("last.scope")).alias("auto_title"),
        F.col("last.reason").alias("auto_body"),
        F.when(resolved, "healthy").otherwise(F.col("last.status")).alias("status"),
        F.when(resolved, "healthy").otherwise(F.col("last.scope")).alias("scope"),
        F.col("last.affected_regions").alias("affected_regions"),
        F.col("incident_started_at").alias("started_at"), "resolved_at",
    )


def incident_events(changes: DataFrame, monitors: DataFrame, annotated: DataFrame | None = None) -> DataFrame:
    """Event log: created, updated and resolved events of every incident.

    ``annotated`` may supply changes that already carry ``incident_started_at``
    (the streaming job continues incidents across micro-batches).
    """
    a = annotate_changes(changes if annotated is None else annotated).where(F.col("incident_id").isNotNull())
    a = a.join(_names(monitors).select("monitor_id", "name"), "monitor_id", "left")
    resolved = F.col("event_type") == "resolved"
    return a.select(
        "incident_id", "monitor_id", "event_type",
        F.when(resolved, auto_title(F.col("name"), F.col("prev_status"), F.col("prev_scope")))
         .otherwise(auto_title(F.col("name"), F.col("status"), F.col("scope"))).alias("title"),
        F.when(resolved, recovery_text(F.col("prev_scope"), F.col("prev_status"))).otherwise(F.col("reason")).alias("body"),
        "status", "scope", F.col("changed_at").alias("created_at"),
    )


def incident_impact(changes: DataFrame, monitors: DataFrame) -> DataFrame:
    """Impact level and automatic title of every verdict change."""
    c = changes.join(_names(monitors).select("monitor_id", "name"), "monitor_id", "left")
    return c.select("monitor_id", "changed_at", impact(F.col("status"), F.col("scope")).alias("impact"),
                    auto_title(F.col("name"), F.col("status"), F.col("scope")).alias("title"))


def incident_state(changes: DataFrame, monitors: DataFrame) -> DataFrame:
    """Per configured monitor: its last change, or healthy with no transition time."""
    last = (changes.groupBy("monitor_id")
            .agg(F.max_by(F.struct(*VERDICT_COLUMNS, F.col("changed_at").alias("last_transition_at")),
                          F.col("changed_at")).alias("s"))
            .select("monitor_id", "s.*"))
    return default_state(monitors.select("monitor_id").distinct().join(last, "monitor_id", "left"))


def default_state(df: DataFrame) -> DataFrame:
    return df.select(
        "monitor_id",
        F.coalesce("status", F.lit("healthy")).alias("status"),
        F.coalesce("scope", F.lit("healthy")).alias("scope"),
        F.coalesce("reason", F.lit("")).alias("reason"),
        F.coalesce("affected_regions", empty_regions()).alias("affected_regions"),
        "last_transition_at",
    )


def upsert_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes into a state table keyed by monitor_id.

    Each monitor's row becomes its latest change in the batch, or stays as it
    was.  Re-applying the same batch changes nothing.
    """
    latest = (changes.groupBy("monitor_id")
              .agg(F.max_by(F.struct(*VERDICT_COLUMNS, F.col("changed_at").alias("last_transition_at")),
                            F.col("changed_at")).alias("s"))
              .select("monitor_id", "s.*"))
    kept = state.join(latest.select("monitor_id"), "monitor_id", "left_anti")
    return kept.unionByName(latest)


def active_incidents(records: DataFrame) -> DataFrame:
    """The open incident of each monitor: unresolved, newest start (ties: greatest id)."""
    cols = ["incident_id", "status", "scope", "auto_title", "auto_body", "started_at"]
    return (records.where(F.col("resolved_at").isNull()).groupBy("monitor_id")
            .agg(F.max_by(F.struct(*cols), F.struct("started_at", "incident_id")).alias("i"))
            .select("monitor_id", *[F.col(f"i.{c}").alias(c) for c in cols]))


def alert_outbox(changes: DataFrame, monitors: DataFrame, annotated: DataFrame | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One alert message per verdict change, with its JSON payload and the columns of the change that ``keep`` names."""
    a = annotate_changes(changes if annotated is None else annotated).join(_names(monitors), "monitor_id", "left")
    healthy = F.col("status") == "healthy"
    out = a.select(
        "monitor_id", F.coalesce("incident_id", F.lit("")).alias("incident_id"),
        F.coalesce("name", F.lit("")).alias("name"), "status", "scope",
        F.when(healthy, recovery_text(F.col("prev_scope"), F.col("prev_status"))).otherwise(F.col("reason")).alias("reason"),
        F.col("changed_at").alias("occurred_at"), "affected_regions", "alert_names", *keep,
    )
    payload = F.to_json(F.struct(
        "monitor_id", F.when(F.col("incident_id") != "", F.col("incident_id")).alias("incident_id"),
        "name", "status", "scope", "reason", rfc3339(F.col("occurred_at")).alias("occurred_at"),
        "affected_regions", "alert_names"))
    return out.withColumn("payload", payload)


def transition_counts(changes: DataFrame, monitors: DataFrame) -> DataFrame:
    """Verdict transitions counted by previous status, new status, new scope and probe type."""
    types = _names(monitors).select("monitor_id", F.col("effective_type").alias("probe_type"))
    return (changes.join(types, "monitor_id", "left")
            .groupBy("prev_status", "status", "scope", "probe_type").agg(F.count("*").alias("transitions")))


def preserve_manual(current: DataFrame, previous_auto: DataFrame, next_auto: DataFrame) -> DataFrame:
    """Apply an automatic incident update without overwriting operator edits.

    ``current`` holds the incident's displayed (title, body, impact),
    ``previous_auto`` the automatic values that were last applied and
    ``next_auto`` the new automatic values, all keyed by incident_id.  A
    displayed field takes the new automatic value only when it is blank or
    still equal to the previous automatic value; otherwise the operator's
    text stays.
    """
    fields = ["title", "body", "impact"]
    j = (current.select("incident_id", *fields)
         .join(previous_auto.select("incident_id", *[F.col(f).alias(f"prev_{f}") for f in fields]), "incident_id", "left")
         .join(next_auto.select("incident_id", *[F.col(f).alias(f"next_{f}") for f in fields]), "incident_id"))

    def pick(f: str) -> Column:
        cur = F.col(f)
        take_auto = F.coalesce(F.trim(cur) == "", F.lit(True)) | F.coalesce(cur == F.col(f"prev_{f}"), F.lit(False))
        return F.when(take_auto, F.col(f"next_{f}")).otherwise(cur).alias(f)

    kept = [(~(F.coalesce(F.trim(F.col(f)) == "", F.lit(True)) | F.coalesce(F.col(f) == F.col(f"prev_{f}"), F.lit(False))))
            for f in fields]
    return j.select("incident_id", *[pick(f) for f in fields],
                    *[k.alias(f"{f}_kept") for f, k in zip(fields, kept)])


# Reference SQL (DuckDB): changes of the effective verdict, first bucket vs healthy.
VERDICT_CHANGES_SQL = f"""
WITH t AS ({VERDICT_TIMELINE_SQL}),
p AS (SELECT *,
  coalesce(lag(status) OVER w, 'healthy') AS prev_status,
  coalesce(lag(scope) OVER w, 'healthy') AS prev_scope,
  coalesce(lag(reason) OVER w, '') AS prev_reason,
  coalesce(lag(affected_regions) OVER w, CAST([] AS VARCHAR[])) AS prev_regions
  FROM t WINDOW w AS (PARTITION BY monitor_id ORDER BY bucket_start))
SELECT monitor_id, bucket_start AS changed_at, status, scope, reason, affected_regions, prev_status, prev_scope, prev_reason
FROM p WHERE status <> prev_status OR scope <> prev_scope OR reason <> prev_reason
   OR list_sort(affected_regions) <> list_sort(prev_regions)
"""

# Reference SQL: last change per configured monitor, healthy by default.
INCIDENT_STATE_SQL = f"""
WITH c AS ({VERDICT_CHANGES_SQL}),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY monitor_id ORDER BY changed_at DESC) = 1)
SELECT m.monitor_id, coalesce(l.status, 'healthy') AS status, coalesce(l.scope, 'healthy') AS scope,
  coalesce(l.reason, '') AS reason, coalesce(l.affected_regions, CAST([] AS VARCHAR[])) AS affected_regions,
  l.changed_at AS last_transition_at
FROM (SELECT DISTINCT monitor_id FROM monitors) m LEFT JOIN l USING (monitor_id)
"""

# Reference SQL: incidents as islands between openings (healthy -> unhealthy).
INCIDENTS_SQL = f"""
WITH c AS ({VERDICT_CHANGES_SQL}),
n AS (SELECT *, sum(CASE WHEN status <> 'healthy' AND prev_status = 'healthy' THEN 1 ELSE 0 END)
        OVER (PARTITION BY monitor_id ORDER BY changed_at ROWS UNBOUNDED PRECEDING) AS k FROM c),
g AS (SELECT monitor_id, k, min(changed_at) AS started_at,
        max(changed_at) FILTER (WHERE status = 'healthy') AS resolved_at,
        arg_max(status, changed_at) FILTER (WHERE status <> 'healthy') AS l_status,
        arg_max(scope, changed_at) FILTER (WHERE status <> 'healthy') AS l_scope,
        arg_max(reason, changed_at) FILTER (WHERE status <> 'healthy') AS l_reason,
        arg_max(affected_regions, changed_at) FILTER (WHERE status <> 'healthy') AS l_regions
      FROM n WHERE k > 0 GROUP BY monitor_id, k),
m AS (SELECT monitor_id, coalesce(name, '') AS name FROM monitors QUALIFY row_number() OVER (PARTITION BY monitor_id) = 1)
SELECT sha256(g.monitor_id || '|' || strftime(started_at, '%Y-%m-%d %H:%M:%S')) AS incident_id, g.monitor_id,
  'programmatic' AS source, CASE WHEN resolved_at IS NULL THEN 'investigating' ELSE 'resolved' END AS lifecycle_state,
  CASE WHEN l_status = 'healthy' THEN 'operational' WHEN l_status = 'down' AND l_scope = 'global' THEN 'major_outage'
       WHEN l_status = 'down' THEN 'partial_outage' WHEN l_status = 'degraded' THEN 'degraded_performance'
       ELSE 'unknown' END AS auto_impact,
  CASE WHEN l_status = 'down' AND l_scope = 'global' THEN m.name || ' is experiencing a global outage'
       WHEN l_status = 'down' THEN m.name || ' is partially unavailable'
       WHEN l_status = 'degraded' THEN m.name || ' is experiencing regional degradation'
       ELSE m.name || ' is healthy' END AS auto_title,
  l_reason AS auto_body,
  CASE WHEN resolved_at IS NULL THEN l_status ELSE 'healthy' END AS status,
  CASE WHEN resolved_at IS NULL THEN l_scope ELSE 'healthy' END AS scope,
  l_regions AS affected_regions, started_at, resolved_at
FROM g LEFT JOIN m USING (monitor_id)
"""

_NAMES_SQL = "SELECT monitor_id, coalesce(name, '') AS name FROM monitors QUALIFY row_number() OVER (PARTITION BY monitor_id) = 1"


def _title_sql(status: str, scope: str) -> str:
    return (f"CASE WHEN {status} = 'down' AND {scope} = 'global' THEN n.name || ' is experiencing a global outage' "
            f"WHEN {status} = 'down' THEN n.name || ' is partially unavailable' "
            f"WHEN {status} = 'degraded' THEN n.name || ' is experiencing regional degradation' "
            "ELSE n.name || ' is healthy' END")


# Reference SQL: impact and automatic title of every change.
INCIDENT_IMPACT_SQL = f"""
WITH c AS ({VERDICT_CHANGES_SQL}), n AS ({_NAMES_SQL})
SELECT c.monitor_id, c.changed_at,
  CASE WHEN status = 'healthy' THEN 'operational' WHEN status = 'down' AND scope = 'global' THEN 'major_outage'
       WHEN status = 'down' THEN 'partial_outage' WHEN status = 'degraded' THEN 'degraded_performance'
       ELSE 'unknown' END AS impact,
  {_title_sql('status', 'scope')} AS title
FROM c LEFT JOIN n USING (monitor_id)
"""

# Reference SQL: the event log, incidents numbered by openings.
INCIDENT_EVENTS_SQL = f"""
WITH c AS ({VERDICT_CHANGES_SQL}), n AS ({_NAMES_SQL}),
k AS (SELECT *, status <> 'healthy' AND prev_status = 'healthy' AS opening,
        sum(CASE WHEN status <> 'healthy' AND prev_status = 'healthy' THEN 1 ELSE 0 END)
          OVER (PARTITION BY monitor_id ORDER BY changed_at ROWS UNBOUNDED PRECEDING) AS num FROM c),
s AS (SELECT *, min(changed_at) OVER (PARTITION BY monitor_id, num) AS started_at FROM k WHERE num > 0)
SELECT sha256(s.monitor_id || '|' || strftime(started_at, '%Y-%m-%d %H:%M:%S')) AS incident_id, s.monitor_id,
  CASE WHEN opening THEN 'created' WHEN status = 'healthy' THEN 'resolved' ELSE 'updated' END AS event_type,
  CASE WHEN status = 'healthy' AND NOT opening THEN {_title_sql('prev_status', 'prev_scope')}
       ELSE {_title_sql('status', 'scope')} END AS title,
  CASE WHEN status = 'healthy' AND NOT opening THEN 'Monitor recovered from ' || prev_scope || ' ' || prev_status
       ELSE reason END AS body,
  status, scope, changed_at AS created_at
FROM s LEFT JOIN n USING (monitor_id)
"""

# Reference SQL: open incident per monitor.
ACTIVE_INCIDENTS_SQL = f"""
WITH i AS ({INCIDENTS_SQL})
SELECT monitor_id, incident_id, status, scope, auto_title, auto_body, started_at FROM i WHERE resolved_at IS NULL
QUALIFY row_number() OVER (PARTITION BY monitor_id ORDER BY started_at DESC, incident_id DESC) = 1
"""

# Reference SQL: transitions by previous status, status, scope and probe type.
TRANSITION_COUNTS_SQL = f"""
WITH c AS ({VERDICT_CHANGES_SQL}), m AS ({MONITOR_RULES_SQL})
SELECT prev_status, status, scope, m.etype AS probe_type, count(*) AS transitions
FROM c LEFT JOIN m USING (monitor_id) GROUP BY ALL
"""
