"""Alert routing, presentation, payloads, repeat-down suppression and delivery outcomes.

Alert messages are read with at-least-once delivery in mind: repeated
message ids are exact copies and count once.  The targets table is fixed
configuration; routing joins on an (all?, name) key so "all targets" is an
equi-join rather than a cross product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.functions.text import rfc3339, sha256_hex
from probelake.operators.config import enabled_targets

DEFAULT_SUPPRESS_MINUTES = 15

# Status icon shown in chat messages.
STATUS_ICONS = {"healthy": "🟩", "degraded": "🟨", "down": "🟥"}
# Tag of each status in push notifications.
STATUS_TAGS = {"healthy": "green_square", "degraded": "yellow_square", "down": "red_square"}
# Push priority of each status; anything else is 'default'.
STATUS_PRIORITY = {"healthy": "low", "degraded": "default", "down": "high"}


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per message id (redeliveries are exact copies)."""
    return messages.dropDuplicates(["message_id"])


def _lookup(mapping: dict, key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.element_at(m, key)


def display_status(status: Column) -> Column:
    return F.when(F.coalesce(status, F.lit("")) == "", F.lit("healthy")).otherwise(F.lower(status))


def dedup_key(m: DataFrame) -> Column:
    regions = F.array_join(F.array_sort(F.coalesce("affected_regions", F.array().cast("array<string>"))), ",")
    condition = F.concat_ws("|", F.col("monitor_id"), F.col("status"), F.col("scope"), regions)
    return F.when(F.coalesce(F.col("incident_id"), F.lit("")) != "", sha256_hex(F.col("incident_id"))).otherwise(
        sha256_hex(condition))


def alert_dedup_key(messages: DataFrame) -> DataFrame:
    m = unique_messages(messages)
    return m.select("message_id", dedup_key(m).alias("dedup_key"))


def presentation(m: DataFrame) -> DataFrame:
    s = display_status(F.col("status"))
    tag = _lookup(STATUS_TAGS, s)
    regions = F.coalesce("affected_regions", F.array().cast("array<string>"))
    tags = F.concat(F.when(tag.isNotNull(), F.array(tag)).otherwise(F.array().cast("array<string>")), regions)
    return m.select(
        "*",
        F.concat(F.lit("["), F.upper(s), F.lit("] "), F.coalesce("name", F.lit(""))).alias("title"),
        F.coalesce(_lookup(STATUS_PRIORITY, s), F.lit("default")).alias("priority"),
        tags.alias("tags"),
        F.when(s == "healthy", "resolved").otherwise("firing").alias("state"),
        F.coalesce(_lookup(STATUS_ICONS, s), F.lit("")).alias("icon"),
    )


def alert_render(messages: DataFrame) -> DataFrame:
    return presentation(unique_messages(messages)).select("message_id", "title", "priority", "tags", "state")


def _targets(targets: DataFrame) -> DataFrame:
    return enabled_targets(targets)


def routed_pairs(messages: DataFrame, targets: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """(message, target) pairs: all enabled targets when a message names none, else exact name matches.

    ``carried`` names the message columns to keep beside the id.
    """
    kept = ["message_id", *(carried or [])]
    m = unique_messages(messages)
    wants_all = F.col("alert_names").isNull() | (F.size("alert_names") == 0)
    keys = F.when(wants_all, F.array(F.struct(F.lit(True).alias("all"), F.lit("").alias("name")))).otherwise(
        F.transform(F.array_distinct(F.filter("alert_names", lambda n: n != "")),
                    lambda n: F.struct(F.lit(False).alias("all"), n.alias("name"))))
    wanted = m.select(*kept, F.explode(keys).alias("wanted"))
    t = _targets(targets)
    offered = t.select(
        F.col("name").alias("target_name"), "provider", "url", "suppress_window_minutes", "digest_interval_minutes",
        F.explode(F.array(F.struct(F.lit(False).alias("all"), F.col("name").alias("name")),
                          F.struct(F.lit(True).alias("all"), F.lit("").alias("name")))).alias("wanted"))
    return wanted.join(offered, "wanted").drop("wanted")


def alert_routing(messages: DataFrame, targets: DataFrame) -> DataFrame:
    """Per message: sorted selected target names and how the selection was made."""
    m = unique_messages(messages)
    pairs = routed_pairs(messages, targets).groupBy("message_id").agg(
        F.array_sort(F.collect_set("target_name")).alias("targets"))
    configured = _targets(targets).agg(F.count("*").alias("n_targets")).withColumn("_k", F.lit(1))
    requested = F.coalesce(F.size("alert_names"), F.lit(0)) > 0
    j = (m.withColumn("_k", F.lit(1)).join(configured, "_k", "left")
         .join(pairs, "message_id", "left"))
    any_selected = F.coalesce(F.size("targets"), F.lit(0)) > 0
    selection = (F.when(any_selected & requested, "matched_named_targets")
                 .when(any_selected, "all_enabled_targets")
                 .when(requested, "no_matching_named_targets")
                 .when(F.coalesce(F.col("n_targets"), F.lit(0)) == 0, "no_configured_targets")
                 .otherwise("no_selected_targets"))
    return j.select("message_id", F.coalesce("targets", F.array().cast("array<string>")).alias("targets"),
                    selection.alias("selection"))


def push_downs(messages: DataFrame, targets: DataFrame) -> DataFrame:
    """Down alerts per push target, with the start of the suppression window that ends at each."""
    minutes = F.coalesce("suppress_window_minutes", F.lit(DEFAULT_SUPPRESS_MINUTES))
    return (routed_pairs(messages.where(F.col("status") == "down"), targets, ["monitor_id", "occurred_at"])
            .where(F.col("provider") == "ntfy")
            .select("target_name", "message_id", "monitor_id", "occurred_at",
                    (F.col("occurred_at") - F.make_dt_interval(mins=minutes)).alias("window_start")))


def alert_suppression(messages: DataFrame, targets: DataFrame) -> DataFrame:
    """Down alerts per push target: suppressed when the previous down to that target was within the window."""
    downs = push_downs(messages, targets)
    w = Window.partitionBy("target_name", "monitor_id").orderBy("occurred_at", "message_id")
    prev = F.lag("occurred_at").over(w)
    suppressed = F.coalesce(prev > F.col("window_start"), F.lit(False))
    return downs.select("target_name", "message_id", "monitor_id", "occurred_at", suppressed.alias("suppressed"))


def delivery_status(attempts: DataFrame) -> DataFrame:
    """Per (message, target): whether any attempt was delivered."""
    return attempts.groupBy("message_id", "target_name").agg(
        F.max(F.coalesce("delivered", F.lit(False))).alias("delivered"))


def delivery_outcomes(attempts: DataFrame) -> DataFrame:
    """Per message: targets delivered, targets never delivered (sorted), acknowledged."""
    d = delivery_status(attempts)
    return (d.groupBy("message_id")
            .agg(F.count_if("delivered").alias("delivered_targets"),
                 F.array_sort(F.collect_list(F.when(~F.col("delivered"), F.col("target_name")))).alias("failed_targets"))
            .withColumn("acked", F.col("delivered_targets") > 0))


def _datetime(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def alert_text(status: Column, scope: Column) -> Column:
    """'{time} UTC: {name} {status}, {scope} scope; regions {regions}; {reason}', leaving out what is empty."""
    reason = F.coalesce("reason", F.lit(""))
    return F.concat(
        _datetime(F.col("occurred_at")), F.lit(" UTC: "), F.coalesce("name", F.lit("")), F.lit(" "), status,
        F.when(F.coalesce(scope, F.lit("")).isin("", "healthy"), "").otherwise(F.concat(F.lit(", "), scope, F.lit(" scope"))),
        F.when(F.coalesce(F.size("affected_regions"), F.lit(0)) > 0,
               F.concat(F.lit("; regions "), F.array_join("affected_regions", ", "))).otherwise(""),
        F.when(reason != "", F.concat(F.lit("; "), reason)).otherwise(""))


def provider_payloads(messages: DataFrame, targets: DataFrame) -> DataFrame:
    """Body (and push headers) of every routed (message, target) in the target provider's format."""
    m = presentation(unique_messages(messages))
    m = m.withColumn("dedup_key", dedup_key(m))
    s = display_status(F.col("status"))
    text = alert_text(s, F.col("scope"))
    chat = F.when(F.col("icon") == "", F.concat(F.col("title"), F.lit("\n"), text)).otherwise(
        F.concat(F.col("icon"), F.lit(" "), F.col("title"), F.lit("\n"), text))
    generic = F.to_json(F.struct(
        text.alias("message"), text.alias("text"),
        F.concat(F.coalesce("name", F.lit("")), F.lit(" is "), s).alias("title"),
        F.coalesce("reason", F.lit("")).alias("description"), F.col("state").alias("status"), F.col("dedup_key").alias("deduplication_key"),
        F.struct(F.col("monitor_id").alias("monitor_id"), s.alias("status"), F.col("name").alias("name"),
                 F.col("affected_regions").alias("affected_regions"),
                 rfc3339(F.col("occurred_at")).alias("occurred_at")).alias("metadata")))
    body = (F.when(F.col("provider") == "slack", F.to_json(F.struct(chat.alias("text"))))
            .when(F.col("provider") == "discord", F.to_json(F.struct(chat.alias("content"))))
            .when(F.col("provider") == "teams", F.to_json(F.struct(F.col("title").alias("summary"), chat.alias("text"))))
            .when(F.col("provider") == "ntfy", text)
            .otherwise(generic))
    ntfy_title = F.when(F.coalesce(F.col("name"), F.lit("")) == "", F.trim(F.col("title"))).otherwise(F.col("name"))
    headers = F.when(F.col("provider") == "ntfy", F.create_map(
        F.lit("Title"), ntfy_title, F.lit("Priority"), F.col("priority"), F.lit("Tags"), F.array_join("tags", ",")))
    return (m.join(routed_pairs(messages, targets), "message_id")
            .select("message_id", "target_name", "provider", "url", body.alias("body"), headers.alias("headers")))


# Reference SQL (DuckDB) of the alert-side queries.
ALERT_DEDUP_KEY_SQL = """
WITH m AS (SELECT * FROM alert_messages QUALIFY row_number() OVER (PARTITION BY message_id) = 1)
SELECT message_id, CASE WHEN coalesce(incident_id, '') <> '' THEN sha256(incident_id)
  ELSE sha256(monitor_id || '|' || status || '|' || scope || '|'
              || array_to_string(list_sort(coalesce(affected_regions, [])), ',')) END AS dedup_key
FROM m
"""

ALERT_RENDER_SQL = """
WITH m AS (SELECT *, CASE WHEN coalesce(status, '') = '' THEN 'healthy' ELSE lower(status) END AS s
           FROM alert_messages QUALIFY row_number() OVER (PARTITION BY message_id) = 1)
SELECT message_id, '[' || upper(s) || '] ' || coalesce(name, '') AS title,
  CASE s WHEN 'healthy' THEN 'low' WHEN 'down' THEN 'high' ELSE 'default' END AS priority,
  list_concat(CASE s WHEN 'healthy' THEN ['green_square'] WHEN 'degraded' THEN ['yellow_square']
                     WHEN 'down' THEN ['red_square'] ELSE CAST([] AS VARCHAR[]) END,
              coalesce(affected_regions, CAST([] AS VARCHAR[]))) AS tags,
  CASE WHEN s = 'healthy' THEN 'resolved' ELSE 'firing' END AS state
FROM m
"""

ALERT_ROUTING_SQL = """
WITH m AS (SELECT * FROM alert_messages QUALIFY row_number() OVER (PARTITION BY message_id) = 1),
t AS (SELECT trim(name) AS name FROM alert_targets WHERE enabled AND url IS NOT NULL AND trim(url) <> ''),
sel AS (SELECT m.message_id, list_sort(list_distinct(list(t.name))) AS targets
        FROM m JOIN t ON coalesce(len(m.alert_names), 0) = 0 OR list_contains(m.alert_names, t.name)
        WHERE t.name <> '' OR coalesce(len(m.alert_names), 0) = 0
        GROUP BY m.message_id)
SELECT m.message_id, coalesce(sel.targets, CAST([] AS VARCHAR[])) AS targets,
  CASE WHEN coalesce(len(sel.targets), 0) > 0 AND coalesce(len(m.alert_names), 0) > 0 THEN 'matched_named_targets'
       WHEN coalesce(len(sel.targets), 0) > 0 THEN 'all_enabled_targets'
       WHEN coalesce(len(m.alert_names), 0) > 0 THEN 'no_matching_named_targets'
       WHEN (SELECT count(*) FROM t) = 0 THEN 'no_configured_targets' ELSE 'no_selected_targets' END AS selection
FROM m LEFT JOIN sel USING (message_id)
"""

DELIVERY_OUTCOMES_SQL = """
WITH p AS (SELECT message_id, target_name, bool_or(coalesce(delivered, false)) AS ok
           FROM delivery_attempts GROUP BY ALL)
SELECT message_id, count_if(ok) AS delivered_targets,
  coalesce(list_sort(list(target_name) FILTER (WHERE NOT ok)), CAST([] AS VARCHAR[])) AS failed_targets,
  count_if(ok) > 0 AS acked
FROM p GROUP BY message_id
"""

ALERT_SUPPRESSION_SQL = """
WITH m AS (SELECT * FROM alert_messages QUALIFY row_number() OVER (PARTITION BY message_id) = 1),
t AS (SELECT trim(name) AS name, coalesce(suppress_window_minutes, 15) AS w FROM alert_targets
      WHERE enabled AND url IS NOT NULL AND trim(url) <> '' AND provider = 'ntfy'),
d AS (SELECT t.name AS target_name, m.message_id, m.monitor_id, m.occurred_at, t.w
      FROM m JOIN t ON coalesce(len(m.alert_names), 0) = 0 OR list_contains(m.alert_names, t.name)
      WHERE m.status = 'down' AND (t.name <> '' OR coalesce(len(m.alert_names), 0) = 0))
SELECT target_name, message_id, monitor_id, occurred_at,
  coalesce(lag(occurred_at) OVER (PARTITION BY target_name, monitor_id ORDER BY occurred_at, message_id)
           > occurred_at - to_minutes(w), false) AS suppressed
FROM d
"""
