"""Thinning out push alerts: repeat downs, buffered degradations, periodic digests, recovery notices.

What happens to an alert of a (push target, monitor) pair follows from its
neighbours in event order, so every rule is a window expression:

- a *down* is sent unless the previous down lies inside the suppression window;
- a *degraded* alert is dropped inside that window or when the target takes no
  digests, else held back.  Held alerts share a digest when no down or healthy
  alert and no digest time (a multiple of the interval since 1970-01-01 UTC)
  lies between them;
- a digest goes out at its digest time, or in place of the healthy alert that
  comes first.  A down that comes first discards it;
- another *healthy* alert is sent when the monitor had no unhealthy alert
  before, or when an unhealthy notice was delivered since the last recovery;
- alerts of any other status are sent.

Windows run over verdict changes, not probes, and spill to disk.  A digest
gathers the alerts of one monitor within one digest interval.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.operators.alerts import (DEFAULT_SUPPRESS_MINUTES, delivery_status, provider_payloads, routed_pairs,
                                        unique_messages)
from probelake.params import AS_OF, ts_lit

PAIR = ["target_name", "monitor_id"]
DEFAULT_DIGEST_MINUTES = 60
ACTION_COLUMNS = [*PAIR, "message_id", "action", "status", "at", "text"]


def push_alerts(messages: DataFrame, targets: DataFrame, attempts: DataFrame) -> DataFrame:
    """Alerts routed to push targets with the target's settings and whether a send of them arrives.

    A send arrives when the delivery log has a delivered attempt for that
    message and target, or no attempt at all.
    """
    carried = ["monitor_id", "name", "status", "reason", "occurred_at", "affected_regions"]
    return (routed_pairs(messages, targets, carried).where(F.col("provider") == "ntfy")
            .join(delivery_status(attempts), ["message_id", "target_name"], "left")
            .select("target_name", "message_id", *carried, F.coalesce("delivered", F.lit(True)).alias("arrives"),
                    F.coalesce("suppress_window_minutes", F.lit(DEFAULT_SUPPRESS_MINUTES)).alias("window_minutes"),
                    F.coalesce("digest_interval_minutes", F.lit(0)).alias("digest_minutes")))


def classify(alerts: DataFrame) -> DataFrame:
    """Every alert with its ``action`` and the digest (``stretch``, ``slot``) it belongs to."""
    earlier = (Window.partitionBy(*PAIR).orderBy("occurred_at", "message_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    digest = Window.partitionBy(*PAIR, "stretch", "slot")
    is_down, is_healthy = F.col("status") == "down", F.col("status") == "healthy"
    first_held = F.min_by(F.when(F.col("held"), F.col("arrives")),
                          F.when(F.col("held"), F.struct("occurred_at", "message_id"))).over(digest)
    placed = (alerts
              .withColumn("last_down", F.max(F.when(is_down, F.col("occurred_at"))).over(earlier))
              .withColumn("quiet", F.coalesce(
                  F.col("last_down") > F.col("occurred_at") - F.make_dt_interval(mins=F.col("window_minutes")),
                  F.lit(False)))
              .withColumn("held", F.coalesce((F.col("status") == "degraded") & (F.col("digest_minutes") > 0)
                                             & ~F.col("quiet"), F.lit(False)))
              .withColumn("stretch", F.coalesce(F.count_if(is_down | is_healthy).over(earlier), F.lit(0)))
              .withColumn("slot", F.when(F.col("digest_minutes") > 0, F.expr(
                  "unix_micros(occurred_at) div (digest_minutes * 60000000L)")))
              .withColumn("known", F.coalesce(
                  F.count_if(F.col("status").isin("down", "degraded")).over(earlier) > 0, F.lit(False))))
    # A stretch ends with the down or healthy alert that closes it, so that alert sees the digest it meets.
    met = (placed
           .withColumn("meets_digest", F.max("held").over(digest))
           .withColumn("discarded", F.coalesce(F.max(is_down).over(digest), F.lit(False)))
           .withColumn("digest_arrives", first_held))
    # True after a delivered unhealthy notice, false after a recovery; alerts that change neither give no value.
    notice = (F.when(is_down & ~F.col("quiet") & F.col("arrives"), True)
              .when(F.col("held") & ~F.col("discarded") & F.col("digest_arrives"), True)
              .when(is_healthy & ~F.col("meets_digest") & F.col("arrives"), False))
    noticed = F.coalesce(F.last(F.col("notice"), ignorenulls=True).over(earlier), F.lit(False))
    action = (F.when(is_down, F.when(F.col("quiet"), "suppressed").otherwise("sent"))
              .when(F.col("status") == "degraded", F.when(F.col("held"), "buffered").otherwise("dropped"))
              .when(is_healthy & F.col("meets_digest"), "replaced")
              .when(is_healthy & F.col("known") & ~F.col("noticed"), "suppressed")
              .otherwise("sent"))
    return met.withColumn("notice", notice).withColumn("noticed", noticed).withColumn("action", action)


def gathered(classified: DataFrame) -> DataFrame:
    """One row per digest: its held ``alerts`` in order, their distinct ``regions`` and ``reasons``, and when it goes out (``at``)."""
    held = F.array_sort(F.collect_list(F.when(F.col("held"), F.struct(
        "occurred_at", "message_id", "name", "reason", "affected_regions"))))
    groups = (classified.where("(held OR status IN ('down', 'healthy')) AND slot IS NOT NULL")
              .groupBy(*PAIR, "stretch", "slot", "digest_minutes")
              .agg(held.alias("alerts"), F.max(F.col("status") == "down").alias("discarded"),
                   F.max(F.when(F.col("status") == "healthy", F.col("occurred_at"))).alias("recovered_at"))
              .where((F.size("alerts") > 0) & ~F.col("discarded")))
    due = F.expr("timestamp_micros((slot + 1) * digest_minutes * 60000000L)")
    regions = F.array_distinct(F.flatten(F.transform("alerts", lambda a: F.coalesce(
        a["affected_regions"], F.array().cast("array<string>")))))
    reasons = F.array_distinct(F.filter(F.transform("alerts", lambda a: a["reason"]), lambda r: r != ""))
    return groups.select(*PAIR, "alerts", regions.alias("regions"), reasons.alias("reasons"),
                         F.coalesce("recovered_at", due).alias("at"))


def digests(classified: DataFrame, until: datetime) -> DataFrame:
    """One row per digest sent by ``until``, under the id of its first alert."""
    first = F.col("alerts")[0]
    text = F.concat(
        F.coalesce(first["name"], F.lit("")), F.lit(": degraded from "),
        F.date_format(first["occurred_at"], "yyyy-MM-dd HH:mm"), F.lit(" UTC, "),
        F.size("alerts").cast("string"), F.lit(" alert(s)"),
        F.when(F.size("regions") > 0, F.concat(F.lit("; in "), F.array_join("regions", ", "))).otherwise(""),
        F.when(F.size("reasons") > 0, F.concat(F.lit("; "), F.array_join("reasons", " / "))).otherwise(""))
    return (gathered(classified).where(F.col("at") <= ts_lit(until))
            .select(*PAIR, first["message_id"].alias("message_id"), F.lit("digest").alias("action"),
                    F.lit("healthy").alias("status"), "at", text.alias("text")))


def degraded_digests(messages: DataFrame, targets: DataFrame) -> DataFrame:
    """``target_name, monitor_id, message_id, sent_at, alerts, reason`` of every digest that ``messages`` lead to.

    Push targets without an interval get one digest an hour; an interval of 0 means none.
    """
    carried = ["monitor_id", "name", "status", "reason", "occurred_at", "affected_regions"]
    alerts = (routed_pairs(messages, targets, carried).where(F.col("provider") == "ntfy")
              .select("target_name", "message_id", *carried, F.lit(True).alias("arrives"),
                      F.coalesce("suppress_window_minutes", F.lit(DEFAULT_SUPPRESS_MINUTES)).alias("window_minutes"),
                      F.coalesce("digest_interval_minutes", F.lit(DEFAULT_DIGEST_MINUTES)).alias("digest_minutes"))
              .where("digest_minutes > 0"))
    first = F.col("alerts")[0]
    regions = F.filter("regions", lambda r: r.isNotNull())
    reason = F.concat(
        F.coalesce(first["name"], F.lit("")), F.lit(" has been degraded since "),
        F.date_format(first["occurred_at"], "yyyy-MM-dd HH:mm:ss"),
        F.when(F.size(regions) > 0, F.concat(F.lit(". Regions: "), F.array_join(regions, "; "))).otherwise(""),
        F.when(F.size("reasons") > 0, F.concat(F.lit(". Issues: "), F.array_join("reasons", "; "))).otherwise(""))
    return gathered(classify(alerts)).select(
        *PAIR, first["message_id"].alias("message_id"), F.col("at").alias("sent_at"),
        F.size("alerts").cast("bigint").alias("alerts"), reason.alias("reason"))


def alert_digest(messages: DataFrame, targets: DataFrame, attempts: DataFrame, until: datetime = AS_OF) -> DataFrame:
    """What each push target is sent: one row per routed alert with its action, one per digest."""
    classified = classify(push_alerts(messages, targets, attempts))
    alerts = classified.select(*PAIR, "message_id", "action", "status", F.col("occurred_at").alias("at"),
                               F.col("reason").alias("text"))
    return alerts.unionByName(digests(classified, until))


def alert_dispatch(messages: DataFrame, targets: DataFrame, attempts: DataFrame, until: datetime = AS_OF) -> DataFrame:
    """Route every message, thin out push alerts, render and send, and decide whether to take it again.

    One row per action on a (message, target), and one without a target for
    a message that nobody receives.  A message is retried only when every
    target was sent it and none got it; alerts held back or suppressed on
    purpose count as handled.
    """
    payloads = provider_payloads(messages, targets).select("message_id", "target_name", "provider", "body")
    push = (alert_digest(messages, targets, attempts, until)
            .select("message_id", "target_name", F.lit("ntfy").alias("provider"), "action", "text"))
    actions = (payloads.join(push, ["message_id", "target_name", "provider"], "left")
               .withColumn("action", F.coalesce("action", F.lit("sent")))
               .withColumn("body", F.when(F.col("action") == "digest", F.col("text")).otherwise(F.col("body")))
               .join(delivery_status(attempts), ["message_id", "target_name"], "left")
               .withColumn("delivered", F.when(F.col("action").isin("sent", "digest"),
                                               F.coalesce("delivered", F.lit(True)))))
    rows = (unique_messages(messages).select("message_id").join(actions, "message_id", "left")
            .withColumn("action", F.coalesce("action", F.lit("no_target"))))
    handled = F.max(F.coalesce("delivered", F.lit(True))).over(Window.partitionBy("message_id"))
    return rows.select("message_id", "target_name", "provider", "action", "body", "delivered",
                       F.when(handled, "ack").otherwise("retry").alias("message_outcome"))
