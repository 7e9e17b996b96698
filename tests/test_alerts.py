from datetime import datetime, timedelta, timezone

from probelake.operators import alerts, digests
from probelake.sources.schemas import ALERT_MESSAGES, ALERT_TARGETS, DELIVERY_ATTEMPTS
from probelake.streaming import alerts as alert_stream

T0 = datetime(2026, 2, 1, 12, 0, tzinfo=timezone.utc)


# Made-up alert sequences of one monitor each: (status, minutes after noon) and the action on every
# alert, with digests in between, at a 15-minute suppression window and hourly digests.
SEQUENCES = {
    "repeat-down": ([("down", 0), ("down", 10), ("down", 20), ("down", 40)], ["sent", "suppressed", "suppressed", "sent"]),
    "short-dip": ([("degraded", 0), ("healthy", 5)], ["buffered", "digest", "replaced"]),
    "long-dip": ([("degraded", 0), ("degraded", 10), ("healthy", 70)], ["buffered", "buffered", "digest", "sent"]),
    "two-digests": ([("degraded", 59), ("degraded", 60)], ["buffered", "digest", "buffered", "digest"]),
    "down-discards": ([("degraded", 0), ("down", 5), ("healthy", 6), ("healthy", 7)],
                      ["buffered", "sent", "sent", "suppressed"]),
    "dip-after-down": ([("down", 0), ("degraded", 5), ("healthy", 6)], ["sent", "dropped", "sent"]),
    "first-seen-healthy": ([("healthy", 0), ("healthy", 1)], ["sent", "sent"]),
    "other-status": ([("paused", 0)], ["sent"]),
    "lost-down": ([("down", 0), ("healthy", 5)], ["sent", "suppressed"]),
    "lost-digest": ([("down", 0), ("degraded", 20), ("healthy", 70)], ["sent", "buffered", "digest", "sent"]),
}
# First alerts of these sequences never reach the target; in the other one it is the digest.
LOST = {("lost-down", 0), ("lost-digest", 1)}


def test_push_alert_actions(spark):
    messages, attempts, ids = [], [], {}
    for monitor, (steps, _) in SEQUENCES.items():
        for k, (status, minute) in enumerate(steps):
            mid = ids[monitor, k] = len(messages)
            at = T0 + timedelta(minutes=minute)
            messages.append((mid, monitor, "", monitor, status, "local", "", at, ["eu"], None))
            if (monitor, k) in LOST:
                attempts.append((mid, mid, "pager", at, False, 500, "x"))
    out = digests.alert_digest(spark.createDataFrame(messages, ALERT_MESSAGES), _targets(spark),
                               spark.createDataFrame(attempts, DELIVERY_ATTEMPTS)).collect()
    for monitor, (_, want) in SEQUENCES.items():
        rows = sorted((r.at, r.action != "digest", r.message_id, r.action) for r in out if r.monitor_id == monitor)
        assert [r[3] for r in rows] == want, monitor


def test_no_digests_without_an_interval(spark):
    target = spark.createDataFrame([("ntfy", "pager", True, "u", None, 0)], ALERT_TARGETS)
    m = _messages(spark, [(1, "", "degraded", "local", 0, ["eu"], None), (2, "", "healthy", "healthy", 5, [], None)])
    out = digests.alert_digest(m, target, spark.createDataFrame([], DELIVERY_ATTEMPTS)).collect()
    assert sorted((r.message_id, r.action) for r in out) == [(1, "dropped"), (2, "suppressed")]


def test_digest_names_regions_and_reasons_once_in_order(spark):
    rows = [(1, "Slow", 0, ["eu", "us"]), (2, "Timeout", 1, ["us", "ap"]), (3, "Slow", 2, ["eu"]), (4, "", 3, None)]
    m = spark.createDataFrame([(i, "shop", "", "Shop", "degraded", "local", why, T0 + timedelta(minutes=k), regions, None)
                               for i, why, k, regions in rows], ALERT_MESSAGES)
    out = digests.alert_digest(m, _targets(spark), spark.createDataFrame([], DELIVERY_ATTEMPTS))
    (digest,) = out.where("action = 'digest'").collect()
    assert digest.text == "Shop: degraded from 2026-02-01 12:00 UTC, 4 alert(s); in eu, us, ap; Slow / Timeout"
    assert out.where("action = 'digest' AND at = TIMESTAMP '2026-02-01 13:00:00Z'").count() == 1


def test_dispatch_retries_only_what_nobody_got(spark):
    m = _messages(spark, [(1, "", "down", "local", 0, ["eu"], ["ops"]), (2, "", "down", "local", 1, ["eu"], ["ops", "Ops"]),
                          (3, "", "degraded", "local", 2, ["eu"], ["pager"]), (4, "", "down", "local", 3, ["eu"], ["nobody"])])
    tries = spark.createDataFrame([(1, 1, "ops", T0, False, 500, "x"), (2, 2, "ops", T0, False, 500, "x"),
                                   (3, 2, "Ops", T0, True, 200, None)], DELIVERY_ATTEMPTS)
    out = digests.alert_dispatch(m, _targets(spark), tries).collect()
    assert {(r.message_id, r.message_outcome) for r in out} == {(1, "retry"), (2, "ack"), (3, "ack"), (4, "ack")}
    assert [(r.target_name, r.action) for r in out if r.message_id == 4] == [(None, "no_target")]


def test_streamed_decisions_keep_late_and_redelivered_alerts_once(spark, tmp_path):
    path = str(tmp_path / "decisions")
    first = _messages(spark, [(5, "", "down", "local", 5000, ["eu"], None)])
    late = _messages(spark, [(5, "", "down", "local", 5000, ["eu"], None), (1, "", "down", "local", 0, ["eu"], None),
                             (2, "", "down", "local", 10, ["eu"], None), (6, "", "down", "local", 5010, ["eu"], None)])
    for batch in (first, late, late):
        alert_stream.decide(batch, _targets(spark), path)
    out = sorted((r.message_id, r.suppressed) for r in alert_stream.decisions(spark, path).collect())
    assert out == [(1, False), (2, True), (5, False), (6, True)]


def _targets(spark):
    return spark.createDataFrame([
        ("webhook", "ops", True, "https://h.test/ops", None, None),
        ("slack", "Ops", True, "https://h.test/Ops", None, None),
        ("ntfy", " pager ", True, "https://h.test/pager", None, 60),
        ("discord", "off", False, "https://h.test/off", None, None),
        ("teams", "nourl", True, " ", None, None),
    ], ALERT_TARGETS)


def _messages(spark, rows):
    data = [(m, "shop", inc, "Shop", st, sc, "why", T0 + timedelta(minutes=k), regions, names)
            for m, inc, st, sc, k, regions, names in rows]
    return spark.createDataFrame(data, ALERT_MESSAGES)


def test_routing_labels(spark):
    rows = [
        (1, "", "down", "local", 0, ["eu"], None),
        (2, "", "down", "local", 1, ["eu"], ["ops"]),
        (3, "", "down", "local", 2, ["eu"], ["", ""]),
        (4, "", "down", "local", 3, ["eu"], ["nobody"]),
        (5, "", "down", "local", 4, ["eu"], ["OPS", "pager", "Ops"]),
        (5, "", "down", "local", 4, ["eu"], ["OPS", "pager", "Ops"]),  # a redelivered copy
    ]
    out = {r.message_id: (r.targets, r.selection)
           for r in alerts.alert_routing(_messages(spark, rows), _targets(spark)).collect()}
    assert out == {
        1: (["Ops", "ops", "pager"], "all_enabled_targets"),
        2: (["ops"], "matched_named_targets"),
        3: ([], "no_matching_named_targets"),
        4: ([], "no_matching_named_targets"),
        5: (["Ops", "pager"], "matched_named_targets"),
    }
    none = spark.createDataFrame([], ALERT_TARGETS)
    assert {r.selection for r in alerts.alert_routing(_messages(spark, rows[:1]), none).collect()} == {
        "no_configured_targets"}


def test_dedup_key_and_render(spark):
    import hashlib
    rows = [(1, "inc-1", "down", "global", 0, ["us", "eu"], None), (2, "", "down", "global", 0, ["us", "eu"], None),
            (3, "", "", "healthy", 0, None, None), (4, "", "Degraded", "local", 0, ["eu"], None)]
    m = _messages(spark, rows)
    keys = {r.message_id: r.dedup_key for r in alerts.alert_dedup_key(m).collect()}
    assert keys[1] == hashlib.sha256(b"inc-1").hexdigest()
    assert keys[2] == hashlib.sha256(b"shop|down|global|eu,us").hexdigest()
    r = {x.message_id: x for x in alerts.alert_render(m).collect()}
    assert (r[1].title, r[1].priority, r[1].tags, r[1].state) == ("[DOWN] Shop", "high", ["red_square", "us", "eu"], "firing")
    assert (r[3].title, r[3].priority, r[3].tags, r[3].state) == ("[HEALTHY] Shop", "low", ["green_square"], "resolved")
    assert (r[4].priority, r[4].tags) == ("default", ["yellow_square", "eu"])


def test_delivery_outcomes(spark):
    rows = [(1, 10, "a", T0, False, 500, "x"), (2, 10, "a", T0, True, 200, None), (3, 10, "b", T0, False, None, "y"),
            (4, 11, "b", T0, None, None, "z")]
    out = {r.message_id: (r.delivered_targets, r.failed_targets, r.acked)
           for r in alerts.delivery_outcomes(spark.createDataFrame(rows, DELIVERY_ATTEMPTS)).collect()}
    assert out == {10: (1, ["b"], True), 11: (0, ["b"], False)}


def test_suppression_per_target_window(spark):
    rows = [(1, "", "down", "local", 0, ["eu"], None), (2, "", "down", "local", 10, ["eu"], None),
            (3, "", "down", "local", 30, ["eu"], None), (4, "", "healthy", "healthy", 31, [], None)]
    out = {r.message_id: r.suppressed for r in alerts.alert_suppression(_messages(spark, rows), _targets(spark)).collect()}
    assert out == {1: False, 2: True, 3: False}
