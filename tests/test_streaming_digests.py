"""Streamed digests against a plain state machine; all alerts are made up for the test."""

import random
import time
from datetime import datetime, timedelta, timezone

from probelake.sources.schemas import ALERT_MESSAGES, ALERT_TARGETS
from probelake.streaming import digests

START = datetime(2026, 2, 28, 12, 0, tzinfo=timezone.utc)
# Name, digest interval and suppression window of the push targets that send digests.
TARGETS = {"slow": (None, None), "fast": (10, 5)}


def target_rows(spark):
    rows = [("ntfy", f" {name} ", True, "https://push.example", window, interval) for name, (interval, window) in TARGETS.items()]
    rows += [("ntfy", "none", True, "https://push.example", None, 0), ("slack", "chat", True, "https://chat.example", None, None),
             ("ntfy", "off", False, "https://push.example", None, 10)]
    return spark.createDataFrame(rows, ALERT_TARGETS)


def made_up_alerts():
    draw, rows, at = random.Random(3), [], START
    for i in range(400):
        at += timedelta(minutes=draw.choice([0, 0, 1, 2, 5, 9, 60]))
        status = draw.choices(["degraded", "down", "healthy"], [6, 1, 2])[0]
        names = draw.choice([None, [], ["fast", ""], ["slow"], ["fast", "slow", "fast"], ["chat"]])
        rows.append((i, draw.choice(["m1", "m2"]), None, "Shop", status, "local", draw.choice(["", "a fails", "b fails"]), at,
                     draw.choice([None, [], ["a"], ["b", "a"]]), names))
        if draw.random() < 0.1:
            rows.append(rows[-1])
    return rows


def plain_digests(alerts):
    found = []
    for target, (interval, window) in TARGETS.items():
        interval, window = timedelta(minutes=interval or 60), timedelta(minutes=window or 15)
        for monitor in ("m1", "m2"):
            buffer, closed, due = [], None, None

            def send(at):
                regions = dict.fromkeys(r for a in buffer for r in a[8] or [])
                issues = dict.fromkeys(a[6] for a in buffer if a[6])
                text = f"Shop has been degraded since {buffer[0][7]:%Y-%m-%d %H:%M:%S}"
                text += f". Regions: {'; '.join(regions)}" * bool(regions) + f". Issues: {'; '.join(issues)}" * bool(issues)
                found.append((target, monitor, buffer[0][0], at, len(buffer), text))
                buffer.clear()

            for alert in sorted({a[0]: a for a in alerts}.values(), key=lambda a: (a[7], a[0])):
                if alert[1] != monitor or alert[9] and target not in alert[9]:
                    continue
                at, status = alert[7], alert[4]
                if buffer and due <= at:
                    send(due)
                if status == "down":
                    buffer.clear()
                    closed = at + window
                elif status == "healthy" and buffer:
                    send(at)
                elif status == "degraded" and not (closed and at < closed):
                    if not buffer:
                        due = datetime.fromtimestamp((at.timestamp() // interval.total_seconds() + 1) * interval.total_seconds(), timezone.utc)
                    buffer.append(alert)
            if buffer:
                send(due)
    return sorted(found)


def test_digests_equal_a_plain_state_machine_for_any_split(spark, tmp_path):
    alerts, targets = made_up_alerts(), target_rows(spark)
    expected = plain_digests(alerts)
    assert len(expected) > 30
    for cuts in ([0, 7, 8, 200, 390, len(alerts)], [0, len(alerts)]):
        folder = str(tmp_path / f"run-{len(cuts)}")
        for number, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            for _ in range(2 if number == 1 else 1):  # one batch runs again after a failure
                digests.process(spark, spark.createDataFrame(alerts[start:stop], ALERT_MESSAGES), number, targets, folder)
        digests.flush(spark, targets, folder)
        got = [(*r[:3], r[3].astimezone(timezone.utc), *r[4:]) for r in digests.sent(spark, folder).collect()]
        assert sorted(got) == expected


def test_a_digest_is_sent_without_a_further_alert(spark, tmp_path):
    source, folder = str(tmp_path / "queue"), str(tmp_path / "tables")
    alert = (1, "m1", None, "Shop", "degraded", "local", "a fails", START, ["a"], ["fast"])
    spark.createDataFrame([alert], ALERT_MESSAGES).write.parquet(source)
    query = digests.start(spark, source, target_rows(spark), folder, str(tmp_path / "checkpoint"), available_now=False, every="1 second")
    try:
        for _ in range(120):
            if found := digests.sent(spark, folder).collect():
                break
            time.sleep(1)
    finally:
        query.stop()
    assert [(r.message_id, r.sent_at.astimezone(timezone.utc)) for r in found] == [(1, START + timedelta(minutes=10))]
