from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from probelake import queries
from probelake.operators import service_levels as levels
from probelake.sources.schemas import ALERT_MESSAGES, ALERT_TARGETS, DELIVERY_ATTEMPTS, MONITORS, PROBE_HISTORY

T0 = datetime(2026, 2, 1, 10, 0, tzinfo=timezone.utc)


def _at(minutes):
    return T0 + timedelta(minutes=minutes)


def _monitors(spark, *ids):
    rows = [{"monitor_id": i, "type": "tcp"} for i in ids]
    return spark.createDataFrame(rows, MONITORS)


def test_incident_time_counts_resolved_incidents_only(spark):
    rows = [("m", _at(0), _at(5)), ("m", _at(120), _at(140)), ("m", _at(300), None), ("n", _at(0), None)]
    out = levels.incident_durations(spark.createDataFrame(rows, "monitor_id string, started_at timestamp, resolved_at timestamp"))
    assert {tuple(r) for r in out.collect()} == {("m", date(2026, 2, 1), 3, 1, 1500, 1200), ("n", date(2026, 2, 1), 1, 1, None, None)}


def test_flapping_counts_changes_within_any_hour(spark):
    minutes = [50, 55, 65, 70, 109, 110]  # the last is exactly an hour after the first
    rows = [("m", _at(k), "degraded" if k == 50 else "down", "healthy") for k in minutes]
    changes = spark.createDataFrame(rows, "monitor_id string, changed_at timestamp, status string, prev_status string")
    (row,) = levels.flapping_monitors(changes, n=4).select(
        "peak_changes", "changes", "degraded_changes", F.unix_seconds("peak_start").alias("at")).collect()
    assert tuple(row) == (5, 6, 1, int(_at(50).timestamp()))
    assert levels.flapping_monitors(changes, n=5).count() == 0


def test_latency_is_compared_with_the_seven_days_before(spark):
    day = 24 * 60
    probes = [(0, 100, True), (1, 300, True), (2, 900, False), (8, 200, True), (20, 50, True)]
    rows = [{"monitor_id": "m", "region": "eu", "created_at": _at(d * day), "latency_ms": ms, "success": ok}
            for d, ms, ok in probes]
    out = levels.latency_shift(spark.createDataFrame(rows, PROBE_HISTORY), _monitors(spark, "m")).collect()
    assert {(r.date.day, r.checks, r.baseline_checks, r.median_ms, r.baseline_ms) for r in out} == {
        (2, 1, 1, 300, 100), (9, 1, 1, 200, 300)}
    assert sorted(r.ratio for r in out) == pytest.approx([2 / 3, 3.0])


def test_a_lone_failure_needs_healthy_company(spark):
    rows = [("m", 0, "eu", False), ("m", 0, "us", True), ("m", 1, "eu", False), ("m", 1, "us", False),
            ("m", 2, "eu", False), ("twice", 0, "eu", False), ("twice", 0, "us", True)]
    buckets = spark.createDataFrame([(m, _at(k), r, ok) for m, k, r, ok in rows],
                                    "monitor_id string, bucket_start timestamp, region string, region_ok boolean")
    out = levels.lone_region_failures(buckets, _monitors(spark, "m", "twice", "twice")).collect()
    assert {tuple(r) for r in out} == {("eu", date(2026, 2, 1), 2, 2, 1, 1, 0.5), ("us", date(2026, 2, 1), 2, 1, 0, 0, 0.0)}


def test_delivery_time_is_that_of_the_first_success(spark):
    targets = spark.createDataFrame([("slack", "ops", True, "u", None, None)], ALERT_TARGETS)
    messages = [(i, "m", "", "M", "down", "local", "", _at(0), ["eu"], None) for i in (1, 2, 3, 3)]
    tries = [(1, 1, "ops", _at(1), False, 500, "x"), (2, 1, "ops", _at(2), True, 200, None),
             (3, 1, "ops", _at(3), True, 200, None), (4, 2, "ops", _at(1), False, None, "y"),
             (5, 2, "OPS", _at(1), True, 200, None)]
    (row,) = levels.delivery_delays(spark.createDataFrame(messages, ALERT_MESSAGES), targets,
                                    spark.createDataFrame(tries, DELIVERY_ATTEMPTS)).collect()
    assert tuple(row) == ("ops", date(2026, 2, 1), 3, 1, 1, 1, 2, 120.0, 120.0)


@pytest.mark.parametrize("query", [ queries.latency_shift,
                                   queries.delivery_delays])
def test_reports_run_on_stored_tables(spark, sf0001, query):
    out = query(spark, sf0001)
    assert out.count() == out.distinct().count()
