"""Status-page reports on literal rows; all names and times are made up."""

from datetime import datetime, timezone

import pytest

from probelake.operators import reports


def _at(hour):
    return datetime(2026, 2, 28, hour, tzinfo=timezone.utc)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def groups(spark):
    return spark.createDataFrame([("g1", "Shop", ["b", "gone", "a", "b"]), ("g2", "Empty", [])],
                                 "group_id string, name string, monitor_ids array<string>")


@pytest.fixture(scope="module")
def recent(spark):
    return spark.createDataFrame([("a", "Cart"), ("b", "Pay"), ("c", "Mail"), ("new", "No summary")],
                                 "monitor_id string, name string")


@pytest.fixture(scope="module")
def summaries(spark):
    return spark.createDataFrame([("a", 10, 3, {0: 7}), ("b", 21, 1, {}), ("c", 30, 90, {89: 1}), ("gone", 1, 1, {})],
                                 "monitor_id string, latency_ms bigint, monitor_age int, daily_downtime map<int,int>")


@pytest.fixture(scope="module")
def incidents(spark, recent):
    state = spark.createDataFrame(
        [("a", "down", "global", "all regions fail", ["eu", "us"], _at(9)), ("b", "degraded", "local", "eu fails", ["eu"], _at(23))],
        "monitor_id string, status string, scope string, reason string, affected_regions array<string>,"
        " last_transition_at timestamp")
    active = spark.createDataFrame([("a", "i1", "Cart is down", "Cart fails everywhere", _at(9)), ("b", "i2", "Pay", "", _at(8))],
                                   "monitor_id string, incident_id string, auto_title string, auto_body string,"
                                   " started_at timestamp")
    configured = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "monitor_id string")
    return reports.incident_report(recent, state, active, configured)


@pytest.fixture(scope="module")
def services(spark, groups, recent, summaries, incidents):
    history = spark.createDataFrame([("a", _at(10)), ("a", _at(11)), ("b", _at(11))], "monitor_id string, created_at timestamp")
    return reports.service_status(reports.report_entries(groups, recent, summaries), incidents, history)


def test_groups_list_their_recent_monitors_in_order_and_others_stand_alone(groups, recent, summaries):
    report = reports.uptime_report(groups, recent, summaries)
    assert _rows(report, "parent_type", "parent_id", "name", "monitors.id", "monitors.name") == [
        ("group", "g1", "Shop", ["b", "a", "b"], ["Pay", "Cart", "Pay"]),
        ("group", "g2", "Empty", [], []),
        ("single", "c", "Mail", ["c"], ["Mail"])]


def test_incident_report_prefers_the_text_of_the_open_incident(incidents):
    assert _rows(incidents, "monitor_id", "status", "scope", "reason", "affected_regions", "incident_title", "stale") == [
        ("a", "down", "global", "Cart fails everywhere", ["eu", "us"], "Cart is down", False),
        ("b", "degraded", "local", "eu fails", ["eu"], "Pay", False),
        ("c", "healthy", "healthy", "", [], None, False),
        ("new", "healthy", "healthy", "", [], None, True)]


def test_services_show_downtime_of_today_and_their_last_update(services):
    hours = services.selectExpr("*", "hour(last_update) AS hour")
    assert _rows(hours, "parent_id", "group_label", "monitor_id", "status", "today_downtime", "hour") == [
        ("c", "Standalone service", "c", "healthy", 0, None),
        ("g1", "Shop", "a", "down", 7, 11),
        ("g1", "Shop", "b", "degraded", 0, 23), ("g1", "Shop", "b", "degraded", 0, 23)]


def test_a_group_is_as_bad_as_its_worst_member(services):
    columns = ["parent_id", "status", "scope", "latency_ms", "healthy", "degraded", "down"]
    # Latencies 21, 10 and 21 have a mean of 17.33.
    assert _rows(reports.group_rollup(services), *columns) == [("g1", "down", "global", 17, 0, 2, 1)]


def test_day_grid_starts_at_the_age_of_a_monitor(groups, recent, summaries):
    entries = reports.report_entries(groups, recent, summaries)
    grid = reports.retention_grid(entries)
    assert grid.count() == 3 * 90
    assert _rows(grid.where("monitor_id = 'a' AND days_ago < 4"), "days_ago", "no_data", "minutes") == [
        (0, False, 7), (1, False, 0), (2, False, 0), (3, True, None)]
    assert _rows(grid.where("monitor_id = 'c' AND days_ago > 87"), "days_ago", "minutes") == [(88, 0), (89, 1)]
    days = reports.group_day_summary(entries, grid).where("days_ago = 1")
    assert _rows(days, "group_id", "healthy", "no_data") == [("g1", 1, 2)]


def test_regions_of_services_and_their_health(spark, groups, recent, summaries):
    regions = spark.createDataFrame([("a", "us", 5), ("a", "eu", 6), ("c", "eu", 7)],
                                    "monitor_id string, region string, latency_ms bigint")
    listed = reports.service_entries(reports.report_entries(groups, recent, summaries), regions)
    assert _rows(listed.distinct(), "monitor_id", "standalone", "regions") == [
        ("a", False, ["eu", "us"]), ("b", False, []), ("c", True, ["eu"])]
    state = spark.createDataFrame([("a", ["eu"])], "monitor_id string, affected_regions array<string>")
    assert _rows(reports.region_health(regions, state), "monitor_id", "region", "affected") == [
        ("a", "eu", True), ("a", "us", False), ("c", "eu", False)]


def test_certificates_that_expire_soon(spark):
    ends = [("over", datetime(2026, 2, 27, tzinfo=timezone.utc)), ("soon", datetime(2026, 3, 30, 23, tzinfo=timezone.utc)),
            ("later", datetime(2026, 3, 31, tzinfo=timezone.utc)), ("none", None)]
    tls = spark.createDataFrame([(name, (end,)) for name, end in ends], "monitor_id string, tls struct<not_after:timestamp>")
    found = reports.cert_expiry(tls, datetime(2026, 3, 1, tzinfo=timezone.utc))
    assert _rows(found, "monitor_id", "expired", "days_left") == [("over", True, -2), ("soon", False, 29)]
