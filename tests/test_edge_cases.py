"""Single rules on literal rows that the shipped tables do not show; all names are made up."""

import pytest

from probelake import queries
from probelake.operators import alerts, quality


def test_a_message_without_targets_goes_to_all_whatever_the_ansi_setting(spark):
    messages = spark.createDataFrame([(1, None), (2, []), (3, ["b"])], "message_id bigint, alert_names array<string>")
    targets = spark.createDataFrame([("slack", "a", True, "u", None, None), ("ntfy", "b", True, "u", 5, 0)],
                                    "provider string, name string, enabled boolean, url string,"
                                    " suppress_window_minutes int, digest_interval_minutes int")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            pairs = alerts.routed_pairs(messages, targets).select("message_id", "target_name").collect()
            assert sorted(map(tuple, pairs)) == [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "b")]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_repeated_blank_target_names_are_duplicates_too(spark):
    targets = spark.createDataFrame([("slack", " "), ("ntfy", ""), ("ntfy", "a")], "provider string, name string")
    rows = {(r.rule, r.object, r.detail) for r in quality.dq_alert_names(targets).collect()}
    assert rows == {("blank_name", "slack", ""), ("blank_name", "ntfy", ""), ("duplicate_name", "", "2")}


def test_region_report_of_an_unknown_monitor_is_an_error(spark, sf0001):
    with pytest.raises(ValueError, match="not configured"):
        queries.region_report(spark, sf0001, "no-such-monitor")
