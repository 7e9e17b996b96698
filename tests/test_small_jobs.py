"""Small jobs on literal rows; monitors, keys and incident texts are made up."""

import json
from datetime import date, datetime, timezone

from probelake.operators import alerts, config, incidents
from probelake.sources.schemas import ALERT_MESSAGES, ALERT_TARGETS, CHECKERS, MONITOR_GROUPS, MONITORS, PROBE_HISTORY

T0 = datetime(2026, 2, 27, 10, 0, tzinfo=timezone.utc)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_checkers_register_by_key_region_and_name(spark):
    known = {"api_key": "made-up-key", "region": "eu", "name": "north"}
    checkers = spark.createDataFrame([tuple(known.get(f.name) for f in CHECKERS)], CHECKERS)
    requests = spark.createDataFrame(
        [(1, "made-up-key", "eu", None), (2, "made-up-key", "eu", "north"), (3, "made-up-key", "eu", "south"),
         (4, "made-up-key", "us", None), (5, "", "eu", None)], "request_id int, api_key string, region string, name string")
    assert _rows(config.match_checker(requests, checkers), "request_id", "matched_checker") == [
        (1, "north"), (2, "north"), (3, None), (4, None), (5, None)]


def test_operator_edits_of_an_incident_stay(spark):
    def texts(*row):
        return spark.createDataFrame([row], "incident_id string, title string, body string, impact string")

    shown = incidents.preserve_manual(texts("i", "Edited", "", "minor"), texts("i", "Old", "Old", "minor"),
                                      texts("i", "New", "New", "major"))
    assert _rows(shown, "incident_id", "title", "body", "impact") == [("i", "Edited", "New", "major")]


def test_checkers_get_the_part_of_each_group_they_run(spark):
    monitors = spark.createDataFrame([{"monitor_id": "all"}, {"monitor_id": "north only", "checker_names": ["north"]}], MONITORS)
    checkers = spark.createDataFrame([{"name": "north", "region": "eu"}, {"name": "", "region": "us"}], CHECKERS)
    groups = spark.createDataFrame([{"group_id": "g", "monitor_ids": ["north only", "all", "gone", "all"]},
                                    {"group_id": "h", "monitor_ids": ["north only"]}], MONITOR_GROUPS)
    assert _rows(config.checker_groups(monitors, groups, checkers), "checker_name", "group_id", "monitor_ids") == [
        ("north", "g", ["north only", "all", "all"]), ("north", "h", ["north only"]), ("us", "g", ["all", "all"])]


def test_every_provider_gets_its_own_format(spark):
    providers = ("slack", "discord", "teams", "ntfy", "webhook")
    targets = spark.createDataFrame([(p, p, True, "https://hooks.example", None, None) for p in providers], ALERT_TARGETS)
    message = {"message_id": 1, "monitor_id": "m", "name": "Shop", "status": "down", "scope": "global", "reason": "no answer",
               "occurred_at": T0, "affected_regions": ["eu"]}
    sent = {r.provider: r for r in alerts.provider_payloads(spark.createDataFrame([message], ALERT_MESSAGES), targets).collect()}
    text = sent["ntfy"].body
    assert "Shop" in text and "no answer" in text and sent["ntfy"].headers == {"Title": "Shop", "Priority": "high", "Tags": "red_square,eu"}
    bodies = {p: json.loads(sent[p].body) for p in providers if p != "ntfy"}
    assert bodies["slack"]["text"] == bodies["discord"]["content"] == bodies["teams"]["text"] and bodies["slack"]["text"].endswith(text)
    assert bodies["webhook"]["metadata"]["occurred_at"] == "2026-02-27T10:00:00Z" and bodies["webhook"]["status"] == "firing"
    assert all(sent[p].headers is None for p in bodies)
