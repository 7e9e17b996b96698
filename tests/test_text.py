from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from probelake import queries
from probelake.functions.text import day_of, shorten
from probelake.operators import reports


def test_text_is_cut_by_characters(spark):
    texts = spark.createDataFrame([("Größe 🙂 x",), ("Größe 🙂",), ("",), (None,)], "t string")
    assert [r[0] for r in texts.select(shorten(F.col("t"), 7)).collect()] == ["Größ...", "Größe 🙂", "", None]
    assert [r[0] for r in texts.select(shorten(F.col("t"), 3)).collect()] == ["Grö", "Grö", "", None]


def test_days_are_read_from_dates_and_times(spark):
    texts = {" 2026-02-01 ": date(2026, 2, 1), "2026-02-01T23:30:00-05:00": date(2026, 2, 1),
             "2026-02-01T00:00:00.123456789Z": date(2026, 2, 1), "2026-02-30": None, "2026-2-1": None,
             "2026-02-01T24:00:00Z": None, "2026-02-01 10:00:00": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", day_of(F.col("t"))).collect()
    assert dict(map(tuple, rows)) == texts


def test_status_page_lines(spark):
    services = spark.createDataFrame(
        [("Shop", "a", "A" * 40, "down", 120, 7), ("Standalone service", "b", "Blog", "healthy", None, 0)],
        "group_label string, monitor_id string, name string, status string, latency_ms bigint, today_downtime bigint")
    report = spark.createDataFrame([("a", "no answer", ["eu", "us"]), ("b", "", [])],
                                   "monitor_id string, reason string, affected_regions array<string>")
    events = spark.createDataFrame([(1, "Blog", "resolved", "", datetime(2026, 2, 1, 9, tzinfo=timezone.utc))],
                                   "rank int, monitor_name string, event_type string, title string, created_at timestamp")
    lines = reports.status_text(services, report, events).orderBy("section", "position").select("line").collect()
    assert [r.line for r in lines] == [
        "DOWN | " + "A" * 29 + "... | Shop | 120 ms | 7 min down today | no answer | eu, us",
        "HEALTHY | Blog | Standalone service", "2026-02-01T09:00:00Z | Blog | resolved"]
