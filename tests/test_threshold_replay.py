from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from probelake import queries as q
from probelake.operators import threshold_replay as replay
from probelake.sources.schemas import MONITORS

START = datetime(2026, 2, 1, tzinfo=timezone.utc)


def test_streaks_survive_left_out_healthy_buckets(spark):
    """One of two regions fails in minutes 3-8 and 10-12; between them a bucket is missing, before them all is well."""
    def row(minute, region, ok):
        return ("m", region, START + timedelta(minutes=minute), 0, ok)

    minutes = [m for m in range(14) if m != 9]
    rows = [row(m, r, not (r == "b" and m >= 3 and m < 13)) for m in minutes for r in ("a", "b", "c")]
    history = spark.createDataFrame(rows, "monitor_id string, region string, created_at timestamp, status_code int, success boolean")
    monitors = spark.createDataFrame([("m",)], "monitor_id string").select(
        *[F.col("monitor_id") if f.name == "monitor_id" else F.lit("tcp" if f.name == "type" else None).cast(f.dataType).alias(f.name)
          for f in MONITORS.fields])
    found = {r.degraded_count: (r.changes, r.incidents, r.down_buckets, r.degraded_buckets)
             for r in replay.threshold_replay(history, monitors, (40,), (50,), (3, 5, 10)).collect()}
    assert found == {3: (4, 2, 0, 5), 5: (2, 1, 0, 2), 10: (0, 0, 0, 0)}


def test_history_is_read_once(spark, sf0001):
    plan = q.threshold_replay(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "Relation" in line and "latency_ms" in line]) == 1
