"""Late probe rows in continuous verdicts; all rows are made up."""

from datetime import datetime, timezone

import pytest

from probelake.sources.schemas import TABLES
from probelake.streaming import verdicts


def _probes(spark, *probes):
    rows = [{"monitor_id": "m", "region": "eu", "probe_type": "http", "status_code": 200 if ok else 500, "success": ok,
             "latency_ms": 5, "created_at": datetime(2026, 2, 1, 10, minute, 5, tzinfo=timezone.utc)}
            for minute, ok in probes]
    return spark.createDataFrame([tuple(row.get(f.name) for f in verdicts.PROBE_HISTORY) for row in rows],
                                 verdicts.PROBE_HISTORY)


@pytest.mark.parametrize("late_minutes, changes, late", [(0, 0, 1), (10, 2, 0)])
def test_a_late_failure_does_not_leave_a_healthy_monitor_down(spark, tmp_path, late_minutes, changes, late):
    folder = str(tmp_path)
    monitors = spark.createDataFrame([("m", *[None] * (len(TABLES["monitors"]) - 1))], TABLES["monitors"])
    for batch, probes in enumerate([[(0, True), (2, True), (3, True), (4, True)], [(1, False), (5, True)]]):
        verdicts.process(spark, _probes(spark, *probes), batch, folder, monitors, late_minutes=late_minutes)
    verdicts.flush(spark, folder, monitors)
    assert [r.status for r in spark.read.parquet(f"{folder}/state/batch_id=2").collect()] == ["healthy"] * (changes > 0)
    assert spark.read.parquet(f"{folder}/alerts").count() == changes
    assert spark.read.parquet(f"{folder}/late_buckets").count() == late
