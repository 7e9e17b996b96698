from datetime import date, timedelta, timezone
from probelake.params import AS_OF
from probelake.plans import status_snapshots as snapshots
from probelake.sources.tables import Tables

HOUR = timedelta(hours=1)


def _rows(df):
    return sorted((r.hour.astimezone(timezone.utc), r.healthy, r.degraded, r.down, r.changes) for r in df.collect())


def test_no_history_has_no_hours(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    folder = str(tmp_path / "none")
    snapshots.refresh(spark, t.probe_history.where("false"), t.monitors, folder, AS_OF)
    assert snapshots.status_history(spark, t.monitors, folder, AS_OF).count() == 0
