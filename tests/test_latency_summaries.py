from bisect import bisect_left, bisect_right
from datetime import date, timedelta

from pyspark.sql import functions as F

from probelake import queries as q
from probelake.plans import latency_summaries as summaries
from probelake.sources.tables import Tables


def _expected(spark, base):
    """Sorted latencies of every monitor, region (None: all) and span."""
    found = {}
    rows = q.configured_results(spark, base).where("ok").select("monitor_id", "region", F.to_date("created_at"), "latency_ms")
    for monitor, region, day, latency in rows.collect():
        for span, start in (("week", day - timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            for r in (region, None):
                found.setdefault((monitor, r, span, start), []).append(latency)
    return {key: sorted(values) for key, values in found.items()}


def test_quantiles_lie_within_one_percent_of_their_rank(spark, sf001):
    expected = _expected(spark, sf001)
    rows = {tuple(r)[:4]: r for r in q.latency_spans(spark, sf001).collect()}
    assert rows.keys() == expected.keys()
    for key, values in expected.items():
        n, row = len(values), rows[key]
        assert row.checks == n
        for share, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            low, high = bisect_left(values, value) + 1, bisect_right(values, value)
            assert low <= high and low - max(1, 0.01 * n) <= share * n <= high + max(1, 0.01 * n)


def test_new_rows_renew_only_their_days(spark, sf0001, tmp_path):
    t, folder, day = Tables(spark, sf0001), str(tmp_path), date(2026, 2, 20)
    before = t.probe_history.where(F.to_date("created_at") != F.lit(day))
    summaries.refresh(spark, before, t.monitors, folder)
    table = spark.read.parquet(f"{folder}/latency")
    files = {f for f in table.inputFiles()}
    summaries.refresh(spark, t.probe_history, t.monitors, folder, spark.createDataFrame([(day,)], "date date"))
    assert files < set(spark.read.parquet(f"{folder}/latency").inputFiles())
    checks = {tuple(r)[:4]: r.checks for r in summaries.spans(spark, folder).collect()}
    assert checks == {tuple(r)[:4]: r.checks for r in q.latency_spans(spark, sf0001).collect()}
