from datetime import date, datetime, timezone

import pytest

from probelake import queries as q
from probelake.operators import results, rollups
from tests.compare import assert_same


def _monitors(spark, rows):
    from probelake.sources.schemas import MONITORS
    full = []
    for monitor_id, mtype, codes in rows:
        http = None if codes is None else (None, None, codes, None, None, None, None, None, None)
        full.append((monitor_id, monitor_id.upper(), None, "1m", mtype, None, "https://x.test", None, None, http,
                     None, None, None, None, None, None, None, [], None))
    return spark.createDataFrame(full, MONITORS)


def _history(spark, rows):
    from probelake.sources.schemas import PROBE_HISTORY
    out = []
    for monitor_id, region, success, status, latency, ts in rows:
        out.append((monitor_id, region, "http", success, None, status, latency) + (None,) * 16 + (ts,))
    return spark.createDataFrame(out, PROBE_HISTORY)


def ts(h, m=0, day=1):
    return datetime(2026, 2, day, h, m, tzinfo=timezone.utc)


def test_daily_aggregate_rounds_half_to_even(spark):
    mons = _monitors(spark, [("m1", "http", [200])])
    rows = [("m1", "us", True, 500 if i >= 8 else 200, 100 * (i + 1), ts(1, i)) for i in range(10)]
    out = rollups.daily_aggregate(_history(spark, rows), mons).collect()
    assert [(r.avg_latency_ms, r.min_latency_ms, r.max_latency_ms, r.success_rate) for r in out] == [(550, 100, 1000, 80)]
    # five more checks of 50 ms: 5750/15 -> 383, 13/15 -> 86.67 -> 87
    rows += [("m1", "us", True, 200, 50, ts(2, i)) for i in range(5)]
    r = rollups.daily_aggregate(_history(spark, rows), mons).collect()[0]
    assert (r.avg_latency_ms, r.min_latency_ms, r.max_latency_ms, r.success_rate) == (383, 50, 1000, 87)
    # 12.5 -> 12 and 99.5 -> 100
    half = [("m1", "us", True, 200, v, ts(3, i)) for i, v in enumerate([12, 13])]
    assert rollups.daily_aggregate(_history(spark, half), mons).collect()[0].avg_latency_ms == 12
    half = [("m1", "us", True, 200, v, ts(3, i)) for i, v in enumerate([99, 100])]
    assert rollups.daily_aggregate(_history(spark, half), mons).collect()[0].avg_latency_ms == 100


def test_rollups_from_sums_equal_those_from_rows(spark):
    mons = _monitors(spark, [("m1", "http", [200]), ("m2", "tcp", None), ("m3", "http", None)])
    rows = [("m1", region, None, 200 + i % 2, v, ts(1, i)) for region in ("us", "eu", None)
            for i, v in enumerate([12, 13, None, -7, 2**31 - 1])]
    rows += [("m2", "us", i > 0, None, None, ts(1, i)) for i in range(3)] + [(None, "us", True, 200, 5, ts(1))]
    rows += [("m3", "us", True, 200, v, t) for v, t in ((1, None), (2, None), (12, ts(2)), (13, ts(2)), (13, ts(2)))]
    history = _history(spark, rows)
    sums = rollups.day_sums(history, mons)
    for build in (rollups.daily_aggregate, rollups.region_daily_aggregate):
        expected = sorted(map(repr, build(history, mons).collect()))
        assert sorted(map(repr, build(history, mons, sums).collect())) == expected and len(expected) > 3


def test_custom_expected_code_and_non_http(spark):
    mons = _monitors(spark, [("teapot", "http", [418]), ("db", "postgres", None), ("blank", "", [])])
    rows = [("teapot", "us", False, 418, 10, ts(1, i)) for i in range(4)]
    rows += [("db", "us", None, 0, 10, ts(1, 0)), ("db", "us", True, 0, 10, ts(1, 1))]
    rows += [("blank", "us", False, 200, 10, ts(1, 0)), ("blank", "us", True, 201, 10, ts(1, 1))]
    rows += [("unknown", "us", True, 200, 10, ts(1, 0))]
    out = {r.monitor_id: r.success_rate for r in rollups.daily_aggregate(_history(spark, rows), mons).collect()}
    assert out == {"teapot": 100, "db": 50, "blank": 50}


def test_region_daily_matches_daily_for_single_region(spark, sf001):
    from pyspark.sql import functions as F
    daily = q.daily_aggregate(spark, sf001)
    region = q.region_daily_aggregate(spark, sf001)
    single = (region.groupBy("monitor_id", "date").agg(F.count("*").alias("n")).where("n = 1")
              .join(region, ["monitor_id", "date"]).drop("n", "region"))
    assert single.count() > 0
    assert single.exceptAll(daily).count() == 0


@pytest.mark.parametrize("name", ["daily_aggregate", "region_daily_aggregate", "configured_results",
                                  "stale_monitors", "dirty_partitions"])
def test_against_reference_sql(spark, sf001, name):
    sql = {
        "daily_aggregate": rollups.DAILY_AGGREGATE_SQL,
        "region_daily_aggregate": rollups.REGION_DAILY_AGGREGATE_SQL,
        "configured_results": results.CONFIGURED_RESULTS_SQL,
        "stale_monitors": results.STALE_MONITORS_SQL,
        "dirty_partitions": rollups.DIRTY_PARTITIONS_SQL,
    }[name]
    assert_same(getattr(q, name)(spark, sf001), sf001, sql)


def test_history_plus_today_law(spark, sf001):
    combined = q.history_plus_today(spark, sf001)
    full = rollups.history_before(q.daily_aggregate(spark, sf001), date(2026, 3, 1))
    from probelake.params import date_lit
    from pyspark.sql import functions as F
    full = full.where(F.col("date") <= date_lit(date(2026, 2, 28)))
    assert sorted(combined.collect()) == sorted(full.collect())
