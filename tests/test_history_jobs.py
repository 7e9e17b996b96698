import math
from datetime import date, datetime, timezone

from pyspark.sql import functions as F
from probelake.plans import repairs, storage
from probelake.sources.schemas import PROBE_HISTORY_PARTITIONED


def _brute_force_runs(interval_s: int, day: date) -> int:
    start = int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp())
    if interval_s <= 60:
        return 1440
    return sum(1 for m in range(1440) if (start + 60 * m) % interval_s == 0)


def test_a_repair_does_not_shuffle_the_history(spark, sf0001, tmp_path):
    table = str(tmp_path / "history")
    rows = spark.read.parquet(f"{sf0001}/probe_history.parquet").withColumn("date", F.to_date("created_at"))
    rows.write.partitionBy("date").parquet(table)
    rewritten = repairs.rows_to_rewrite(spark.read.schema(PROBE_HISTORY_PARTITIONED).parquet(table), "probe_type")
    plan = rewritten._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_repair_writes_its_days_once(spark, sf0001, tmp_path, monkeypatch):
    table, written = str(tmp_path / "history"), []
    rows = spark.read.parquet(f"{sf0001}/probe_history.parquet").withColumn("date", F.to_date("created_at"))
    rows.write.partitionBy("date").parquet(table)
    write = storage.write
    monkeypatch.setattr(storage, "write", lambda df, path, *more, **named: (written.append(path), write(df, path, *more, **named)))
    assert repairs.repair_in_place(spark, table, "probe_type").count() == rows.count()
    assert written == [f"{table}/_repairs/probe_type"]
