"""Daily roll-ups of probe history and the jobs that keep them current.

Rounding: the mean latency and the success percentage are rounded to the
nearest integer with halves to even (``bround``), the rounding the stored
roll-ups have always used (12.5 -> 12, 99.5 -> 100).

Scale: the monitor join is map-side (broadcast dimension), the aggregation
is partial per task before the shuffle on (monitor, day), so a monitor that
holds a large share of the rows costs one partial row per task and day.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.params import AS_OF, RETENTION_DAYS, date_lit, ts_lit
from probelake.operators.results import CONFIGURED_RESULTS_SQL, with_monitor_rule

DAILY_COLUMNS = ["monitor_id", "date", "avg_latency_ms", "min_latency_ms", "max_latency_ms", "success_rate"]
REGION_DAILY_COLUMNS = ["monitor_id", "region", "date", "avg_latency_ms", "min_latency_ms", "max_latency_ms",
                        "success_rate"]


def _daily_metrics() -> list[Column]:
    return [
        F.bround(F.avg("latency_ms")).cast("int").alias("avg_latency_ms"),
        F.min("latency_ms").alias("min_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.bround(F.count_if(F.col("ok")) * 100.0 / F.count("*")).cast("smallint").alias("success_rate"),
    ]


def rollup_rows(history: DataFrame, monitors: DataFrame) -> DataFrame:
    """The narrow input of the roll-ups: configured rows with ``ok`` and the UTC day."""
    narrow = history.select("monitor_id", "region", "created_at", "status_code", "latency_ms", "success")
    return with_monitor_rule(narrow, monitors).withColumn("date", F.to_date("created_at"))


def day_sums(history: DataFrame, monitors: DataFrame) -> DataFrame:
    """Per (monitor_id, region, UTC day): counts and sums that both roll-ups can be computed from."""
    return rollup_rows(history, monitors).groupBy("monitor_id", "region", "date").agg(
        F.count("*").alias("probes"), F.count_if(F.col("ok")).alias("successes"),
        F.count("latency_ms").alias("latencies"), F.sum("latency_ms").alias("latency_sum"),
        F.min("latency_ms").alias("min_latency_ms"), F.max("latency_ms").alias("max_latency_ms"))


def _metrics_of_sums() -> list[Column]:
    """The metrics of :func:`_daily_metrics` from rows of :func:`day_sums`."""
    return [
        F.bround(F.try_divide(F.sum("latency_sum"), F.sum("latencies"))).cast("int").alias("avg_latency_ms"),
        F.min("min_latency_ms").alias("min_latency_ms"),
        F.max("max_latency_ms").alias("max_latency_ms"),
        F.bround(F.sum("successes") * 100.0 / F.sum("probes")).cast("smallint").alias("success_rate"),
    ]


def _aggregate(history: DataFrame, monitors: DataFrame, sums: DataFrame | None, keys: list[str]) -> DataFrame:
    if sums is None:
        return rollup_rows(history, monitors).groupBy(*keys).agg(*_daily_metrics())
    return sums.groupBy(*keys).agg(*_metrics_of_sums())


def daily_aggregate(history: DataFrame, monitors: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Per (monitor_id, UTC day): rounded mean, min and max latency and rounded success percent.

    With ``sums``, the stored :func:`day_sums` of the same history, the rows are not read again.
    """
    return _aggregate(history, monitors, sums, ["monitor_id", "date"])


def region_daily_aggregate(history: DataFrame, monitors: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Per (monitor_id, region, UTC day): the same metrics as :func:`daily_aggregate`."""
    return _aggregate(history, monitors, sums, ["monitor_id", "region", "date"])


def dirty_partitions(history: DataFrame, as_of: datetime = AS_OF, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Distinct (monitor_id, UTC day) pairs inside the retention window, configured or not."""
    since = F.timestamp_add("DAY", F.lit(-retention_days), ts_lit(as_of))
    return (history.where((F.col("created_at") >= since) & (F.col("created_at") <= ts_lit(as_of)))
            .select("monitor_id", F.to_date("created_at").alias("date")).distinct())


def touched_pairs(new_rows: DataFrame) -> DataFrame:
    """Distinct (monitor_id, day) pairs of newly ingested rows."""
    return new_rows.select("monitor_id", F.to_date("created_at").alias("date")).distinct()


def restrict_to_pairs(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """History rows of the given (monitor_id, date) pairs only.

    The semi join carries the day, so of a history stored by date only the
    days that a pair names are read.
    """
    dated = history if "date" in history.columns else history.withColumn("date", F.to_date("created_at"))
    return dated.join(pairs, ["monitor_id", "date"], "left_semi").drop("date")


def incremental_daily(history: DataFrame, new_rows: DataFrame, monitors: DataFrame,
                      regional: bool = False) -> DataFrame:
    """Roll-up rows of the pairs touched by ``new_rows``, over all their rows (old and new)."""
    pairs = touched_pairs(new_rows)
    rows = restrict_to_pairs(history, pairs).unionByName(new_rows)
    return region_daily_aggregate(rows, monitors) if regional else daily_aggregate(rows, monitors)


def history_before(daily: DataFrame, before: date | datetime = AS_OF) -> DataFrame:
    """Closed days: roll-up rows with date before ``before``."""
    return daily.where(F.col("date") < date_lit(before))


def history_for_date(daily: DataFrame, day: date) -> DataFrame:
    """Roll-up rows of one day."""
    return daily.where(F.col("date") == date_lit(day))


def history_plus_today(history: DataFrame, monitors: DataFrame, today: date) -> DataFrame:
    """Closed days from rows before ``today`` plus a fresh roll-up of ``today`` itself."""
    start = ts_lit(datetime(today.year, today.month, today.day))
    closed = history_before(daily_aggregate(history.where(F.col("created_at") < start), monitors), today)
    live = daily_aggregate(history.where(F.to_date("created_at") == date_lit(today)), monitors)
    return closed.unionByName(live)


# Reference SQL (DuckDB): DOUBLE -> INTEGER casts round half to even there.
DAILY_AGGREGATE_SQL = f"""
WITH r AS ({CONFIGURED_RESULTS_SQL})
SELECT monitor_id, CAST(created_at AS DATE) AS date,
  CAST(avg(latency_ms) AS INTEGER) AS avg_latency_ms,
  min(latency_ms) AS min_latency_ms, max(latency_ms) AS max_latency_ms,
  CAST(count_if(ok) * 100 / count(*) AS SMALLINT) AS success_rate
FROM r GROUP BY ALL
"""

# Reference SQL: the same per probing region.
REGION_DAILY_AGGREGATE_SQL = f"""
WITH r AS ({CONFIGURED_RESULTS_SQL})
SELECT monitor_id, region, CAST(created_at AS DATE) AS date,
  CAST(avg(latency_ms) AS INTEGER) AS avg_latency_ms,
  min(latency_ms) AS min_latency_ms, max(latency_ms) AS max_latency_ms,
  CAST(count_if(ok) * 100 / count(*) AS SMALLINT) AS success_rate
FROM r GROUP BY ALL
"""

# Reference SQL: pairs to re-aggregate at start-up.
DIRTY_PARTITIONS_SQL = """
SELECT DISTINCT monitor_id, CAST(created_at AS DATE) AS date FROM probe_history
WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 90 DAY
  AND created_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""

# Reference SQL: closed days before 2026-03-01, the rows of 2026-02-28, and closed days plus a fresh last day.
HISTORY_BEFORE_SQL = f"SELECT * FROM ({DAILY_AGGREGATE_SQL}) WHERE date < DATE '2026-03-01'"
HISTORY_FOR_DATE_SQL = f"SELECT * FROM ({DAILY_AGGREGATE_SQL}) WHERE date = DATE '2026-02-28'"
HISTORY_PLUS_TODAY_SQL = f"SELECT * FROM ({DAILY_AGGREGATE_SQL}) WHERE date <= DATE '2026-02-28'"
