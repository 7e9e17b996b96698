"""Probe history joined with monitor configuration: the monitor success rule.

HTTP monitors succeed when the status code is one of the monitor's
expected codes (the flag the agent sent is ignored); every other type uses
the stored flag, NULL counting as failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.operators.config import monitor_rules


def monitor_ok(effective_type: Column, codes: Column, status_code: Column, success: Column) -> Column:
    """The monitor success rule as a Column."""
    in_codes = F.coalesce(F.array_contains(codes, status_code.cast("int")), F.lit(False))
    return F.when(effective_type == "http", in_codes).otherwise(F.coalesce(success, F.lit(False)))


def with_monitor_rule(history: DataFrame, monitors: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """History rows of configured monitors with ``ok`` added (inner join on monitor_id).

    The monitors side is configuration-sized; Spark broadcasts it while its
    estimated size is under the broadcast threshold.
    """
    rules = monitor_rules(monitors).select("monitor_id", "effective_type", "expected_status_codes", *extra)
    return (history.join(rules, "monitor_id")
            .withColumn("ok", monitor_ok(F.col("effective_type"), F.col("expected_status_codes"),
                                         F.col("status_code"), F.col("success")))
            .drop("effective_type", "expected_status_codes"))


def configured_results(history: DataFrame, monitors: DataFrame) -> DataFrame:
    """Probe history of configured monitors with the stored flag and the monitor rule."""
    return with_monitor_rule(
        history.select("monitor_id", "region", "created_at", "status_code", "latency_ms", "success"), monitors)


def stale_monitors(history: DataFrame, monitors: DataFrame) -> DataFrame:
    """Monitor ids in history that no configuration row names, with row count and last probe."""
    return (history.select("monitor_id", "created_at")
            .join(monitors.select("monitor_id").distinct(), "monitor_id", "left_anti")
            .groupBy("monitor_id").agg(F.count("*").alias("rows"), F.max("created_at").alias("last_seen")))


# Reference SQL (DuckDB) of the monitor success rule: one row per configured
# monitor_id with its effective type and expected codes.
MONITOR_RULES_SQL = """
SELECT monitor_id,
  CASE WHEN type IS NOT NULL AND type <> '' THEN type
       WHEN postgres_dsn <> '' THEN 'postgres' WHEN mysql_dsn <> '' THEN 'mysql'
       WHEN mssql_dsn <> '' THEN 'mssql' WHEN clickhouse_dsn <> '' THEN 'clickhouse'
       WHEN redis_address <> '' THEN 'redis' WHEN icmp_host <> '' THEN 'icmp'
       WHEN tcp_address <> '' THEN 'tcp' ELSE 'http' END AS etype,
  CASE WHEN len(http.expected_status_codes) > 0 THEN http.expected_status_codes
       WHEN len(expected_status_codes) > 0 THEN expected_status_codes ELSE [200] END AS codes
FROM monitors
QUALIFY row_number() OVER (PARTITION BY monitor_id) = 1
"""

# Reference SQL: configured history rows with the monitor rule applied.
CONFIGURED_RESULTS_SQL = f"""
WITH m AS ({MONITOR_RULES_SQL})
SELECT h.monitor_id, h.region, h.created_at, h.status_code, h.latency_ms, h.success,
  CASE WHEN m.etype = 'http' THEN coalesce(list_contains(m.codes, h.status_code), false)
       ELSE coalesce(h.success, false) END AS ok
FROM probe_history h JOIN m USING (monitor_id)
"""

# Reference SQL: history ids no configuration row names.
STALE_MONITORS_SQL = """
SELECT monitor_id, count(*) AS rows, max(created_at) AS last_seen
FROM probe_history WHERE monitor_id NOT IN (SELECT monitor_id FROM monitors)
GROUP BY monitor_id
"""
