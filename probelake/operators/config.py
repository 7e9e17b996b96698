"""Configuration dimensions: monitors, groups, checkers and alert targets.

These tables are configuration-sized.  Joins against them are left to
Spark's size check (``spark.sql.autoBroadcastJoinThreshold`` statically,
AQE at run time): they are broadcast while small and fall back to a
shuffled join beyond that, so nothing assumes a bound the data may break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.functions import config as cfg
from probelake.functions.text import trim_ws


def effective_type(monitors: DataFrame) -> DataFrame:
    """Probe type per monitors row: explicit, else implied by the target set, else http."""
    return monitors.select("monitor_id", cfg.effective_type().alias("effective_type"))


def effective_http(monitors: DataFrame) -> DataFrame:
    """HTTP settings per monitors row; the nested http block overrides legacy fields."""
    return monitors.select(
        "monitor_id",
        cfg.effective_type().alias("effective_type"),
        cfg.effective_method().alias("method"),
        cfg.effective_url().alias("url"),
        cfg.effective_codes().alias("expected_status_codes"),
        F.coalesce(F.col("http.skip_tls_verify"), F.lit(False)).alias("skip_tls_verify"),
        F.coalesce(F.col("http.timeout_seconds"), F.col("timeout_seconds")).alias("timeout_seconds"),
    )


def effective_alert_names(monitors: DataFrame) -> DataFrame:
    """Alert target list per monitors row: trimmed, blanks dropped, first of repeats kept."""
    return monitors.selectExpr("monitor_id", f"{cfg.clean_names_sql('alert_names')} AS alert_names")


def dim_monitors(monitors: DataFrame) -> DataFrame:
    """The monitor dimension every other job joins with (one row per monitors row)."""
    return monitors.select(
        "monitor_id", "name", "description",
        cfg.effective_type().alias("effective_type"),
        cfg.effective_codes().alias("expected_status_codes"),
        cfg.duration_seconds(F.col("interval")).alias("interval_seconds"),
        F.expr(cfg.clean_names_sql("alert_names")).alias("alert_names"),
        "checker_names",
    )


def monitor_rules(monitors: DataFrame) -> DataFrame:
    """One row per configured monitor_id with what the success rule and reports need.

    A monitor_id configured twice keeps one of its rows.
    """
    return monitors.selectExpr(
        "monitor_id", "name", "description",
        f"{cfg.effective_type_sql()} AS effective_type",
        f"{cfg.effective_codes_sql()} AS expected_status_codes",
        f"{cfg.clean_names_sql('alert_names')} AS alert_names",
    ).dropDuplicates(["monitor_id"])


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Tag each row of a configuration table so repeated keys stay apart."""
    return df.withColumn(name, F.monotonically_increasing_id())


def dim_group_members(groups: DataFrame) -> DataFrame:
    """One row per listed member of every group, with its 0-based display position."""
    return groups.select(
        "group_id", F.col("name").alias("group_name"),
        F.posexplode("monitor_ids").alias("position", "member_id"),
    ).select("group_id", "group_name", F.col("position").cast("int"), "member_id")


def checker_names(checkers: DataFrame) -> DataFrame:
    """Checkers with their effective name: name, or region when the name is empty."""
    return checkers.withColumn(
        "checker_name", F.when(F.col("name") != "", F.col("name")).otherwise(F.col("region")))


def checker_assignment(monitors: DataFrame, checkers: DataFrame) -> DataFrame:
    """(monitor_id, checker_name) per monitors row: every checker when it names none, else the named ones.

    Both sides are turned into an equi-join key (all?, name): a monitor that
    names no checker carries (true, '') and every checker also offers a
    (true, '') key, so no cross product is planned.
    """
    named = F.coalesce(F.size("checker_names") > 0, F.lit(False))
    wanted = with_row_id(monitors, "monitor_row").select(
        "monitor_row", "monitor_id",
        F.explode(F.when(named, F.transform("checker_names", lambda n: F.struct(F.lit(False).alias("all"), n.alias("name"))))
                  .otherwise(F.array(F.struct(F.lit(True).alias("all"), F.lit("").alias("name"))))).alias("k"),
    ).select("monitor_row", "monitor_id", F.col("k.all").alias("all"), F.col("k.name").alias("name"))
    offered = checker_names(checkers).select("checker_name").distinct().select(
        "checker_name",
        F.explode(F.array(F.struct(F.lit(False).alias("all"), F.col("checker_name").alias("name")),
                          F.struct(F.lit(True).alias("all"), F.lit("").alias("name")))).alias("k"),
    ).select("checker_name", F.col("k.all").alias("all"), F.col("k.name").alias("name"))
    pairs = wanted.join(offered, ["all", "name"]).select("monitor_row", "monitor_id", "checker_name").distinct()
    return pairs.drop("monitor_row")


def checker_groups(monitors: DataFrame, groups: DataFrame, checkers: DataFrame) -> DataFrame:
    """Per checker, each group restricted to the members that checker runs (order and repeats kept)."""
    assigned = checker_assignment(monitors, checkers).distinct().withColumnRenamed("monitor_id", "member_id")
    members = with_row_id(groups, "group_row").select(
        "group_row", "group_id", F.posexplode("monitor_ids").alias("position", "member_id"))
    return (members.join(assigned, "member_id")
            .groupBy("checker_name", "group_row", "group_id")
            .agg(F.array_sort(F.collect_list(F.struct("position", "member_id"))).alias("m"))
            .select("checker_name", "group_id", F.col("m.member_id").alias("monitor_ids")))


def enabled_targets(targets: DataFrame) -> DataFrame:
    """Alert targets that can receive alerts: enabled and with a URL; names trimmed."""
    return (targets.where(F.col("enabled") & F.col("url").isNotNull() & (trim_ws(F.col("url")) != ""))
            .select("provider", trim_ws(F.col("name")).alias("name"), "url",
                    "suppress_window_minutes", "digest_interval_minutes"))


def ungrouped_monitors(monitors: DataFrame, groups: DataFrame) -> DataFrame:
    """Configured monitor ids listed in no group."""
    listed = groups.select(F.explode("monitor_ids").alias("monitor_id"))
    return monitors.select("monitor_id").distinct().join(listed, "monitor_id", "left_anti")


def match_checker(requests: DataFrame, checkers: DataFrame) -> DataFrame:
    """Match checker registration requests (request_id, api_key, region, name) to checkers.

    A request matches a checker when key and region are equal and, if the
    request gives a name, it equals the checker's effective name.  Requests
    without a usable key match nothing.  One row per request: the matched
    checker's effective name (the first by name when several match) or NULL.
    """
    chk = checker_names(checkers).select(
        F.col("api_key").alias("c_key"), F.col("region").alias("c_region"), "checker_name")
    cond = ((F.col("api_key") == F.col("c_key")) & (F.col("region") == F.col("c_region"))
            & (F.coalesce(F.col("name"), F.lit("")).isin("") | (F.col("name") == F.col("checker_name"))))
    keyed = requests.where(F.col("api_key").isNotNull() & (F.col("api_key") != ""))
    matched = (keyed.join(chk, cond)
               .groupBy("request_id").agg(F.min("checker_name").alias("matched_checker")))
    return (requests.join(matched, "request_id", "left")
            .select("request_id", "api_key", "region", "name", "matched_checker",
                    F.col("matched_checker").isNotNull().alias("accepted")))


# Reference SQL (DuckDB) of the configuration dimensions.
EFFECTIVE_TYPE_SQL = """
SELECT monitor_id,
  CASE WHEN type IS NOT NULL AND type <> '' THEN type
       WHEN postgres_dsn <> '' THEN 'postgres' WHEN mysql_dsn <> '' THEN 'mysql'
       WHEN mssql_dsn <> '' THEN 'mssql' WHEN clickhouse_dsn <> '' THEN 'clickhouse'
       WHEN redis_address <> '' THEN 'redis' WHEN icmp_host <> '' THEN 'icmp'
       WHEN tcp_address <> '' THEN 'tcp' ELSE 'http' END AS effective_type
FROM monitors
"""

EFFECTIVE_ALERT_NAMES_SQL = """
WITH t AS (SELECT monitor_id, list_filter(list_transform(alert_names, lambda x: trim(x)), lambda x: x <> '') AS n
           FROM monitors),
d AS (SELECT monitor_id, list_filter(n, lambda x, i: list_position(n, x) = i) AS n FROM t)
SELECT monitor_id, CASE WHEN len(n) > 0 THEN n END AS alert_names FROM d
"""

DIM_GROUP_MEMBERS_SQL = """
SELECT group_id, name AS group_name, CAST(generate_subscripts(monitor_ids, 1) - 1 AS INTEGER) AS position,
  unnest(monitor_ids) AS member_id
FROM monitor_groups
"""

ENABLED_TARGETS_SQL = """
SELECT provider, trim(name) AS name, url FROM alert_targets WHERE enabled AND url IS NOT NULL AND trim(url) <> ''
"""

UNGROUPED_MONITORS_SQL = """
SELECT DISTINCT monitor_id FROM monitors
WHERE monitor_id NOT IN (SELECT unnest(monitor_ids) FROM monitor_groups WHERE monitor_ids IS NOT NULL)
"""

CHECKER_ASSIGNMENT_SQL = """
WITH c AS (SELECT DISTINCT CASE WHEN name <> '' THEN name ELSE region END AS checker_name FROM checkers),
m AS (SELECT row_number() OVER () AS monitor_row, * FROM monitors)
SELECT monitor_id, checker_name FROM (
  SELECT DISTINCT m.monitor_row, m.monitor_id, c.checker_name FROM m JOIN c
    ON coalesce(len(m.checker_names), 0) = 0 OR list_contains(m.checker_names, c.checker_name))
"""
