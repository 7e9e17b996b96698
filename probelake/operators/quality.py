"""Configuration quality checks, reported as violation rows instead of a first error."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.functions import config as cfg
from probelake.functions.text import is_blank, trim_ws
from probelake.operators.config import checker_names


def dq_monitor_targets(monitors: DataFrame) -> DataFrame:
    """(rule, monitor_id, detail=effective type) for monitors that cannot be probed."""
    m = monitors.select(
        "*", cfg.effective_type().alias("etype"), cfg.effective_url().alias("eurl"))
    target = F.lit(None).cast("string")
    for kind, column in cfg.TARGET_OF_TYPE.items():
        target = F.when(F.col("etype") == kind, F.col("eurl" if kind == "http" else column)).otherwise(target)
    cert, key, pw = (F.col("http.client_cert_path"), F.col("http.client_key_path"),
                     F.col("http.client_key_password"))
    supported = F.col("etype").isin(*cfg.SUPPORTED_TYPES)
    checks = [
        ("unsupported_type", ~supported),
        ("missing_target", supported & is_blank(target)),
        ("cert_key_pair", (F.col("etype") == "http") & (is_blank(cert) != is_blank(key))),
        ("password_without_key", (F.col("etype") == "http") & ~is_blank(pw) & is_blank(key)),
    ]
    rules = F.filter(F.array(*[F.when(test, F.lit(rule)) for rule, test in checks]), lambda r: r.isNotNull())
    return m.select(F.explode(rules).alias("rule"), "monitor_id", F.col("etype").alias("detail"))


def dq_checker_refs(monitors: DataFrame, checkers: DataFrame) -> DataFrame:
    """Monitors listing a checker twice or naming an unregistered checker."""
    known = checker_names(checkers).select(F.col("checker_name").alias("checker_name")).distinct()
    refs = (monitors.withColumn("monitor_row", F.monotonically_increasing_id())
            .select("monitor_row", "monitor_id", F.explode("checker_names").alias("checker_name"))
            .groupBy("monitor_row", "monitor_id", "checker_name").agg(F.count("*").alias("n")))
    dup = refs.where(F.col("n") > 1).select(F.lit("duplicate_checker").alias("rule"), "monitor_id", "checker_name")
    unknown = (refs.join(known, "checker_name", "left_anti")
               .select(F.lit("unknown_checker").alias("rule"), "monitor_id", "checker_name"))
    return dup.unionByName(unknown).distinct()


def dq_checkers(checkers: DataFrame) -> DataFrame:
    """Checker registration problems: missing region or key, repeated names or keys."""
    c = checker_names(checkers)
    parts = [
        c.where(F.col("region") == "").select(F.lit("missing_region").alias("rule"), F.col("checker_name").alias("object")),
        c.where(is_blank(F.col("api_key"))).select(F.lit("missing_api_key").alias("rule"), F.col("checker_name").alias("object")),
        c.groupBy("checker_name").count().where(F.col("count") > 1)
         .select(F.lit("duplicate_name").alias("rule"), F.col("checker_name").alias("object")),
        c.where(~is_blank(F.col("api_key"))).groupBy("api_key").count().where(F.col("count") > 1)
         .select(F.lit("duplicate_api_key").alias("rule"), F.col("api_key").alias("object")),
    ]
    return reduce(DataFrame.unionByName, parts)


def dq_alert_names(targets: DataFrame) -> DataFrame:
    """Alert target naming violations across all providers, enabled or not."""
    t = targets.select("provider", trim_ws(F.col("name")).alias("tname"))
    blank = t.where(F.col("tname") == "").select(
        F.lit("blank_name").alias("rule"), F.col("provider").alias("object"), F.lit("").alias("detail"))
    dup = (t.where(F.col("tname").isNotNull()).groupBy("tname").count().where(F.col("count") > 1)
           .select(F.lit("duplicate_name").alias("rule"), F.col("tname").alias("object"),
                   F.col("count").cast("string").alias("detail")))
    return blank.unionByName(dup)


# Reference SQL (DuckDB): registered checker problems.
DQ_CHECKERS_SQL = """
WITH c AS (SELECT *, CASE WHEN name <> '' THEN name ELSE region END AS en FROM checkers)
SELECT 'missing_region' AS rule, en AS object FROM c WHERE region = ''
UNION ALL SELECT 'missing_api_key', en FROM c WHERE coalesce(api_key, '') = ''
UNION ALL SELECT 'duplicate_name', en FROM c GROUP BY en HAVING count(*) > 1
UNION ALL SELECT 'duplicate_api_key', api_key FROM c WHERE coalesce(api_key, '') <> '' GROUP BY api_key HAVING count(*) > 1
"""
