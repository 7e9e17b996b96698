"""Latency quantiles over weeks and months, from one small sketch per monitor, region and day.

Sketches merge, so a quantile over any span of days needs no probe rows.  The
table lies under ``folder`` as ``latency``, partitioned by UTC day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.operators.results import with_monitor_rule
from probelake.plans import storage
from probelake.session import checkpoint_root

TABLE = "latency"
# Size of a sketch; ranks are then off by about 0.4 % of the rows at most.
SKETCH_SIZE = 800


def refresh(spark: SparkSession, history: DataFrame, monitors: DataFrame, folder: str, days: DataFrame | None = None) -> None:
    """Summarise the successful probes of every day, or renew those of ``days`` (one ``date`` column) after new rows."""
    checkpoint_root(spark)
    dated = history if "date" in history.columns else history.withColumn("date", F.to_date("created_at"))
    if days is not None:
        days = days.select("date").distinct()
        dated = dated.join(days, "date", "left_semi")
    ok = with_monitor_rule(dated.select("monitor_id", "region", "date", "status_code", "success", "latency_ms"), monitors).where("ok")
    summaries = ok.groupBy("monitor_id", "region", "date").agg(
        F.count("*").alias("checks"), F.kll_sketch_agg_bigint(F.col("latency_ms").cast("bigint"), SKETCH_SIZE).alias("sketch"))
    path = storage.table_path(folder, TABLE)
    if days is None:
        storage.write(summaries, path, ["date"])
    else:
        storage.overwrite_partitions(summaries, path, ["date"])


def spans(spark: SparkSession, folder: str) -> DataFrame:
    """``monitor_id, region, span, start_date, checks, p50, p95, p99`` by week and month; region null covers all regions."""
    table = storage.read(spark, storage.table_path(folder, TABLE))
    each = F.array(*[F.struct(F.lit(span).alias("span"), F.trunc("date", span).cast("date").alias("start_date"))
                     for span in ("week", "month")])
    merged = (table.select("monitor_id", "checks", "sketch", F.inline(each), "region")
              .withColumn("region", F.explode(F.array("region", F.lit(None))))
              .groupBy("monitor_id", "region", "span", "start_date")
              .agg(F.sum("checks").alias("checks"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")))
    return merged.select("monitor_id", "region", "span", "start_date", "checks", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int").alias(name)
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))])
