"""What other verdict thresholds would have reported: one replay of the history for a whole grid of settings.

The history is read and put into buckets once.  A bucket in which no region
fails even under the strictest setting is healthy under all of them, so only
the first of such buckets in a row is kept: it ends what came before.  The few
rows left are then judged under every setting.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.operators import incidents as inc
from probelake.operators import verdicts as vd
from probelake.params import DEFAULT_THRESHOLDS, Thresholds

PER_REGION, MULTI_REGION, DEGRADED_COUNT = (20, 40, 60), (34, 50, 67), (3, 5, 10)
SETTING = ("monitor_id", "per_region", "multi_region", "degraded_count")


def _troubled(regions: DataFrame, strictest: int) -> DataFrame:
    """Buckets with a failing region, the bucket after each of them, and the first of each monitor."""
    rate = F.col("failures") / F.col("total")
    failing = F.collect_list(F.when(~(rate < strictest / 100.0), F.struct(rate.alias("rate"), "region")))
    return (regions.groupBy("monitor_id", "bucket_start")
            .agg(F.expr("CAST(count(*) AS INT)").alias("regions_reporting"), failing.alias("failing"))
            .selectExpr("*", "coalesce(lag(size(failing)) OVER (PARTITION BY monitor_id ORDER BY bucket_start), 1) AS before")
            .where("size(failing) > 0 OR before > 0"))


def threshold_replay(history: DataFrame, monitors: DataFrame, per_region: tuple[int, ...] = PER_REGION,
                     multi_region: tuple[int, ...] = MULTI_REGION, degraded_count: tuple[int, ...] = DEGRADED_COUNT,
                     th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per monitor and setting: verdict changes (each is an alert), incidents, down and degraded buckets.

    Every combination of the three thresholds is a setting; ``th`` gives the
    others.  Each monitor with probe rows has a row for every setting.
    """
    troubled = _troubled(vd.region_buckets(vd.verdict_rows(history, monitors), th), min(per_region))
    settings = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(SETTING[1:], setting)])
                         for setting in product(per_region, multi_region, degraded_count)])
    failing = "array_sort(transform(filter(failing, r -> NOT r.rate < per_region / 100.0D), r -> r.region))"
    rollup = (troubled.select("monitor_id", "bucket_start", "regions_reporting", "failing", F.inline(settings))
              .selectExpr("*", f"{failing} AS failing_regions").selectExpr("*", "size(failing_regions) AS regions_failing"))
    verdicts = rollup.selectExpr(*SETTING, "bucket_start", "failing_regions AS affected_regions",
                                 *[f"{sql} AS {name}" for name, sql in vd.verdict_sql("multi_region / 100.0D").items()])
    timeline = inc.with_previous(vd.verdict_timeline(verdicts, th, SETTING, "degraded_count"), SETTING)
    return timeline.groupBy(*SETTING).agg(
        F.count_if("changed").alias("changes"),
        F.count_if(F.expr("changed AND status != 'healthy' AND prev_status = 'healthy'")).alias("incidents"),
        F.count_if(F.col("status") == "down").alias("down_buckets"),
        F.count_if(F.col("status") == "degraded").alias("degraded_buckets"))
