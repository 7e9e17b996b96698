"""Stored snapshots of every monitor's state, and the status of all services at past hours read from them.

Tables under ``folder``:

- ``snapshots``  by UTC day: each monitor's last bucket before the day began
- ``changes``    by UTC day: verdict changes
- ``beginning``  when the history begins

A refresh starts from the newest snapshot and reads the history from that day on.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.operators import verdicts as vd
from probelake.operators.continued_timeline import CURSOR, changes_in, continued, last_buckets
from probelake.params import DEFAULT_THRESHOLDS, RETENTION_DAYS, Thresholds, date_lit, ts_lit
from probelake.plans import storage
from probelake.session import checkpoint_root

SNAPSHOT = T.StructType([*CURSOR.fields, T.StructField("date", T.DateType())])
CHANGE = T.StructType([
    T.StructField("monitor_id", T.StringType()), T.StructField("changed_at", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("prev_status", T.StringType()), T.StructField("date", T.DateType()),
])


def _table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    path = storage.table_path(folder, name)
    return storage.read(spark, path, schema) if storage.exists_any(spark, path) else spark.createDataFrame([], schema)


def refresh(spark: SparkSession, history: DataFrame, monitors: DataFrame, folder: str, until: datetime,
            renew_from: date | None = None, th: Thresholds = DEFAULT_THRESHOLDS) -> date | None:
    """Bring the tables up to ``until``; returns the day from which the history was read, None for all of it.

    Rows that came in late for days before the newest snapshot count after a refresh with
    ``renew_from`` set to the first of these days.
    """
    checkpoint_root(spark)
    stored = _table(spark, folder, "snapshots", SNAPSHOT)
    usable = stored if renew_from is None else stored.where(F.col("date") <= date_lit(renew_from))
    since = usable.agg(F.max("date")).first()[0]
    rows = history.where(F.col("created_at") < ts_lit(until))
    if since is None:
        begins = rows.agg(F.min("created_at").alias("at"))
        storage.write(begins, storage.table_path(folder, "beginning"))
        cursor = spark.createDataFrame([], CURSOR)
    else:
        rows = rows.where(F.col("created_at") >= F.lit(since).cast("timestamp"))
        rows = rows.where(F.col("date") >= date_lit(since)) if "date" in history.columns else rows
        cursor = stored.where(F.col("date") == date_lit(since)).drop("date")
    verdicts = vd.bucket_verdict(vd.bucket_rollup(vd.region_buckets(vd.verdict_rows(rows, monitors), th)), th)
    timeline = continued(verdicts, cursor, th).checkpoint()
    changes = changes_in(timeline).select(*CHANGE.fieldNames()[:-1], F.to_date("changed_at").alias("date"))
    storage.overwrite_partitions(changes, storage.table_path(folder, "changes"), ["date"])

    # The last bucket of a day stands in the snapshots of all days up to the monitor's next bucket.
    ends = last_buckets(timeline.withColumn("day", F.to_date("bucket_start")), ("monitor_id", "day")).unionByName(
        cursor.join(timeline.select("monitor_id").distinct(), "monitor_id", "left_anti").withColumn("day", F.to_date("bucket_start")))
    following = F.coalesce(F.lead("day").over(Window.partitionBy("monitor_id").orderBy("day")), date_lit(until))
    first = F.col("day") + 1 if since is None else F.greatest(F.col("day") + 1, date_lit(since + timedelta(days=1)))
    snapshots = (ends.withColumn("next", following).where(first <= F.col("next"))
                 .withColumn("date", F.explode(F.sequence(first, F.col("next")))).drop("day", "next"))
    storage.overwrite_partitions(snapshots.select(*SNAPSHOT.fieldNames()).checkpoint(), storage.table_path(folder, "snapshots"), ["date"])
    return since


def status_history(spark: SparkSession, monitors: DataFrame, folder: str, as_of: datetime,
                   days: int = RETENTION_DAYS) -> DataFrame:
    """Healthy, degraded and down monitors at every whole hour up to ``as_of``, and the changes in the hour before.

    Each day starts from its snapshot; changes of the day are added to it.
    Monitors without a snapshot are healthy; those configured twice are left out.
    """
    once = monitors.groupBy("monitor_id").count().where("count = 1").select("monitor_id")
    begins = storage.read(spark, storage.table_path(folder, "beginning")).first()["at"]
    one_hour = F.expr("INTERVAL 1 HOUR")
    first = F.date_trunc("hour", F.greatest(F.lit(begins), ts_lit(as_of - timedelta(days=days, microseconds=1)))) + one_hour
    hours = (spark.range(0 if begins is None else days * 24 + 1)
             .select((first + F.col("id") * one_hour).alias("hour")).where(F.col("hour") <= ts_lit(as_of)))
    base = (_table(spark, folder, "snapshots", SNAPSHOT).join(once, "monitor_id", "left_semi").groupBy("date")
            .agg(F.expr("count_if(status = 'degraded') AS degraded_0"), F.expr("count_if(status = 'down') AS down_0")))
    moved = (_table(spark, folder, "changes", CHANGE).join(once, "monitor_id", "left_semi")
             .groupBy((F.date_trunc("hour", "changed_at") + one_hour).alias("hour"))
             .agg(F.count("*").alias("changes"), *[F.expr(
                 f"count_if(status = '{s}') - count_if(prev_status = '{s}') AS {s}_more") for s in ("degraded", "down")]))
    # A midnight is the end of the day before, whose changes are in the snapshot already.
    so_far = "OVER (PARTITION BY date ORDER BY hour)"
    rows = (hours.withColumn("date", F.to_date("hour")).join(base, "date", "left").join(moved, "hour", "left")
            .selectExpr("hour", "coalesce(changes, 0) AS changes", *[
                f"coalesce({s}_0, 0) + sum(CASE WHEN hour = CAST(date AS TIMESTAMP) THEN 0 ELSE coalesce({s}_more, 0) END) {so_far} AS {s}"
                for s in ("degraded", "down")]))
    return rows.select("hour", (F.lit(once.count()) - F.col("degraded") - F.col("down")).alias("healthy"), "degraded", "down", "changes")
