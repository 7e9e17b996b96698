"""A probe history stored by day and in buckets of its key.

New rows are checked against stored ones on the history key.  As the table is
bucketed by that key, only the new rows are shuffled, however large the history
has grown, and only the days of the new rows are read.  The creation time is part
of the key, so the rows of a busy monitor spread over all buckets.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.operators.ingest import KEY
from probelake.plans import storage
from probelake.session import checkpoint_root
from probelake.sources.schemas import PROBE_HISTORY, PROBE_HISTORY_PARTITIONED


def opened(spark: SparkSession, folder: str, buckets: int) -> str:
    """Name of the table stored under ``folder``, made if it does not exist.

    ``buckets`` must stay the same for the life of a table.  Plan one for every
    few hundred megabytes of a day, and at least ``spark.sql.shuffle.partitions``:
    with fewer, Spark shuffles the history too.
    """
    name = f"probe_history_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    if not spark.catalog.tableExists(name):
        path = storage.table_path(folder, "keyed_history")
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PROBE_HISTORY_PARTITIONED)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (date) "
                  f"CLUSTERED BY ({', '.join(KEY)}) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")
        if storage.exists_any(spark, path):
            spark.catalog.recoverPartitions(name)
    return name


def unstored(rows: DataFrame, table: DataFrame) -> DataFrame:
    """The rows whose key is not in the table; their days, at most one a calendar day, are listed first."""
    days = [row.day for row in rows.select(F.to_date("created_at").alias("day")).distinct().collect()]
    return rows.join(table.where(F.col("date").isin(days)).select(*KEY), KEY, "left_anti")


def append(rows: DataFrame, folder: str, buckets: int) -> DataFrame:
    """Store the rows whose key is not stored yet and return them; running it again stores nothing.

    ``rows`` must hold each key once.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    name = opened(spark, folder, buckets)
    new = rows.select(*PROBE_HISTORY.names).checkpoint(eager=True)
    # The first rows of a table are all new; they need not be compared and kept a second time.
    if not spark.table(name).isEmpty():
        new = unstored(new, spark.table(name)).select(*PROBE_HISTORY.names).checkpoint(eager=True)
    # One task for each bucket, so that a day gets one file a bucket.
    (new.withColumn("date", F.to_date("created_at")).repartition(buckets, *KEY)
     .select(*PROBE_HISTORY_PARTITIONED.names).write.insertInto(name))
    return new
