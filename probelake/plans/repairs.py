"""One-off repairs of a stored, date-partitioned history table, rewritten in place.

Only days that hold a row to change are rewritten.  They are written once: Spark
puts them beside the table and replaces its partitions when all rows are written,
so the table can be read meanwhile.  A marker table records that a repair ran, so a second start does
not run it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.operators import history as hs
from probelake.plans import storage
from probelake.sources.schemas import PROBE_HISTORY_COLUMNS, PROBE_HISTORY_PARTITIONED

REPAIRS = {"probe_type": hs.backfill_probe_type, "success": hs.backfill_success}


def rows_to_rewrite(current: DataFrame, repair: str) -> DataFrame:
    """Repaired rows of the days that hold a row to change; the history is not shuffled to find them."""
    repaired = REPAIRS[repair](current.withColumn("_before", F.struct("probe_type", "success")))
    changed = ~F.struct("probe_type", "success").eqNullSafe(F.col("_before"))
    # At most one row for each calendar day.
    days = F.broadcast(repaired.where(changed).select(F.col("date").alias("day")).distinct())
    return repaired.drop("_before").join(days, F.col("date").eqNullSafe(F.col("day")), "left_semi")


def repair_in_place(spark: SparkSession, table: str, repair: str) -> DataFrame:
    """Apply ``repair`` ('probe_type' or 'success') to the history table at ``table`` once."""
    marker = storage.table_path(table, f"_repairs/{repair}")
    current = spark.read.schema(PROBE_HISTORY_PARTITIONED).parquet(table)
    if storage.exists(spark, marker):
        return current.select(*PROBE_HISTORY_COLUMNS)
    storage.overwrite_partitions(rows_to_rewrite(current, repair), table, ["date"])
    storage.write(spark.createDataFrame([(repair,)], "repair string"), marker)
    return spark.read.schema(PROBE_HISTORY_PARTITIONED).parquet(table).select(*PROBE_HISTORY_COLUMNS)
