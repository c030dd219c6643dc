"""Distributed ordinal positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def positions(df: DataFrame, order_col: str, name: str = "position",
              partition_col: str | None = None) -> DataFrame:
    """Number rows from 1 in ascending binary order of ``order_col``.

    Without ``partition_col`` the numbering is global but never gathers all rows
    into one task: rows are range-partitioned and sorted, each partition counts
    its rows, the (few) per-partition counts give offsets, and every row gets
    ``offset + index within its partition``. The intermediate is checkpointed so
    the range partitioning is computed once.
    """
    if partition_col is not None:
        w = Window.partitionBy(partition_col).orderBy(F.col(order_col).cast("binary"))
        return df.withColumn(name, F.row_number().over(w))
    key = "__sort_key"
    ranged = (df.withColumn(key, F.col(order_col).cast("binary"))
              .repartitionByRange(key).sortWithinPartitions(key)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    ranged = ranged.checkpoint()
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (ranged.join(F.broadcast(offsets.select("__pid", "__offset")), "__pid")
            .withColumn(name, (F.col("__offset") + F.col("__local") + 1).cast("int"))
            .drop("__pid", "__local", "__offset", key))
