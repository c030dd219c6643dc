"""Resampling: block means in time and space, linear interpolation in time.

Per-series work uses windows partitioned by the series key, so each series is
ordered within one task and no global ordering is needed. The monthly input is
hash-partitioned by series before de-duplication, which lets de-duplication,
the window and the block aggregate share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seaclim.functions.grid import LAT0, LON0, STEP, lat_index, lon_index
from seaclim.functions.timeutil import DAY, NOON

SERIES = ["variable", "depth", "lat", "lon"]


def block_mean_time(values: DataFrame, k: int = 3, time_col: str = "month_time") -> DataFrame:
    """Mean over consecutive blocks of ``k`` time steps per series; short last block dropped."""
    w = Window.partitionBy(*SERIES).orderBy(time_col)
    blocked = values.withColumn("block", ((F.row_number().over(w) - 1) / k).cast("int"))
    v = F.col("value")
    out = (blocked.groupBy(*SERIES, "block")
           .agg(F.count(F.lit(1)).alias("__n"),
                F.avg(F.unix_micros(F.col(time_col))).alias("__t"),
                F.avg(v).alias("block_mean"))
           .filter(F.col("__n") == k))
    return out.select(*SERIES, "block",
                      F.timestamp_micros(F.round("__t").cast("long")).alias("block_time"),
                      "block_mean")


def block_mean_space(values: DataFrame, block: int = 10, time_col: str = "month_time") -> DataFrame:
    """Mean of each ``block`` x ``block`` group of t-cells per time step."""
    g = F.lit("t")
    v = F.col("value")
    keyed = (values.withColumn("bj", F.floor(lat_index(F.col("lat"), g) / block).cast("int"))
             .withColumn("bi", F.floor(lon_index(F.col("lon"), g) / block).cast("int")))
    centre = (block - 1) / 2.0
    return (keyed.groupBy(time_col, "bj", "bi")
            .agg(F.avg(v).alias("block_mean"), F.count(v).alias("n_cells"))
            .select(time_col, "bj", "bi",
                    (F.lit(LAT0) + F.lit(STEP) * (F.col("bj") * block + centre)).alias("block_lat"),
                    (F.lit(LON0) + F.lit(STEP) * (F.col("bi") * block + centre)).alias("block_lon"),
                    "block_mean", "n_cells"))


def interp_daily(values: DataFrame, time_col: str = "month_time") -> DataFrame:
    """Linear interpolation of each series to every day at 12:00 UTC between its first
    and last sample.

    Each sample pairs with the next one (``lead``); the days of ``[t0, t1)`` are
    generated with ``sequence`` on that row, so output grows per row and no
    series is ever gathered in one place.
    """
    w = Window.partitionBy(*SERIES).orderBy("t0")
    s = F.unix_seconds(F.col(time_col))
    seg = (values.select(*SERIES, s.alias("t0"), F.col("value").alias("v0"))
           .withColumn("t1", F.lead("t0").over(w))
           .withColumn("v1", F.lead("v0").over(w)))
    # day numbers whose noon falls in [t0, t1) (or equals t0 for the last sample)
    first_day = F.ceil((F.col("t0") - NOON) / F.lit(DAY))
    last_day = F.when(F.col("t1").isNull(),
                      F.when((F.col("t0") - NOON) % DAY == 0, first_day).otherwise(first_day - 1)) \
        .otherwise(F.ceil((F.col("t1") - NOON) / F.lit(DAY)) - 1)
    days = seg.filter(last_day >= first_day).withColumn(
        "day", F.explode(F.sequence(first_day, last_day)))
    t = F.col("day") * DAY + NOON
    frac = (t - F.col("t0")) / (F.col("t1") - F.col("t0"))
    value = (F.when(t == F.col("t0"), F.col("v0"))
             .otherwise(F.col("v0") + (F.col("v1") - F.col("v0")) * frac))
    return days.select(*SERIES, F.timestamp_seconds(t).alias("target_time"), value.alias("value"))
