"""Marine heatwaves: runs of days that are hotter than usual for their cell and season.

All windows work on one value per cell and day, so a cell's record in one task is bounded by the length
of the period, however often the cell was sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seaclim.functions.timeutil import utc_date

#: Differences up to this size are rounding.
TOLERANCE = 1e-6


def day_means(values: DataFrame) -> DataFrame:
    """Mean of the non-missing values per cell and UTC date: ``lat, lon, date, value``."""
    return (values.filter(F.col("value").isNotNull())
            .groupBy("lat", "lon", utc_date("obs_time").alias("date")).agg(F.avg("value").alias("value")))


def hot_spells(days: DataFrame, level: float = 0.95, min_days: int = 5) -> DataFrame:
    """Events of at least ``min_days`` consecutive dates above the cell's ``level`` quantile of the calendar month.

    ``days`` has one value per cell and date. Returns ``lat, lon, start_date, end_date, n_days, mean_intensity,
    max_intensity, peak_date``; the intensity is the value less the cell's mean of the calendar month. An event
    goes on across month and year ends; a date without a value ends it.
    """
    season = Window.partitionBy("lat", "lon", F.month("date"))
    hot = (days.repartition("lat", "lon")  # serves every window and aggregate below
           .withColumn("usual", F.avg("value").over(season))
           .withColumn("threshold", F.percentile("value", F.lit(level)).over(season))
           .filter(F.col("value") - F.col("threshold") > TOLERANCE)
           .withColumn("intensity", F.col("value") - F.col("usual")))
    # Consecutive dates less their rank are one date, which names the event.
    rank = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("date"))
    event = ["lat", "lon", "event"]
    named = (hot.withColumn("rank", rank).withColumn("event", F.date_sub("date", F.col("rank")))
             .withColumn("highest", F.max("intensity").over(Window.partitionBy(*event))))
    return (named.groupBy(*event)
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count("*").cast("int").alias("n_days"), F.avg("intensity").alias("mean_intensity"),
                 F.max("intensity").alias("max_intensity"),
                 F.min(F.when(F.col("intensity") >= F.col("highest") - TOLERANCE, F.col("date"))).alias("peak_date"))
            .filter(F.col("n_days") >= min_days).drop("event"))
