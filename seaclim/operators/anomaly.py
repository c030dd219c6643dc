"""Anomalies against calendar-month climatologies and box-mean series.

The climatology is a window average over ``(cell, month)`` rather than a
separate aggregate joined back: with the input already hash-partitioned by cell
(see ``monthly_values``) the window needs no further shuffle, and filters on
cell coordinates still reach the scan because they are partition keys of the
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seaclim.functions.timeutil import utc_month, utc_year

CELL = ["variable", "depth", "lat", "lon"]


def anomaly(values: DataFrame, time_col: str = "month_time", by: list[str] | None = None,
            clim_name: str = "clim") -> DataFrame:
    """Add the calendar-month climatology (mean of non-missing values) and the anomaly.

    ``by`` adds grouping columns to the climatology (for example ``['phase']``).
    """
    keys = [*CELL, "__month", *(by or [])]
    w = Window.partitionBy(*keys)
    out = values.withColumn("__month", utc_month(time_col))
    out = out.withColumn(clim_name, F.avg("value").over(w))
    return out.withColumn("anomaly", F.col("value") - F.col(clim_name)).drop("__month")


def box_mean_series(anomalies: DataFrame, time_col: str = "month_time") -> DataFrame:
    """Plain (unweighted) mean of the non-NULL anomalies per time step."""
    a = F.col("anomaly")
    return (anomalies.groupBy(time_col)
            .agg(F.avg(a).alias("box_anomaly"), F.count(a).alias("n_cells"))
            .select(time_col, utc_year(time_col).alias("year"), utc_month(time_col).alias("month"),
                    "box_anomaly", "n_cells"))


def month_year_table(series: DataFrame, value_col: str, years) -> DataFrame:
    """Calendar month (1..12) by year table; every year column exists, NULL where absent."""
    spark = series.sparkSession
    years = [int(y) for y in years]
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    wide = (series.filter(F.col("year").isin(*years)).groupBy("month")
            .pivot("year", years).agg(F.max(value_col)))
    return (months.join(wide, "month", "left")
            .select("month", *[F.col(str(y)).cast("double").alias(str(y)) for y in years]))
