"""What drives the anomalies: trends, the response to a climate index, and leading modes of variability."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaclim.functions.timeutil import month_serial, utc_month, utc_month_start, utc_year

CELL = ["variable", "depth", "lat", "lon"]
#: Predictors count as dependent when their determinant is this small a share of its largest value.
DEPENDENT = 1e-10
#: Anomalies with a smaller variance differ by rounding only.
NO_VARIANCE = 1e-20


def index_response(anomalies: DataFrame, index: DataFrame, first_year: int = 1993) -> DataFrame:
    """Least-squares fit of each cell's anomalies to a trend and the index: ``anomaly = a + b t + c oni``.

    ``t`` counts decades since January of ``first_year``. Returns per cell ``trend_per_decade`` (b), ``enso_response`` (c),
    ``r2`` and ``n_months``. The fit comes from variances and covariances, which tasks merge, so a cell's
    series is never gathered. Fits are NULL with fewer than four months or dependent predictors, ``r2`` also where
    the anomalies don't vary.
    """
    monthly = (index.select(F.trunc("datetime", "month").alias("month_start"), "oni").dropDuplicates(["month_start"]))
    joined = (anomalies.withColumn("month_start", utc_month_start("month_time")).join(monthly, "month_start", "left"))
    both = F.col("anomaly").isNotNull() & F.col("oni").isNotNull()
    decades = (month_serial(utc_year("month_time"), utc_month("month_time")) - first_year * 12) / 120
    y, t, c = (F.when(both, x) for x in (F.col("anomaly"), decades, F.col("oni")))
    moments = joined.groupBy(*CELL).agg(
        F.count(y).alias("n_months"), F.var_pop(y).alias("yy"), F.var_pop(t).alias("tt"), F.var_pop(c).alias("cc"),
        F.covar_pop(t, y).alias("ty"), F.covar_pop(c, y).alias("cy"), F.covar_pop(t, c).alias("tc"))
    det = F.col("tt") * F.col("cc") - F.col("tc") ** 2
    solved = (F.col("n_months") >= 4) & (det > DEPENDENT * F.col("tt") * F.col("cc"))
    b = F.when(solved, (F.col("ty") * F.col("cc") - F.col("cy") * F.col("tc")) / det)
    c = F.when(solved, (F.col("cy") * F.col("tt") - F.col("ty") * F.col("tc")) / det)
    explained = (b * F.col("ty") + c * F.col("cy")) / F.col("yy")
    return moments.select(*CELL, b.alias("trend_per_decade"), c.alias("enso_response"),
                          F.when(F.col("yy") > NO_VARIANCE, explained).alias("r2"), "n_months")


def month_products(series: DataFrame, n: int) -> np.ndarray:
    """Sum over all cells of the products of each cell's values in every two of ``n`` months.

    ``series`` has per cell the months it has values in (``at``) and the values. Each task multiplies its cells' matrix
    with itself; only ``n`` rows a task are shuffled and ``n * n`` numbers reach the driver, whatever the grid.
    """

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n, n))
        for batch in batches:
            cells = np.zeros((len(batch), n))
            sizes = batch["at"].map(len).to_numpy()
            if sizes.sum():
                cells[np.repeat(np.arange(len(batch)), sizes), np.concatenate(batch["at"].to_list())] = (
                    np.concatenate(batch["weighted"].to_list()))
            total += cells.T @ cells
        yield pd.DataFrame({"a": np.arange(n), "products": list(total)})

    rows = (series.mapInPandas(products, "a int, products array<double>").select("a", F.posexplode("products").alias("b", "x"))
            .groupBy("a", "b").agg(F.sum("x").alias("x")).collect())
    out = np.zeros((n, n))
    for a, b, x in rows:
        out[a, b] = x
    return out


def leading_modes(anomalies: DataFrame, n_modes: int = 3, least_share: float = 1e-6) -> tuple[DataFrame, DataFrame]:
    """Principal components of the anomalies of one level, each cell weighted by the square root of cos(lat).

    ``anomalies`` has ``lat, lon, month_time, anomaly``, at most one row per cell and month. Returns the time series
    (``mode, month_time, pc, explained_share``) and the spatial patterns (``mode, lat, lon, pattern``). A series has a
    mean square of 1, and its value of largest magnitude is positive; the pattern is the anomaly that goes with a
    value of 1. Missing anomalies count as 0, cells without any are left out, and so are modes that explain less than
    ``least_share`` of the sum of squares.
    """
    spark = anomalies.sparkSession
    times = [r.month_time for r in anomalies.select("month_time").distinct().orderBy("month_time").collect()]
    numbered = spark.createDataFrame(list(enumerate(times)), "at int, month_time timestamp")
    known = anomalies.filter(F.col("anomaly").isNotNull())
    weighted = F.col("anomaly") * F.sqrt(F.cos(F.radians("lat")))
    series = (known.join(numbered, "month_time").groupBy("lat", "lon")
              .agg(F.collect_list(F.struct("at", weighted.alias("x"))).alias("s"))  # a row for each month at most
              .select("s.at", F.col("s.x").alias("weighted")))
    squares, vectors = np.linalg.eigh(month_products(series, len(times)))
    total = squares.sum()
    modes = []
    for mode in range(min(n_modes, len(times))):
        share = squares[-1 - mode] / total if total > 0 else 0
        if share < least_share:
            break
        pc = vectors[:, -1 - mode] * np.sqrt(len(times))
        pc *= np.sign(pc[np.abs(pc).argmax()])
        modes += [(mode + 1, time, float(x), float(share)) for time, x in zip(times, pc)]
    pcs = spark.createDataFrame(modes, "mode int, month_time timestamp, pc double, explained_share double")
    patterns = (known.join(pcs, "month_time").groupBy("mode", "lat", "lon")
                .agg((F.sum(F.col("anomaly") * F.col("pc")) / max(1, len(times))).alias("pattern")))
    return pcs, patterns
