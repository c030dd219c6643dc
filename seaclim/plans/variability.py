"""Jobs on events and variability: heatwaves, trends, modes, and the course of warm and cold events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaclim.functions.timeutil import utc_month_start
from seaclim.operators.anomaly import anomaly
from seaclim.operators.climatology import monthly_values
from seaclim.operators.heatwaves import day_means, hot_spells
from seaclim.operators.phases import lifecycle, phase_months, with_phase
from seaclim.operators.regions import weighted_region_mean
from seaclim.operators.significance import event_differences, false_discovery_rate
from seaclim.operators.variability import index_response, leading_modes
from seaclim.plans.monthly import surface_depth
from seaclim.plans.outputs import write_parquet
from seaclim.plans.sql_parts import CURRENT_CTE, MONTHLY_CTE, PHASE_CTE, RING_EDGES_CTE, with_ctes
from seaclim.plans.stats import daily_current
from seaclim.session import run_dir
from seaclim.sources.tables import Tables


def marine_heatwave_events(spark: SparkSession, root: str) -> DataFrame:
    """Spells of at least five days with surface temperature above the cell's 95th percentile of the calendar month."""
    surface = daily_current(spark, root).filter((F.col("variable") == "temp") & (F.col("depth") == surface_depth(spark, root)))
    return hot_spells(day_means(surface))


def trend_and_enso_response(spark: SparkSession, root: str) -> DataFrame:
    """Each cell's trend per decade and response to the climate index, fitted together to its monthly anomalies."""
    t = Tables(spark, root)
    return index_response(anomaly(monthly_values(t.ocean_monthly)), t.climate_index)


def sst_anomaly_modes(spark: SparkSession, root: str) -> DataFrame:
    """Time series of the three leading modes of the surface temperature anomaly; their patterns are written beside.

    The patterns lie in the newest run folder of this job, one value per mode and cell.
    """
    monthly = Tables(spark, root).ocean_monthly
    surface = monthly.filter((F.col("variable") == "temp") & (F.col("depth") == surface_depth(spark, root)))
    series, patterns = leading_modes(anomaly(monthly_values(surface)))
    write_parquet(patterns, run_dir(spark, "sst_anomaly_modes"))
    return series


def enso_lifecycle_composite(spark: SparkSession, root: str) -> DataFrame:
    """Mean regional anomaly in each month from a year before the peak of warm and cold events to a year after."""
    t = Tables(spark, root)
    anomalies = (anomaly(monthly_values(t.ocean_monthly)).withColumn("month_start", utc_month_start("month_time"))
                 .select("variable", "depth", "lat", "lon", "month_start", F.col("anomaly").alias("value")))
    regional = (weighted_region_mean(anomalies, t.region_polygon, "month_start")
                .withColumnRenamed("weighted_mean", "value"))
    keys = ["region_id", "variable", "depth"]
    return (lifecycle(regional, phase_months(t.climate_index), keys)
            .select("phase", *keys, "lag", F.col("mean_value").alias("mean_anomaly"), "n_events"))


def composite_significance(spark: SparkSession, root: str) -> DataFrame:
    """Where the monthly product differs between events and neutral months, per cell and calendar month."""
    t = Tables(spark, root)
    values = with_phase(monthly_values(t.ocean_monthly), "month_time", t.climate_index, how="inner")
    return false_discovery_rate(event_differences(values), ["variable", "phase"]).select(
        "phase", "variable", "month", "depth", "lat", "lon", "n_phase", "n_neutral", "difference", "p_value", "p_adjusted")


# DuckDB SQL stating what the queries above return, over the input tables as views.

MARINE_HEATWAVE_EVENTS_SQL = with_ctes(CURRENT_CTE) + """
, d AS (SELECT lat, lon, CAST(timezone('UTC', obs_time) AS DATE) AS day, avg(value) AS v FROM cur
        WHERE variable = 'temp' AND value IS NOT NULL AND depth = (SELECT depth FROM depth_levels WHERE depth_idx = 0)
        GROUP BY ALL),
c AS (SELECT lat, lon, month(day) AS m, avg(v) AS clim, quantile_cont(v, 0.95) AS threshold FROM d GROUP BY ALL),
h AS (SELECT d.lat, d.lon, day, v - clim AS x, date_diff('day', DATE '1990-01-01', day)
             - row_number() OVER (PARTITION BY d.lat, d.lon ORDER BY day) AS event
      FROM d JOIN c ON d.lat = c.lat AND d.lon = c.lon AND month(day) = m WHERE v - threshold > 1e-6),
e AS (SELECT *, max(x) OVER (PARTITION BY lat, lon, event) AS top FROM h)
SELECT lat, lon, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS n_days, avg(x) AS mean_intensity,
       max(x) AS max_intensity, min(day) FILTER (WHERE x >= top - 1e-6) AS peak_date
FROM e GROUP BY lat, lon, event HAVING count(*) >= 5"""


ANOMALY_CTE = """
an AS (SELECT variable, depth, lat, lon, CAST(date_trunc('month', timezone('UTC', month_time)) AS DATE) AS month_start,
              value - avg(value) OVER (PARTITION BY variable, depth, lat, lon, month(timezone('UTC', month_time))) AS a
       FROM mv)"""


TREND_AND_ENSO_RESPONSE_SQL = with_ctes(MONTHLY_CTE, ANOMALY_CTE) + """
, o AS (SELECT DISTINCT CAST(date_trunc('month', datetime) AS DATE) AS month_start, oni FROM climate_index WHERE oni IS NOT NULL),
x AS (SELECT an.*, oni, date_diff('month', DATE '1993-01-01', an.month_start) / 120 AS t
      FROM an JOIN o ON an.month_start = o.month_start WHERE a IS NOT NULL),
s AS (SELECT variable, depth, lat, lon, count(*) AS n, var_pop(a) AS yy, var_pop(t) AS tt, var_pop(oni) AS cc,
             covar_pop(a, t) AS ty, covar_pop(a, oni) AS cy, covar_pop(t, oni) AS tc FROM x GROUP BY ALL),
f AS (SELECT *, (ty * cc - cy * tc) / (tt * cc - tc * tc) AS b, (cy * tt - ty * tc) / (tt * cc - tc * tc) AS c
      FROM s WHERE n >= 4 AND tt * cc - tc * tc > 1e-10 * tt * cc)
SELECT g.variable, g.depth, g.lat, g.lon, b AS trend_per_decade, c AS enso_response,
       CASE WHEN f.yy > 1e-20 THEN (b * f.ty + c * f.cy) / f.yy END AS r2, coalesce(s.n, 0) AS n_months
FROM (SELECT DISTINCT variable, depth, lat, lon FROM mv) g
LEFT JOIN s ON g.variable = s.variable AND g.depth IS NOT DISTINCT FROM s.depth AND g.lat = s.lat AND g.lon = s.lon
LEFT JOIN f ON g.variable = f.variable AND g.depth IS NOT DISTINCT FROM f.depth AND g.lat = f.lat AND g.lon = f.lon"""


ENSO_LIFECYCLE_COMPOSITE_SQL = with_ctes(MONTHLY_CTE, ANOMALY_CTE, PHASE_CTE, RING_EDGES_CTE) + """
, w AS (SELECT region_id, variable, depth, month_start, sum(a * cos(radians(an.lat))) / sum(cos(radians(an.lat))) AS v
        FROM an JOIN rc ON an.lat = rc.lat AND an.lon = rc.lon WHERE a IS NOT NULL GROUP BY ALL),
p AS (SELECT phase, run_id, month_start AS peak FROM ph WHERE phase <> 'neutral'
      QUALIFY row_number() OVER (PARTITION BY phase, run_id
                                 ORDER BY CASE WHEN phase = 'el_nino' THEN -oni ELSE oni END, month_start) = 1)
SELECT phase, region_id, variable, depth, CAST(date_diff('month', peak, month_start) AS INTEGER) AS lag,
       avg(v) AS mean_anomaly, count(*) AS n_events
FROM w JOIN p ON date_diff('month', peak, month_start) BETWEEN -12 AND 12 GROUP BY ALL"""
