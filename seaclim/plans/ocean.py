"""Jobs on water masses, heat, kinetic energy and extreme sea levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seaclim.functions.grid import cos_lat
from seaclim.functions.timeutil import utc_month
from seaclim.operators.climatology import monthly_values
from seaclim.operators.ocean import heat_above, kinetic_energy, return_levels, water_masses
from seaclim.operators.regions import assign_regions, region_cells
from seaclim.plans.sql_parts import CURRENT_CTE, PHASE_CTE, with_ctes
from seaclim.plans.stats import daily_current, phased_daily
from seaclim.sources.tables import Tables

# Outlines of the oceans as (lon, lat) between 65 degrees south and north; the Atlantic lies across the 0/360 meridian.
OCEANS = {
    "Atlantic": ((290, -65), (20, -65), (20, 65), (262, 65), (262, 18), (282, 9), (290, -20)),
    "Pacific": ((147, -65), (290, -65), (290, -20), (282, 9), (262, 18), (262, 65), (100, 65), (100, 0), (130, -11), (147, -41)),
    "Indian": ((20, -65), (147, -65), (147, -41), (130, -11), (100, 0), (100, 30), (20, 30)),
}


def region_ts_density(spark: SparkSession, root: str) -> DataFrame:
    """Temperature, salinity and density of the mean climatology for every cell of each region."""
    t = Tables(spark, root)
    bridge = region_cells(t.ocean_monthly, t.region_polygon)
    return water_masses(monthly_values(t.ocean_monthly)).join(bridge, ["lat", "lon"]).select(
        "region_id", "region_name", "month", "depth", "lat", "lon", "temp", "salt", "density")


def ocean_table(spark: SparkSession) -> DataFrame:
    rows = [(i, name, "basin", [(float(x), float(y)) for x, y in ring]) for i, (name, ring) in enumerate(OCEANS.items())]
    return spark.createDataFrame(rows, "region_id long, region_name string, kind string, "
                                       "vertices array<struct<lon: double, lat: double>>")


def ocean_heat_content(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean heat of the upper 100 m of each ocean, and its anomaly against the calendar month."""
    heat = heat_above(monthly_values(Tables(spark, root).ocean_monthly))
    cells = assign_regions(heat.select("lat", "lon").distinct(), ocean_table(spark)).select(
        "lat", "lon", F.col("region_name").alias("ocean"))
    weight = cos_lat(F.col("lat"))
    means = (heat.join(cells, ["lat", "lon"]).groupBy("ocean", "month_time")
             .agg((F.sum(F.col("heat") * weight) / F.sum(weight)).alias("heat_content"), F.count("*").alias("n_cells")))
    usual = F.avg("heat_content").over(Window.partitionBy("ocean", utc_month("month_time")))  # a row per year
    return means.select("ocean", "month_time", "heat_content", (F.col("heat_content") - usual).alias("anomaly"), "n_cells")


def eddy_kinetic_energy(spark: SparkSession, root: str) -> DataFrame:
    """Kinetic energy of the mean flow and of the eddies per phase, calendar month, depth and cell."""
    return kinetic_energy(phased_daily(spark, root))


def sea_level_return_levels(spark: SparkSession, root: str) -> DataFrame:
    """Sea level that each cell exceeds on average once in 10, 50 and 100 years."""
    return return_levels(daily_current(spark, root).filter("variable = 'eta_t'"))


EDDY_KINETIC_ENERGY_SQL = with_ctes(CURRENT_CTE, PHASE_CTE) + """
, d AS (SELECT depth, lat, lon, CAST(timezone('UTC', obs_time) AS DATE) AS day, avg(value) FILTER (WHERE variable = 'u') AS u,
               avg(value) FILTER (WHERE variable = 'v') AS v
        FROM cur WHERE variable IN ('u', 'v') GROUP BY ALL HAVING u IS NOT NULL AND v IS NOT NULL),
q AS (SELECT 'alltime' AS phase, * FROM d UNION ALL
      SELECT phase, d.* FROM d JOIN ph ON ph.month_start = CAST(date_trunc('month', day) AS DATE))
SELECT phase, CAST(month(day) AS INTEGER) AS month, depth, lat, lon, (avg(u) ** 2 + avg(v) ** 2) / 2 AS mean_ke,
       (var_pop(u) + var_pop(v)) / 2 AS eddy_ke, covar_pop(u, v) AS momentum_flux, count(*) AS n_days
FROM q GROUP BY ALL"""
