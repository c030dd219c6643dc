"""Jobs on the monthly product: anomalies, box series, regions, selections, resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaclim.functions.grid import grid_of
from seaclim.functions.missing import missing_to_null
from seaclim.functions.timeutil import utc_month
from seaclim.operators import anomaly as an
from seaclim.operators import regions as rg
from seaclim.operators import resample as rs
from seaclim.operators import selection as sel
from seaclim.operators.climatology import MONTHLY_KEY, monthly_values
from seaclim.operators.phases import with_phase
from seaclim.plans.phases import YEARS
from seaclim.session import run_dir
from seaclim.sources.tables import SCHEMAS, Tables, conform
from seaclim.plans.sql_parts import GRID_SQL, MONTHLY_CTE, PHASE_CTE, RING_EDGES_CTE, with_ctes

MONTHLY_COLUMNS = ["month_time", "variable", "depth", "lat", "lon", "value", "tile_id", "source_file"]
NINO34 = {"lat_range": (-5.0, 5.0), "lon_range": (190.0, 240.0)}


def monthly_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly of every monthly value against its calendar-month climatology."""
    values = monthly_values(Tables(spark, root).ocean_monthly)
    return an.anomaly(values).select(*MONTHLY_KEY, "value", "clim", "anomaly")


def phase_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly against the climatology of the value's own phase and calendar month."""
    t = Tables(spark, root)
    values = with_phase(monthly_values(t.ocean_monthly), "month_time", t.climate_index, how="inner")
    return an.anomaly(values, by=["phase"], clim_name="phase_clim").select(
        *MONTHLY_KEY, "phase", "value", "phase_clim", "anomaly")


def surface_depth(spark: SparkSession, root: str) -> float:
    """Depth of the top model level (one row of the fixed level table)."""
    return Tables(spark, root).depth_levels.filter(F.col("depth_idx") == 0).first()["depth"]


def nino34_box_series(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted Nino 3.4 box mean of the surface temperature anomaly per month."""
    t = Tables(spark, root)
    m = t.ocean_monthly.filter((F.col("variable") == "temp")
                               & (F.col("depth") == F.lit(surface_depth(spark, root))))
    m = sel.box(m, **NINO34)
    return an.box_mean_series(an.anomaly(monthly_values(m)))


def nino34_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Month x year table of the Nino 3.4 anomaly, also written as one header CSV file."""
    table = an.month_year_table(nino34_box_series(spark, root), "box_anomaly", YEARS)
    out = run_dir(spark, "nino34_heatmap")
    # 12 rows: a single CSV file is the deliverable
    table.orderBy("month").coalesce(1).write.option("header", True).csv(out)
    return table


def region_cells(spark: SparkSession, root: str) -> DataFrame:
    """Which grid cells of the monthly product fall inside which regions."""
    t = Tables(spark, root)
    return rg.region_cells(t.ocean_monthly, t.region_polygon)


def region_weighted_mean(spark: SparkSession, root: str) -> DataFrame:
    """cos(lat)-weighted regional mean per variable, month and depth."""
    t = Tables(spark, root)
    out = rg.weighted_region_mean(monthly_values(t.ocean_monthly), t.region_polygon)
    return out.select("region_id", "variable", "month_time", "depth", "weighted_mean", "n_cells")


def region_depth_max(spark: SparkSession, root: str) -> DataFrame:
    """Largest regional weighted mean over the depth levels of each 3-D variable, per region and month.

    The regional profile is reduced to its maximum and the shallowest depth
    where it occurs; a second small aggregate over the regional means, which
    are already one row per (region, variable, month, depth).
    """
    means = region_weighted_mean(spark, root).filter(F.col("depth").isNotNull())
    w = F.col("weighted_mean")
    top = F.max(F.when(w.isNotNull(), F.struct(w.alias("w"), (-F.col("depth")).alias("d"))))
    return (means.groupBy("region_id", "variable", "month_time")
            .agg(top.alias("top"), F.count(w).alias("n_levels"))
            .select("region_id", "variable", "month_time", F.col("top.w").alias("max_weighted_mean"),
                    (-F.col("top.d")).alias("depth_of_max"), "n_levels"))


def _monthly_clean(monthly: DataFrame) -> DataFrame:
    return conform(monthly, SCHEMAS["ocean_monthly"], "ocean_monthly").withColumn(
        "value", missing_to_null("value"))


def zonal_mean_at_latitude(spark: SparkSession, root: str, lat0: float = -20.0) -> DataFrame:
    """Mean over longitude along the grid row nearest ``lat0`` (per grid), per month and depth."""
    m = _monthly_clean(Tables(spark, root).ocean_monthly)
    rows = sel.at_cells(m, sel.nearest_cells(m, lat0)).dropDuplicates(MONTHLY_KEY)
    v = F.col("value")
    return (rows.groupBy("variable", "month_time", "depth")
            .agg(F.first("lat").alias("lat_used"), F.avg(v).alias("zonal_mean"),
                 F.count(v).alias("n_lon")))


def nearest_point_series(spark: SparkSession, root: str, lat0: float = -1.0,
                         lon0: float = 181.0) -> DataFrame:
    """All variables at the grid cell nearest (lat0, lon0) of their grid."""
    m = conform(Tables(spark, root).ocean_monthly, SCHEMAS["ocean_monthly"], "ocean_monthly")
    rows = sel.at_cells(m, sel.nearest_cells(m, lat0, lon0)).dropDuplicates(MONTHLY_KEY)
    return rows.select("month_time", "variable", "depth", "lat", "lon", "value")


def point_climatology_check(spark: SparkSession, root: str, lat0: float = -1.0,
                            lon0: float = 181.0, variable: str = "temp") -> DataFrame:
    """Delivered all-time monthly mean at one point against a direct recomputation.

    The composite is computed per cell, so the delivered value at the point is
    the composite of the point's rows alone: the monthly product is cut to the
    chosen cell before the composite runs, not after.
    """
    from seaclim.operators.climatology import composite_stats
    t = Tables(spark, root)
    m = conform(t.ocean_monthly, SCHEMAS["ocean_monthly"], "ocean_monthly")
    cell = sel.nearest_cells(m, lat0, lon0).filter(F.col("grid") == grid_of(F.lit(variable)))
    at = sel.at_cells(m.filter(F.col("variable") == variable), cell)
    top = at.agg(F.min("depth").alias("depth"))
    # one row: the shallowest level present at the chosen cell
    surface = at.join(F.broadcast(top), "depth", "left_semi")
    point = monthly_values(surface)
    v = F.col("value")
    recomputed = (point.groupBy(utc_month("month_time").alias("month"), "lat", "lon", "depth")
                  .agg(F.when(F.count(v) == F.count(F.lit(1)), F.avg(v)).alias("recomputed")))
    delivered = (composite_stats(with_phase(point, "month_time", t.climate_index), "month_time")
                 .filter(F.col("phase") == "alltime")
                 .select("month", "lat", "lon", "depth", F.col("mean").alias("delivered")))
    j = delivered.join(recomputed, ["month", "lat", "lon", "depth"], "full_outer")
    diff = F.abs(F.col("delivered") - F.col("recomputed"))
    return j.select("month", "lat", "lon", "depth", "delivered", "recomputed", diff.alias("abs_diff"),
                    (F.coalesce(diff <= 1e-4, F.lit(False))
                     | (F.col("delivered").isNull() & F.col("recomputed").isNull())).alias("ok"))


def select_variables(spark: SparkSession, root: str, variables=("temp", "salt")) -> DataFrame:
    """Rows of chosen variables of the monthly product."""
    return sel.select_variables(Tables(spark, root).ocean_monthly, variables).select(*MONTHLY_COLUMNS)


def depth_level_select(spark: SparkSession, root: str, k: int = 0) -> DataFrame:
    """Rows at depth level position ``k``."""
    t = Tables(spark, root)
    return sel.depth_level(t.ocean_monthly, t.depth_levels, k).select(
        "month_time", "variable", "depth", "depth_idx", "lat", "lon", "value")


def box_select(spark: SparkSession, root: str, lat_range=(-5.0, 5.0), lon_range=(190.0, 240.0),
               years=(2005, 2006)) -> DataFrame:
    """A lat-lon box and a range of years of the monthly product."""
    m = sel.year_range(sel.box(Tables(spark, root).ocean_monthly, lat_range, lon_range),
                       "month_time", *years)
    return m.select("month_time", "variable", "depth", "lat", "lon", "value")


def strided_decimation(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Every k-th grid row and column and every second depth level."""
    t = Tables(spark, root)
    return sel.strided(t.ocean_monthly, t.depth_levels, k).select(
        "month_time", "variable", "depth", "lat", "lon", "value")


def temp_salt_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Temperature and salinity paired at the same time, depth and cell."""
    return sel.temp_salt_pairs(conform(Tables(spark, root).ocean_monthly, SCHEMAS["ocean_monthly"]))


def current_speed(spark: SparkSession, root: str) -> DataFrame:
    """Current speed from u and v on the velocity grid."""
    return sel.current_speed(conform(Tables(spark, root).ocean_monthly, SCHEMAS["ocean_monthly"]))


def block_mean_time(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Mean over consecutive blocks of k time steps of each monthly series."""
    return rs.block_mean_time(monthly_values(Tables(spark, root).ocean_monthly), k)


def block_mean_space(spark: SparkSession, root: str, variable: str = "mld",
                     block: int = 10) -> DataFrame:
    """Coarsen a 2-D variable to block x block cells per time step."""
    m = Tables(spark, root).ocean_monthly.filter(F.col("variable") == variable)
    return rs.block_mean_space(monthly_values(m), block)


def interp_linear(spark: SparkSession, root: str) -> DataFrame:
    """Each monthly series interpolated linearly to daily noon times."""
    return rs.interp_daily(monthly_values(Tables(spark, root).ocean_monthly))


# DuckDB SQL stating what the queries above return, over the input tables as views.

MONTHLY_ANOMALY_SQL = with_ctes(MONTHLY_CTE) + """
SELECT variable, month_time, depth, lat, lon, value,
       avg(value) OVER (PARTITION BY variable, depth, lat, lon, month(timezone('UTC', month_time))) AS clim,
       value - avg(value) OVER (PARTITION BY variable, depth, lat, lon, month(timezone('UTC', month_time))) AS anomaly
FROM mv"""


PHASE_ANOMALY_SQL = with_ctes(MONTHLY_CTE, PHASE_CTE) + """
, v AS (SELECT m.*, p.phase FROM mv m
        JOIN ph p ON p.month_start = CAST(date_trunc('month', timezone('UTC', m.month_time)) AS DATE))
SELECT variable, month_time, depth, lat, lon, phase, value,
       avg(value) OVER w AS phase_clim, value - avg(value) OVER w AS anomaly
FROM v WINDOW w AS (PARTITION BY variable, depth, lat, lon, month(timezone('UTC', month_time)), phase)"""


NINO34_BOX_SERIES_SQL = with_ctes(MONTHLY_CTE) + """
, a AS (SELECT month_time,
               value - avg(value) OVER (PARTITION BY variable, depth, lat, lon,
                                        month(timezone('UTC', month_time))) AS anomaly
        FROM mv WHERE variable = 'temp' AND depth = (SELECT depth FROM depth_levels WHERE depth_idx = 0)
          AND lat BETWEEN -5 AND 5 AND lon BETWEEN 190 AND 240)
SELECT month_time, CAST(year(timezone('UTC', month_time)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', month_time)) AS INTEGER) AS month, avg(anomaly) AS box_anomaly,
       count(anomaly) AS n_cells
FROM a GROUP BY month_time"""


NINO34_HEATMAP_SQL = "WITH s AS (" + NINO34_BOX_SERIES_SQL + ")\nSELECT CAST(m.month AS INTEGER) AS month, " + ", ".join(
    f'max(box_anomaly) FILTER (WHERE year = {y}) AS "{y}"' for y in YEARS) + """
FROM range(1, 13) m(month) LEFT JOIN s ON s.month = m.month GROUP BY m.month"""


REGION_CELLS_SQL = "WITH " + RING_EDGES_CTE + "\nSELECT * FROM rc"


REGION_WEIGHTED_MEAN_SQL = "WITH " + MONTHLY_CTE + "," + RING_EDGES_CTE + """
SELECT rc.region_id, mv.variable, mv.month_time, mv.depth,
       sum(value * cos(radians(mv.lat))) / sum(CASE WHEN value IS NOT NULL THEN cos(radians(mv.lat)) END)
         AS weighted_mean,
       count(value) AS n_cells
FROM mv JOIN rc ON rc.lat = mv.lat AND rc.lon = mv.lon GROUP BY ALL"""


REGION_DEPTH_MAX_SQL = "WITH rw AS (" + REGION_WEIGHTED_MEAN_SQL + """)
SELECT region_id, variable, month_time, max(weighted_mean) AS max_weighted_mean,
       arg_max(depth, (weighted_mean, -depth)) FILTER (WHERE weighted_mean IS NOT NULL) AS depth_of_max,
       count(weighted_mean) AS n_levels
FROM rw WHERE depth IS NOT NULL GROUP BY region_id, variable, month_time"""


ZONAL_MEAN_AT_LATITUDE_SQL = with_ctes(MONTHLY_CTE) + f"""
, lats AS (SELECT DISTINCT {GRID_SQL} AS grid, lat FROM ocean_monthly),
pick AS (SELECT grid, arg_min(lat, (round(abs(lat + 20), 9), -lat)) AS lat FROM lats GROUP BY grid)
SELECT variable, month_time, depth, any_value(mv.lat) AS lat_used, avg(value) AS zonal_mean,
       count(value) AS n_lon
FROM mv JOIN pick p ON p.grid = {GRID_SQL} AND p.lat = mv.lat GROUP BY variable, month_time, depth"""


NEAREST_POINT_SERIES_SQL = f"""
WITH m AS (SELECT *, {GRID_SQL} AS grid FROM ocean_monthly),
plat AS (SELECT grid, arg_min(lat, (round(abs(lat + 1), 9), -lat)) AS lat FROM m GROUP BY grid),
plon AS (SELECT m.grid, m.lat, arg_min(m.lon, (round(abs(m.lon - 181), 9), -m.lon)) AS lon
         FROM m JOIN plat USING (grid, lat) GROUP BY m.grid, m.lat)
SELECT DISTINCT month_time, variable, depth, m.lat, m.lon, value
FROM m JOIN plon p ON p.grid = m.grid AND p.lat = m.lat AND p.lon = m.lon"""


SELECT_VARIABLES_SQL = """
SELECT month_time, variable, depth, lat, lon, value, tile_id, source_file FROM ocean_monthly
WHERE variable IN ('temp', 'salt')"""


DEPTH_LEVEL_SELECT_SQL = """
SELECT m.month_time, m.variable, m.depth, d.depth_idx, m.lat, m.lon, m.value
FROM ocean_monthly m JOIN depth_levels d ON d.depth = m.depth WHERE d.depth_idx = 0"""


BOX_SELECT_SQL = """
SELECT month_time, variable, depth, lat, lon, value FROM ocean_monthly
WHERE lat BETWEEN -5 AND 5 AND lon BETWEEN 190 AND 240
  AND year(timezone('UTC', month_time)) BETWEEN 2005 AND 2006"""


STRIDED_DECIMATION_SQL = f"""
WITH m AS (SELECT *, CASE WHEN {GRID_SQL} = 'u' THEN 0.05 ELSE 0 END AS off FROM ocean_monthly)
SELECT month_time, variable, m.depth, lat, lon, value FROM m LEFT JOIN depth_levels d ON d.depth = m.depth
WHERE CAST(round((lat - off + 74.95) / 0.1) AS BIGINT) % 100 = 0
  AND CAST(round((lon - off - 0.05) / 0.1) AS BIGINT) % 100 = 0
  AND (m.depth IS NULL OR d.depth_idx % 2 = 0)"""


TEMP_SALT_PAIRS_SQL = with_ctes(MONTHLY_CTE) + """
SELECT t.month_time, t.depth, t.lat, t.lon, t.value AS temp, s.value AS salt, -t.depth AS neg_depth
FROM mv t JOIN mv s ON t.month_time = s.month_time AND t.depth = s.depth AND t.lat = s.lat AND t.lon = s.lon
WHERE t.variable = 'temp' AND s.variable = 'salt' AND t.value IS NOT NULL AND s.value IS NOT NULL"""


CURRENT_SPEED_SQL = with_ctes(MONTHLY_CTE) + """
SELECT u.month_time, u.depth, u.lat, u.lon, u.value AS u, v.value AS v, sqrt(u.value * u.value + v.value * v.value) AS speed
FROM mv u JOIN mv v ON u.month_time = v.month_time AND u.depth IS NOT DISTINCT FROM v.depth
     AND u.lat = v.lat AND u.lon = v.lon
WHERE u.variable = 'u' AND v.variable = 'v'"""


BLOCK_MEAN_TIME_SQL = with_ctes(MONTHLY_CTE) + """
, b AS (SELECT *, CAST((row_number() OVER (PARTITION BY variable, depth, lat, lon ORDER BY month_time) - 1) // 3
                       AS INTEGER) AS block FROM mv)
SELECT variable, depth, lat, lon, block, make_timestamp(CAST(round(avg(epoch_us(month_time))) AS BIGINT)) AS block_time,
       avg(value) AS block_mean
FROM b GROUP BY variable, depth, lat, lon, block HAVING count(*) = 3"""


BLOCK_MEAN_SPACE_SQL = with_ctes(MONTHLY_CTE) + """
, b AS (SELECT *, CAST(floor(round((lat + 74.95) / 0.1) / 10) AS INTEGER) AS bj,
               CAST(floor(round((lon - 0.05) / 0.1) / 10) AS INTEGER) AS bi FROM mv WHERE variable = 'mld')
SELECT month_time, bj, bi, -74.95 + 0.1 * (10 * bj + 4.5) AS block_lat, 0.05 + 0.1 * (10 * bi + 4.5) AS block_lon,
       avg(value) AS block_mean, count(value) AS n_cells
FROM b GROUP BY month_time, bj, bi"""


INTERP_LINEAR_SQL = with_ctes(MONTHLY_CTE) + """
, s AS (SELECT variable, depth, lat, lon, epoch(month_time) AS t0, value AS v0,
               lead(epoch(month_time)) OVER w AS t1, lead(value) OVER w AS v1
        FROM mv WINDOW w AS (PARTITION BY variable, depth, lat, lon ORDER BY month_time)),
d AS (SELECT s.*, g.day * 86400 + 43200 AS t FROM s,
      LATERAL (SELECT * FROM range(CAST(ceil((t0 - 43200) / 86400) AS BIGINT),
                                   CAST(CASE WHEN t1 IS NULL THEN floor((t0 - 43200) / 86400)
                                             ELSE ceil((t1 - 43200) / 86400) - 1 END AS BIGINT) + 1) r(day)) g)
SELECT variable, depth, lat, lon, make_timestamp(CAST(t AS BIGINT) * 1000000) AS target_time,
       CASE WHEN t = t0 THEN v0 ELSE v0 + (v1 - v0) * (t - t0) / (t1 - t0) END AS value
FROM d"""
