"""Statistics jobs: composites and climatologies from the daily and monthly data.

Each public function takes a session and the folder holding the input tables and
returns the product as a DataFrame. Products that are files (the composite
table) are written under the session's work root and returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaclim.operators import climatology as clim
from seaclim.operators.curate import latest_arrivals, latest_packed, latest_values
from seaclim.operators.phases import PHASES, with_phase
from seaclim.operators.selection import year_range
from seaclim.plans import register
from seaclim.plans.outputs import RunLog, write_parquet
from seaclim.session import run_dir
from seaclim.sources.tables import Tables
from seaclim.plans.sql_parts import CURRENT_CTE, MONTHLY_CTE, PHASE_CTE, composite_sql, stats_sql, with_ctes

COMPOSITE_COLUMNS = ["variable", "phase", "month", "depth", "lat", "lon", "mean", "std", "min",
                     "max", "median", "quantile_05", "quantile_95", "n_values"]


def daily_current(spark: SparkSession, root: str) -> DataFrame:
    """Current decoded value per observation key: ``(variable, obs_time, depth, lat, lon, value)``."""
    t = Tables(spark, root)
    return latest_values(t.ocean_daily, t.var_encoding)


def phased_daily(spark: SparkSession, root: str, variable: str | None = None) -> DataFrame:
    """Current daily values, packed and decoded, of one variable if given, with their calendar month and its phase (NULL if unindexed)."""
    t = Tables(spark, root)
    values = latest_packed(t.ocean_daily, t.var_encoding).select(*clim.CELL, "month", "obs_time", "raw", "value")
    if variable is not None:
        values = values.filter(F.col("variable") == variable)
    return with_phase(values, "obs_time", t.climate_index)


def composite_daily_wide(spark: SparkSession, root: str, variable: str | None = None) -> DataFrame:
    """Dense wide composite of the daily data: one row per (cell, month), all phases."""
    return clim.densify_months(clim.composite_wide_packed(phased_daily(spark, root, variable), "obs_time",
                                                          Tables(spark, root).var_encoding))


COMPOSITE_INPUTS = ("ocean_daily", "var_encoding", "climate_index")


def stored_composite(spark: SparkSession, root: str, variable: str | None = None) -> str:
    """Folder of the newest stored daily composite of the present data, computed if there is none."""
    return register.stored(spark, root, "composite_stats_daily", COMPOSITE_INPUTS,
                           lambda: write_composite_daily(spark, root, variable=variable), variable)


def write_composite_daily(spark: SparkSession, root: str, log: RunLog | None = None, variable: str | None = None) -> str:
    """Compute the daily composite in one pass and write it partitioned by variable and phase.

    With ``variable``, only that variable is read and computed.

    The rows are rebalanced on the partition columns before the write, so each
    (variable, phase) folder gets files of the advisory partition size instead
    of one small file from every task.
    """
    result = clim.stack_phases(composite_daily_wide(spark, root, variable)).hint(
        "rebalance", "variable", "phase")
    return write_parquet(result, run_dir(spark, "composite_stats_daily"), ["variable", "phase"],
                         log=log, job="statistics", product="composite_stats_daily")


def read_composite(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*COMPOSITE_COLUMNS)


def composite_stats_daily(spark: SparkSession, root: str) -> DataFrame:
    """Seven statistics per variable, phase, calendar month and cell from daily data.

    The run is entered in the register of finished runs, so delivery and checks find its result.
    """
    inputs = register.input_stamp(spark, root, COMPOSITE_INPUTS)
    path = write_composite_daily(spark, root)
    register.enter(spark, root, "composite_stats_daily", None, inputs, path)
    return read_composite(spark, path)


def composite_stats_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    """The daily composite by GROUPING SETS, written partitioned by variable and phase; the same rows."""
    result = clim.composite_stats_grouping_sets(phased_daily(spark, root), "obs_time")
    path = write_parquet(result.hint("rebalance", "variable", "phase"), run_dir(spark, "composite_stats_grouping_sets"),
                         ["variable", "phase"])
    return read_composite(spark, path)


def composite_stats_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Seven statistics per variable, phase, calendar month and cell from the monthly product."""
    t = Tables(spark, root)
    values = with_phase(clim.monthly_values(t.ocean_monthly), "month_time", t.climate_index)
    return clim.composite_stats(values, "month_time").select(*COMPOSITE_COLUMNS)


def monthly_base_stats(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean and std (missing values propagate), min and max per cell."""
    return clim.base_stats(clim.monthly_values(Tables(spark, root).ocean_monthly))


def monthly_quantiles(spark: SparkSession, root: str, skip_missing: bool = False) -> DataFrame:
    """Monthly 5th percentile, median and 95th percentile per cell."""
    return clim.quantile_stats(clim.monthly_values(Tables(spark, root).ocean_monthly),
                               skip_missing=skip_missing)


def monthly_mean_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each calendar month over all years per cell."""
    return clim.mean_climatology(clim.monthly_values(Tables(spark, root).ocean_monthly))


def all_time_cell_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of each cell's whole daily record (quantiles from value histograms)."""
    out = clim.all_time_stats(daily_current(spark, root))
    return out.select("variable", "depth", "lat", "lon", "mean", "std", "min", "max", "median",
                      "quantile_05", "quantile_95", "n_values")


def cell_max_over_depth_month(spark: SparkSession, root: str) -> DataFrame:
    """Largest monthly climatology value of each horizontal cell over all depths and calendar months."""
    return (monthly_mean_climatology(spark, root).filter("depth is not null").groupBy("variable", "lat", "lon")
            .agg(F.max("clim_mean").alias("max_clim")))


def composite_run_selection(spark: SparkSession, root: str) -> DataFrame:
    """Stored statistics of the latest run of each variable, phase and kind, so that reruns never mix."""
    return clim.latest_runs(Tables(spark, root).stored_stats)


def combine_latest_runs(spark: SparkSession, root: str) -> DataFrame:
    """Stored statistics of each product's latest run side by side, one table per variable.

    The products with their latest runs are written beside the tables, as the register of this run.
    """
    stored = Tables(spark, root).stored_stats
    out = run_dir(spark, "combine_latest_runs")
    runs = write_parquet(clim.product_runs(stored), f"{out}/register")
    wide = clim.combine_runs(stored, spark.read.parquet(runs))
    path = write_parquet(wide.hint("rebalance", "variable"), f"{out}/tables", ["variable"])
    return spark.read.parquet(path).select(*wide.columns)


def products_to_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Stored statistics that are older than daily values that arrived or were corrected since, per calendar month."""
    t = Tables(spark, root)
    arrivals = with_phase(latest_arrivals(t.ocean_daily, t.var_encoding), "obs_time", t.climate_index)
    return clim.outdated_products(clim.product_runs(t.stored_stats), arrivals)


def time_of_extremes(spark: SparkSession, root: str) -> DataFrame:
    """When each cell reached its largest and smallest daily value, per calendar month."""
    return clim.time_of_extremes(daily_current(spark, root))


def quantile_depth_mean(spark: SparkSession, root: str) -> DataFrame:
    """95th percentile over time per depth, averaged over the depths of each cell."""
    return clim.quantile_depth_mean(daily_current(spark, root))


def subarea_min_max_strict(spark: SparkSession, root: str, lat_range=(-5.0, 5.0),
                           lon_range=(190.0, 240.0)) -> DataFrame:
    """Strict min and max over all time per cell of a lat-lon box."""
    cur = daily_current(spark, root).filter(F.col("lat").between(*lat_range)
                                            & F.col("lon").between(*lon_range))
    return clim.strict_min_max(cur)


def cell_depth_time_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean over all times and depths per horizontal cell of 3-D variables."""
    return clim.depth_time_mean(daily_current(spark, root))


def composite_mean_difference(spark: SparkSession, root: str) -> DataFrame:
    """Warm-event mean minus cold-event mean over all time per cell."""
    return clim.phase_mean_difference(phased_daily(spark, root))


def phase_stat_difference(spark: SparkSession, root: str) -> DataFrame:
    """Each monthly statistic during el_nino minus the same during la_nina."""
    return clim.phase_stat_difference(composite_daily_wide(spark, root))


def monthly_vs_daily_climatology(spark: SparkSession, root: str, first_year: int = 1993,
                                 last_year: int = 2022) -> DataFrame:
    """Monthly-product climatology against the one derived from daily values."""
    t = Tables(spark, root)
    monthly = clim.mean_climatology(clim.monthly_values(t.ocean_monthly)).select(
        *clim.CELL, "month", F.col("clim_mean").alias("monthly_clim"))
    # a timestamp range rather than year(obs_time), so Parquet row groups outside it are skipped
    daily = year_range(daily_current(spark, root), "obs_time", first_year, last_year)
    daily = clim.mean_climatology(daily, "obs_time").select(
        *clim.CELL, "month", F.col("clim_mean").alias("daily_clim"))
    keys = ["variable", "month", "depth", "lat", "lon"]
    cond = [monthly[k].eqNullSafe(daily[k]) for k in keys]
    joined = monthly.join(daily, cond, "inner")
    return joined.select(*[monthly[k] for k in keys], "monthly_clim", "daily_clim",
                         (F.col("monthly_clim") - F.col("daily_clim")).alias("difference"))


# DuckDB SQL stating what the queries above return, over the input tables as views.

COMPOSITE_STATS_DAILY_SQL = ("WITH " + CURRENT_CTE + "," + PHASE_CTE + ","
                         + composite_sql("src AS (SELECT * FROM cur)", "obs_time"))


COMPOSITE_STATS_MONTHLY_SQL = ("WITH " + MONTHLY_CTE + "," + PHASE_CTE + ","
                           + composite_sql("src AS (SELECT * FROM mv)", "month_time"))


MONTHLY_BASE_STATS_SQL = with_ctes(MONTHLY_CTE) + """
SELECT variable, CAST(month(timezone('UTC', month_time)) AS INTEGER) AS month, depth, lat, lon,
       CASE WHEN count(value) = count(*) THEN avg(value) END AS mean,
       CASE WHEN count(value) = count(*) THEN stddev_pop(value) END AS std,
       min(value) AS min, max(value) AS max
FROM mv GROUP BY ALL"""


MONTHLY_QUANTILES_SQL = with_ctes(MONTHLY_CTE) + """
SELECT variable, CAST(month(timezone('UTC', month_time)) AS INTEGER) AS month, depth, lat, lon,
       CASE WHEN count(value) = count(*) THEN quantile_cont(value, 0.05) END AS quantile_05,
       CASE WHEN count(value) = count(*) THEN quantile_cont(value, 0.5) END AS median,
       CASE WHEN count(value) = count(*) THEN quantile_cont(value, 0.95) END AS quantile_95
FROM mv GROUP BY ALL"""


MONTHLY_MEAN_CLIMATOLOGY_SQL = with_ctes(MONTHLY_CTE) + """
SELECT variable, CAST(month(timezone('UTC', month_time)) AS INTEGER) AS month, depth, lat, lon,
       avg(value) AS clim_mean, count(value) AS n_years
FROM mv GROUP BY ALL"""


ALL_TIME_CELL_STATS_SQL = with_ctes(CURRENT_CTE) + f"""
SELECT variable, depth, lat, lon, {stats_sql('value', False)} FROM cur GROUP BY ALL"""


COMBINE_LATEST_RUNS_SQL = """
WITH l AS (SELECT variable, phase, kind, max(run_time) AS run_time FROM stored_stats GROUP BY ALL),
s AS (SELECT DISTINCT s.* FROM stored_stats s SEMI JOIN l USING (variable, phase, kind, run_time)
      WHERE (kind = 'base_stats' AND stat IN ('mean', 'std', 'min', 'max')
             OR kind = 'quantile_stats' AND stat IN ('median', 'quantile_05', 'quantile_95'))
        AND phase IN ('alltime', 'neutral', 'la_nina', 'el_nino'))
SELECT variable, month, depth, lat, lon, """ + ", ".join(
    f"max(value) FILTER (WHERE stat = '{s}' AND phase = '{p}') AS {s}_{p}" for p in PHASES for s in clim.STATS) + """
FROM s GROUP BY ALL"""


PRODUCTS_TO_RERUN_SQL = with_ctes(CURRENT_CTE, PHASE_CTE) + """
, l AS (SELECT variable, phase, kind, max(run_time) AS run_time FROM stored_stats GROUP BY ALL),
o AS (SELECT variable, ingested_at, obs_time, CAST(month(timezone('UTC', obs_time)) AS INTEGER) AS month FROM cur),
q AS (SELECT *, 'alltime' AS phase FROM o UNION ALL
      SELECT o.*, ph.phase FROM o JOIN ph ON ph.month_start = CAST(date_trunc('month', timezone('UTC', obs_time)) AS DATE))
SELECT l.variable, l.phase, l.kind, CAST(m.month AS INTEGER) AS month, l.run_time, count(q.variable) AS n_observations,
       count(*) FILTER (WHERE q.ingested_at > l.run_time) AS n_newer, count(*) FILTER (WHERE q.ingested_at > l.run_time) > 0 AS needs_rerun
FROM l JOIN range(1, 13) m(month) ON true
LEFT JOIN q ON q.variable = l.variable AND q.phase = l.phase AND q.month = m.month GROUP BY ALL"""


TIME_OF_EXTREMES_SQL = with_ctes(CURRENT_CTE) + """
SELECT variable, CAST(month(timezone('UTC', obs_time)) AS INTEGER) AS month, depth, lat, lon,
       max(value) AS max_value, min(obs_time) FILTER (WHERE value = mx) AS time_of_max,
       min(value) AS min_value, min(obs_time) FILTER (WHERE value = mn) AS time_of_min
FROM (SELECT *, max(value) OVER w AS mx, min(value) OVER w AS mn FROM cur
      WINDOW w AS (PARTITION BY variable, month(timezone('UTC', obs_time)), depth, lat, lon))
GROUP BY ALL"""


QUANTILE_DEPTH_MEAN_SQL = with_ctes(CURRENT_CTE) + """
, q AS (SELECT variable, depth, lat, lon,
               CASE WHEN count(value) = count(*) THEN quantile_cont(value, 0.95) END AS q95
        FROM cur WHERE depth IS NOT NULL GROUP BY ALL)
SELECT variable, lat, lon, CASE WHEN count(q95) = count(*) THEN avg(q95) END AS q95_depth_mean,
       count(*) AS n_depths
FROM q GROUP BY ALL"""


SUBAREA_MIN_MAX_STRICT_SQL = with_ctes(CURRENT_CTE) + """
SELECT variable, depth, lat, lon,
       CASE WHEN count(value) = count(*) THEN min(value) END AS min_value,
       CASE WHEN count(value) = count(*) THEN max(value) END AS max_value, count(*) AS n_times
FROM cur WHERE lat BETWEEN -5 AND 5 AND lon BETWEEN 190 AND 240 GROUP BY ALL"""


CELL_DEPTH_TIME_MEAN_SQL = with_ctes(CURRENT_CTE) + """
SELECT variable, lat, lon, avg(value) AS mean_value, count(value) AS n_values
FROM cur WHERE depth IS NOT NULL GROUP BY ALL"""


COMPOSITE_MEAN_DIFFERENCE_SQL = with_ctes(CURRENT_CTE, PHASE_CTE) + """
, v AS (SELECT c.*, p.phase FROM cur c
        LEFT JOIN ph p ON p.month_start = CAST(date_trunc('month', timezone('UTC', c.obs_time)) AS DATE))
SELECT variable, depth, lat, lon, avg(value) FILTER (WHERE phase = 'el_nino') AS mean_el_nino,
       avg(value) FILTER (WHERE phase = 'la_nina') AS mean_la_nina,
       avg(value) FILTER (WHERE phase = 'el_nino') - avg(value) FILTER (WHERE phase = 'la_nina') AS difference
FROM v GROUP BY ALL"""


PHASE_STAT_DIFFERENCE_SQL = "WITH comp AS (" + COMPOSITE_STATS_DAILY_SQL + ")\n" + """
SELECT e.variable, e.month, e.depth, e.lat, e.lon,
       e.mean - l.mean AS mean_diff, e.std - l.std AS std_diff, e.min - l.min AS min_diff,
       e.max - l.max AS max_diff, e.median - l.median AS median_diff,
       e.quantile_05 - l.quantile_05 AS quantile_05_diff, e.quantile_95 - l.quantile_95 AS quantile_95_diff
FROM comp e JOIN comp l ON e.variable = l.variable AND e.month = l.month
     AND e.depth IS NOT DISTINCT FROM l.depth AND e.lat = l.lat AND e.lon = l.lon
WHERE e.phase = 'el_nino' AND l.phase = 'la_nina'"""


MONTHLY_VS_DAILY_CLIMATOLOGY_SQL = with_ctes(CURRENT_CTE, MONTHLY_CTE) + """
, mc AS (SELECT variable, CAST(month(timezone('UTC', month_time)) AS INTEGER) AS month, depth, lat, lon,
                avg(value) AS monthly_clim FROM mv GROUP BY ALL),
dc AS (SELECT variable, CAST(month(timezone('UTC', obs_time)) AS INTEGER) AS month, depth, lat, lon,
              avg(value) AS daily_clim FROM cur
       WHERE year(timezone('UTC', obs_time)) BETWEEN 1993 AND 2022 GROUP BY ALL)
SELECT mc.variable, mc.month, mc.depth, mc.lat, mc.lon, monthly_clim, daily_clim,
       monthly_clim - daily_clim AS difference
FROM mc JOIN dc ON mc.variable = dc.variable AND mc.month = dc.month
     AND mc.depth IS NOT DISTINCT FROM dc.depth AND mc.lat = dc.lat AND mc.lon = dc.lon"""


CELL_MAX_OVER_DEPTH_MONTH_SQL = f"""
SELECT variable, lat, lon, max(clim_mean) AS max_clim FROM ({MONTHLY_MEAN_CLIMATOLOGY_SQL})
WHERE depth IS NOT NULL GROUP BY ALL"""


COMPOSITE_RUN_SELECTION_SQL = """
SELECT DISTINCT * FROM stored_stats s
WHERE run_time = (SELECT max(run_time) FROM stored_stats l
                  WHERE l.variable = s.variable AND l.phase = s.phase AND l.kind = s.kind)"""
