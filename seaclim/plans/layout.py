"""Layout jobs: analysis-ready base store, time-major re-layout, nested series.

Time-major layout: rows of one depth level are grouped by spatial tile (120 x
120 cells) and sorted by cell, then time, so a later per-cell reduction reads
contiguous row groups. The rows are range-partitioned on the full sort key
(level, tile, cell, time) rather than hashed on the tile: a tile holding a hot
cell (a station sampled many times a day) is split across several tasks by
time instead of landing in one, while each output file still covers a
contiguous range of tiles and cells.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaclim.functions.grid import grid_of, lat_index, lon_index
from seaclim.operators.selection import level_depths
from seaclim.plans.outputs import RunLog, write_parquet
from seaclim.plans.stats import daily_current
from seaclim.session import run_dir, table_dir
from seaclim.sources.tables import Tables
from seaclim.plans.monthly import BLOCK_MEAN_SPACE_SQL
from seaclim.plans.sql_parts import CURRENT_CTE, with_ctes

TILE = 120
LAYOUT_COLUMNS = ["depth_idx", "tile_lat", "tile_lon", "lat_idx", "lon_idx", "obs_time", "depth",
                  "lat", "lon", "value"]
LAYOUT_SCHEMA = ("tile_lat int, tile_lon int, lat_idx int, lon_idx int, obs_time timestamp, depth double, lat double, "
                 "lon double, value double, depth_idx int")
LEVELS = 51


def time_major_rows(spark: SparkSession, root: str, variable: str, level_start: int = 0,
                    level_stop: int = LEVELS) -> DataFrame:
    """Current values of ``variable`` in a range of levels, with level, cell and tile indices.

    Rows without a level belong to the range that holds level 0. Only the range's depths are read and reduced.
    """
    levels = Tables(spark, root).depth_levels.select("depth", "depth_idx")
    depth = F.col("depth")
    if level_start <= 0 < level_stop:
        wanted = depth.isNull() | ~depth.isin(level_depths(levels, level_stop, LEVELS))
    else:
        wanted = depth.isin(level_depths(levels, level_start, level_stop))
    rows = daily_current(spark, root).filter((F.col("variable") == variable) & wanted).join(levels, "depth", "left")
    g = grid_of(F.col("variable"))
    rows = (rows.withColumn("lat_idx", lat_index(F.col("lat"), g))
            .withColumn("lon_idx", lon_index(F.col("lon"), g))
            .withColumn("tile_lat", F.floor(F.col("lat_idx") / TILE).cast("int"))
            .withColumn("tile_lon", F.floor(F.col("lon_idx") / TILE).cast("int")))
    return rows.select(*LAYOUT_COLUMNS)


def relayout(spark: SparkSession, root: str, variable: str = "temp", level_start: int = 0,
             level_stop: int = LEVELS, log: RunLog | None = None) -> str:
    """Write levels ``[level_start, level_stop)`` of the time-major table of ``variable``.

    Only the depth_idx partitions written are replaced (dynamic partition
    overwrite); other levels stay as they are. Spark stages the new files and
    swaps partitions at commit, so a run killed midway leaves earlier levels
    intact and rerunning the same range converges to the same table.
    2-D variables (no depth) form a single NULL level, written by the runs that include level 0.
    """
    rows = time_major_rows(spark, root, variable, level_start, level_stop)
    order = ["depth_idx", "tile_lat", "tile_lon", "lat_idx", "lon_idx", "obs_time"]
    laid = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    path = table_dir(spark, root, f"time_major_{variable}")
    started = datetime.now(timezone.utc)
    laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("depth_idx").parquet(path)
    if log is not None:
        log.record("layout", f"time_major_{variable}", path, started, variable)
    return path


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LAYOUT_SCHEMA).parquet(path).select(*LAYOUT_COLUMNS)


def relayout_time_major(spark: SparkSession, root: str, variable: str = "temp") -> DataFrame:
    """Re-lay all levels of ``variable`` time-major; return the table."""
    return read_layout(spark, relayout(spark, root, variable))


def relayout_resume_levels(spark: SparkSession, root: str, variable: str = "temp",
                           level_start: int = 0, level_stop: int = LEVELS) -> DataFrame:
    """Re-lay one range of levels; return the table with all levels written so far."""
    return read_layout(spark, relayout(spark, root, variable, level_start, level_stop))


def base_store_float32(spark: SparkSession, root: str, variable: str = "temp") -> DataFrame:
    """Write the base store of ``variable``: current values as float32, needed columns only."""
    cur = daily_current(spark, root).filter(F.col("variable") == variable)
    out = cur.select("obs_time", "depth", "lat", "lon", F.col("value").cast("float").alias("value"))
    path = write_parquet(out, run_dir(spark, f"base_store_{variable}"))
    return spark.read.parquet(path)


def cell_series_nested(spark: SparkSession, root: str, variable: str = "temp") -> DataFrame:
    """Each cell's full time series of ``variable`` as one time-ordered array.

    One row holds a cell's whole record, so this is for cells sampled at a steady rate;
    for long records read the time-major layout, which keeps a series together over many rows.
    """
    cur = daily_current(spark, root).filter(F.col("variable") == variable)
    v = F.col("value")
    return (cur.groupBy("depth", "lat", "lon")
            .agg(F.array_sort(F.collect_list(F.struct("obs_time", "value"))).alias("series"),
                 F.count(F.lit(1)).alias("n_times"), F.count(v).alias("n_values")))


# coarse blocks per tile side in the time-major layout of the coarsened data set
COARSE_TILE = 12
COARSE_COLUMNS = ["month_time", "bj", "bi", "block_lat", "block_lon", "block_mean", "n_cells"]


def coarsened_two_layouts(spark: SparkSession, root: str, variable: str = "mld",
                          block: int = 10) -> DataFrame:
    """Coarsen a 2-D variable to ``block`` x ``block`` cells and write it in two layouts.

    Space-major: files hold whole time steps, range-partitioned and sorted by
    time, then block row and column (maps of one month read few files).
    Time-major: files hold tiles of ``COARSE_TILE`` x ``COARSE_TILE`` blocks
    with each block's full series together, sorted by block then time (series
    of one place read few files). Both are range-partitioned on their full sort
    key, so no tile or time step is forced into one task. Returns both layouts
    read back, with a ``layout`` column; they hold the same rows.
    """
    from seaclim.operators.climatology import monthly_values
    from seaclim.operators.resample import block_mean_space
    m = Tables(spark, root).ocean_monthly.filter(F.col("variable") == variable)
    coarse = block_mean_space(monthly_values(m), block)
    out = run_dir(spark, f"coarsened_{variable}")
    space = ["month_time", "bj", "bi"]
    coarse.repartitionByRange(*space).sortWithinPartitions(*space).write.parquet(f"{out}/space_major")
    tiles = (coarse.withColumn("tile_j", F.floor(F.col("bj") / COARSE_TILE).cast("int"))
             .withColumn("tile_i", F.floor(F.col("bi") / COARSE_TILE).cast("int")))
    order = ["tile_j", "tile_i", "bj", "bi", "month_time"]
    tiles.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{out}/time_major")
    space_major = spark.read.parquet(f"{out}/space_major").select(F.lit("space_major").alias("layout"),
                                                                  *COARSE_COLUMNS)
    time_major = spark.read.parquet(f"{out}/time_major").select(F.lit("time_major").alias("layout"),
                                                                *COARSE_COLUMNS)
    return space_major.unionByName(time_major)


# DuckDB SQL stating what the queries above return, over the input tables as views.

BASE_STORE_FLOAT32_SQL = with_ctes(CURRENT_CTE) + """
SELECT obs_time, depth, lat, lon, CAST(value AS FLOAT) AS value FROM cur WHERE variable = 'temp'"""


RELAYOUT_TIME_MAJOR_SQL = with_ctes(CURRENT_CTE) + """
, r AS (SELECT d.depth_idx, c.*,
               CAST(round((c.lat - CASE WHEN c.grid = 'u' THEN 0.05 ELSE 0 END + 74.95) / 0.1) AS INTEGER) AS lat_idx,
               CAST(round((c.lon - CASE WHEN c.grid = 'u' THEN 0.05 ELSE 0 END - 0.05) / 0.1) AS INTEGER) AS lon_idx
        FROM cur c LEFT JOIN depth_levels d ON d.depth = c.depth WHERE c.variable = 'temp')
SELECT depth_idx, CAST(floor(lat_idx / 120) AS INTEGER) AS tile_lat, CAST(floor(lon_idx / 120) AS INTEGER) AS tile_lon,
       lat_idx, lon_idx, obs_time, depth, lat, lon, value FROM r"""


# both layouts hold exactly the coarsened rows
COARSENED_TWO_LAYOUTS_SQL = ("SELECT 'space_major' AS layout, * FROM (" + BLOCK_MEAN_SPACE_SQL + ")\nUNION ALL\n"
                             + "SELECT 'time_major' AS layout, * FROM (" + BLOCK_MEAN_SPACE_SQL + ")")
