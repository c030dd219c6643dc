"""Catalogue jobs: search, distinct values, clean listing, names, discovery, loading hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaclim.session import run_dir
from seaclim.sources import catalog as cat
from seaclim.sources.tables import SCHEMAS, Tables

DAILY_COLUMNS = [f.name for f in SCHEMAS["ocean_daily"].fields]


def catalog_search(spark: SparkSession, root: str, variables=("temp",),
                   time_periods=("daily",)) -> DataFrame:
    return cat.search(Tables(spark, root).file_catalog, variables, time_periods)


def catalog_unique_values(spark: SparkSession, root: str) -> DataFrame:
    return cat.unique_values(Tables(spark, root).file_catalog)


def catalog_latest_listing(spark: SparkSession, root: str) -> DataFrame:
    return cat.latest_listing(Tables(spark, root).file_catalog)


def file_period_from_name(spark: SparkSession, root: str) -> DataFrame:
    return cat.period_from_name(Tables(spark, root).file_catalog)


def path_discovery(spark: SparkSession, root: str, extension: str = ".nc",
                   search_string: str = "_temp_", search_string2: str | None = "1995") -> DataFrame:
    return cat.discover(Tables(spark, root).file_catalog, extension, search_string, search_string2)


def source_path_csv(spark: SparkSession, root: str, extension: str = ".nc",
                    search_string: str = "_temp_", search_string2: str | None = "1995") -> DataFrame:
    """Export the discovered source paths as one header CSV (position, path); return it read back.

    The list has one line per catalogued file, a few thousand for the whole
    collection, and one file is the product.
    """
    paths = path_discovery(spark, root, extension, search_string, search_string2)
    out = run_dir(spark, "source_path_csv")
    (paths.select("position", "path").orderBy("position").coalesce(1)
     .write.option("header", True).csv(out))
    back = spark.read.schema("position int, path string").option("header", True).csv(out)
    return back.select("path", F.col("position").cast("int").alias("position"))


def catalog_hit_rows(spark: SparkSession, root: str, variables=("temp",),
                     time_periods=("daily", "hourly")) -> DataFrame:
    """Daily rows of every file the catalogue search returns.

    The hit list grows with the catalogue, so it is not broadcast blindly: the
    semi join is left to the planner, and adaptive execution turns it into a
    broadcast only when the hit list measured at run time is small.
    """
    t = Tables(spark, root)
    hits = cat.search(t.file_catalog, variables, time_periods).select("path")
    daily = t.ocean_daily
    return (daily.join(hits, daily["source_file"] == hits["path"], "left_semi")
            .select(*DAILY_COLUMNS))


def ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The catalogued files against the files that the loaded rows name, with rows that don't belong in their file."""
    t = Tables(spark, root)
    loaded = cat.rows_per_file(t.ocean_daily, "obs_time").unionByName(cat.rows_per_file(t.ocean_monthly, "month_time"))
    return cat.reconcile(t.file_catalog, loaded)


# DuckDB SQL stating what the queries above return, over the input tables as views.

INGEST_RECONCILIATION_SQL = """
WITH r AS (SELECT source_file AS path, variable, timezone('UTC', obs_time) AS t FROM ocean_daily
           UNION ALL SELECT source_file, variable, timezone('UTC', month_time) FROM ocean_monthly),
l AS (SELECT path, lower(trim(variable)) AS v, year, month FROM file_catalog
      QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) = 1)
SELECT coalesce(r.path, l.path) AS path,
       CASE WHEN any_value(l.path) IS NULL THEN 'unlisted' WHEN count(r.path) = 0 THEN 'not_loaded' ELSE 'loaded' END AS status,
       count(r.path) AS n_rows,
       CASE WHEN any_value(l.path) IS NOT NULL THEN count(*) FILTER (
         WHERE r.variable <> v OR year(t) <> year OR coalesce(month(t) <> month, false)) END AS n_misplaced
FROM r FULL JOIN l ON r.path = l.path GROUP BY 1"""

CATALOG_SEARCH_SQL = """
SELECT path, file_id, lower(trim(variable)) AS variable, time_period, year, month FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn
  FROM file_catalog WHERE lower(trim(variable)) IN ('temp') AND time_period IN ('daily'))
WHERE rn = 1"""


CATALOG_UNIQUE_VALUES_SQL = """
WITH v AS (SELECT DISTINCT 'variable' AS column_name, lower(trim(variable)) AS value FROM file_catalog
           UNION SELECT 'time_period', time_period FROM file_catalog
           UNION SELECT 'source', source FROM file_catalog
           UNION SELECT 'domain', domain FROM file_catalog)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY CAST(value AS BLOB)) AS INTEGER) AS position
FROM v WHERE value IS NOT NULL"""


CATALOG_LATEST_LISTING_SQL = """
SELECT path, file_id, lower(trim(variable)) AS variable, time_period, source, domain, tile_id, year, month,
       file_bytes, modified_at, n_listings FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY path) AS n_listings FROM file_catalog)
WHERE rn = 1"""


CATALOG_HIT_ROWS_SQL = """
SELECT * FROM ocean_daily WHERE source_file IN (
  SELECT path FROM file_catalog WHERE lower(trim(variable)) = 'temp' AND time_period IN ('daily', 'hourly'))"""


FILE_PERIOD_FROM_NAME_SQL = r"""
WITH n AS (SELECT path, year, month, regexp_extract(path, '([^/]*)$', 1) AS name FROM file_catalog),
p AS (SELECT *,
        CASE WHEN regexp_matches(name, '_(\d{4})_(\d{2})\.') THEN CAST(regexp_extract(name, '_(\d{4})_(\d{2})\.', 1) AS INTEGER)
             WHEN regexp_matches(name, '_(\d{4})(\d{2})_') THEN CAST(regexp_extract(name, '_(\d{4})(\d{2})_', 1) AS INTEGER)
             WHEN regexp_matches(name, '_month_(\d{4})\.') THEN CAST(regexp_extract(name, '_month_(\d{4})\.', 1) AS INTEGER)
        END AS name_year,
        CASE WHEN regexp_matches(name, '_(\d{4})_(\d{2})\.') THEN CAST(regexp_extract(name, '_(\d{4})_(\d{2})\.', 2) AS INTEGER)
             WHEN regexp_matches(name, '_(\d{4})(\d{2})_') THEN CAST(regexp_extract(name, '_(\d{4})(\d{2})_', 2) AS INTEGER)
        END AS name_month FROM n)
SELECT path, any_value(name_year) AS name_year, any_value(name_month) AS name_month,
       bool_and(year IS NOT DISTINCT FROM name_year AND month IS NOT DISTINCT FROM name_month) AS agrees
FROM p GROUP BY path"""


PATH_DISCOVERY_SQL = """
SELECT path, CAST(row_number() OVER (ORDER BY CAST(path AS BLOB)) AS INTEGER) AS position FROM (
  SELECT DISTINCT path FROM file_catalog
  WHERE ends_with(path, '.nc') AND contains(path, '_temp_') AND contains(path, '1995'))"""


# the exported file holds exactly the discovered list
SOURCE_PATH_CSV_SQL = PATH_DISCOVERY_SQL
