"""Curation jobs: decode and quarantine, upsert of current values, and checks on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seaclim.functions.timeutil import utc_year
from seaclim.operators import quality
from seaclim.operators.climatology import monthly_values
from seaclim.operators.curate import CURRENT_COLUMNS, candidate_rows, decode_values, reduce_by_year
from seaclim.operators.phases import in_phase
from seaclim.operators.selection import first_days
from seaclim.plans.outputs import write_parquet
from seaclim.plans.stats import daily_current
from seaclim.session import run_dir, table_dir
from seaclim.sources.tables import SCHEMAS, Tables
from seaclim.sources.versions import VersionedTable
from seaclim.plans.sql_parts import CURRENT_CTE, MONTHLY_CTE, PHASE_CTE, with_ctes

CURATED_PARTITIONS = ["variable", "obs_year"]


def decode_daily_values(spark: SparkSession, root: str) -> DataFrame:
    """Decode every raw daily row; write the decoded table and a quarantine of unusable rows.

    The decoded table is partitioned by status. Usable rows, nearly all, go straight to
    their own folder, so that only the others are sorted by status to be written. The
    quarantine is a filtered read of the written table.
    """
    t = Tables(spark, root)
    out = run_dir(spark, "decode_daily_values")
    rows = decode_values(t.ocean_daily, t.var_encoding)
    write_parquet(rows.filter(F.col("status") == "ok").drop("status"), f"{out}/decoded/status=ok")
    write_parquet(rows.filter(F.col("status") != "ok"), f"{out}/decoded", ["status"], mode="append")
    decoded = spark.read.parquet(f"{out}/decoded")
    write_parquet(decoded.filter(F.col("status") != "ok"), f"{out}/quarantine")
    return decoded.select("obs_time", "variable", "grid", "depth", "lat", "lon", "raw",
                          "ingested_at", "source_file", "value", "status")


CURRENT_SCHEMA = T.StructType([
    *[SCHEMAS["ocean_daily"][c] for c in ("variable", "obs_time", "depth", "lat", "lon", "grid", "raw")],
    T.StructField("value", T.DoubleType()), SCHEMAS["ocean_daily"]["ingested_at"], SCHEMAS["ocean_daily"]["source_file"],
    T.StructField("obs_year", T.IntegerType())])


def current_table(spark: SparkSession, path: str) -> VersionedTable:
    """The curated table at ``path``: one current row per observation key, partitioned by variable and year."""
    return VersionedTable(spark, path, CURRENT_SCHEMA, CURATED_PARTITIONS)


def upsert_curated(spark: SparkSession, incoming: DataFrame, table: str) -> set[tuple]:
    """Merge a batch of candidate rows into the curated table at ``table``; returns the partitions it changed.

    Only the (variable, year) partitions that the batch touches are read and written, once. Their current
    rows are merged with the batch into new versions, which then replace the old ones in one commit. A run that
    was stopped before leaves the table unchanged. The merge keeps the latest version of a key, so rerunning
    a batch, or running batches in any order, converges to the same table.
    """
    def partition_sizes(rows: DataFrame) -> dict[tuple, int]:
        return {tuple(key): n for *key, n in rows.groupBy(*CURATED_PARTITIONS).count().collect()}

    store = current_table(spark, table)
    rows = incoming.withColumn("obs_year", utc_year("obs_time"))
    sizes = partition_sizes(rows)
    if store.partitions():
        columns = CURRENT_SCHEMA.names
        rows = store.read(set(sizes)).select(columns).unionByName(rows.select(columns))
        sizes = partition_sizes(rows)
    return store.replace(reduce_by_year(rows, list(sizes.values())), rebalance=False)


def curated_table(spark: SparkSession, root: str) -> str:
    return table_dir(spark, root, "daily_current")


def daily_current_values(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the folder's daily rows into its curated table and return the table."""
    t = Tables(spark, root)
    table = curated_table(spark, root)
    upsert_curated(spark, candidate_rows(t.ocean_daily, t.var_encoding), table)
    return current_table(spark, table).read().select(*CURRENT_COLUMNS)


def duplicate_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Observation keys of the raw daily table that occur on more than one row."""
    return quality.duplicate_keys(Tables(spark, root).ocean_daily)


def missing_count(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per variable in the curated daily values and the monthly product."""
    daily = quality.missing_share(daily_current(spark, root), "daily")
    monthly = quality.missing_share(monthly_values(Tables(spark, root).ocean_monthly),
                                    "monthly")
    return daily.unionByName(monthly)


def period_length_check(spark: SparkSession, root: str) -> DataFrame:
    """Time coverage of each variable of the curated daily values."""
    return quality.period_length(daily_current(spark, root))


def value_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Range of decoded values per variable and the count of negative values."""
    return quality.value_range(daily_current(spark, root))


def first_time_steps(spark: SparkSession, root: str, n: int = 366) -> DataFrame:
    """Current values of the ``n`` earliest observed days."""
    t = Tables(spark, root)
    known = t.ocean_daily.join(t.var_encoding, "variable", "left_semi")
    return first_days(daily_current(spark, root), known, n).select("variable", "obs_time", "depth", "lat", "lon", "value")


def event_day_values(spark: SparkSession, root: str, phase: str = "el_nino") -> DataFrame:
    """Current values on days whose month has the given phase."""
    chosen = daily_current(spark, root).filter(in_phase("obs_time", Tables(spark, root).climate_index, phase))
    return chosen.select("variable", "obs_time", "depth", "lat", "lon", "value", F.lit(phase).alias("phase"))


# DuckDB SQL stating what the queries above return, over the input tables as views.

DECODE_DAILY_VALUES_SQL = """
SELECT d.obs_time, d.variable, d.grid, d.depth, d.lat, d.lon, d.raw, d.ingested_at, d.source_file,
       CASE WHEN s.status = 'ok' THEN CAST(d.raw AS DOUBLE) * e.scale_factor + e.add_offset END AS value, s.status
FROM ocean_daily d LEFT JOIN var_encoding e ON d.variable = e.variable,
LATERAL (SELECT CASE WHEN e.variable IS NULL THEN 'unknown_variable'
                     WHEN d.grid <> e.grid OR (d.depth IS NULL) = e.has_depth THEN 'bad_shape'
                     WHEN d.raw IS NULL THEN 'null'
                     WHEN d.raw = e.fill_value THEN 'fill'
                     WHEN d.raw < e.valid_min OR d.raw > e.valid_max THEN 'out_of_range'
                     ELSE 'ok' END AS status) s"""


DAILY_CURRENT_VALUES_SQL = with_ctes(CURRENT_CTE) + "SELECT * FROM cur"


DUPLICATE_KEY_CHECK_SQL = """
SELECT variable, obs_time, depth, lat, lon, count(*) AS n_rows, count(DISTINCT ingested_at) AS n_versions,
       count(DISTINCT raw) + max(CASE WHEN raw IS NULL THEN 1 ELSE 0 END) AS n_raw_values,
       count(DISTINCT (grid, raw, tile_id, source_file, ingested_at)) = 1 AS exact_repeats
FROM ocean_daily GROUP BY variable, obs_time, depth, lat, lon HAVING count(*) > 1"""


MISSING_COUNT_SQL = with_ctes(CURRENT_CTE, MONTHLY_CTE) + """
SELECT 'daily' AS source, variable, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       (count(*) - count(value)) / count(*) AS missing_share FROM cur GROUP BY variable
UNION ALL
SELECT 'monthly', variable, count(*), count(*) - count(value), (count(*) - count(value)) / count(*)
FROM mv GROUP BY variable"""


PERIOD_LENGTH_CHECK_SQL = with_ctes(CURRENT_CTE) + """
, d AS (SELECT DISTINCT variable, CAST(timezone('UTC', obs_time) AS DATE) AS day FROM cur)
SELECT variable, count(*) AS n_days, min(day) AS first_date, max(day) AS last_date,
       CAST(date_diff('day', min(day), max(day)) + 1 - count(*) AS BIGINT) AS n_gap_days,
       CAST(11322 AS BIGINT) AS expected_days,
       count(*) = 11322 AND min(day) = DATE '1993-01-01' AND max(day) = DATE '2023-12-31' AS complete
FROM d GROUP BY variable"""


VALUE_RANGE_CHECK_SQL = with_ctes(CURRENT_CTE) + """
SELECT variable, min(value) AS min_value, max(value) AS max_value, count(*) FILTER (WHERE value < 0) AS n_negative,
       count(value) AS n_values FROM cur GROUP BY variable"""


FIRST_TIME_STEPS_SQL = with_ctes(CURRENT_CTE) + """
, days AS (SELECT DISTINCT CAST(timezone('UTC', obs_time) AS DATE) AS day FROM cur ORDER BY day LIMIT 366)
SELECT variable, obs_time, depth, lat, lon, value FROM cur
WHERE CAST(timezone('UTC', obs_time) AS DATE) IN (SELECT day FROM days)"""


EVENT_DAY_VALUES_SQL = with_ctes(CURRENT_CTE, PHASE_CTE) + """
SELECT c.variable, c.obs_time, c.depth, c.lat, c.lon, c.value, p.phase FROM cur c
JOIN ph p ON p.month_start = CAST(date_trunc('month', timezone('UTC', c.obs_time)) AS DATE)
WHERE p.phase = 'el_nino'"""
