"""Combine, deliver and verify the composite; checks on its content.

The composite is stored partitioned by variable and phase. Combining, delivering and
checking read the newest stored one that the register of finished runs names for the
present data, and compute it only if there is none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaclim.functions.grid import VARIABLES
from seaclim.functions.missing import STATS
from seaclim.operators import quality
from seaclim.operators import reshape as rsh
from seaclim.plans.outputs import RunLog, write_parquet
from seaclim.plans.stats import composite_daily_wide, read_composite, stored_composite, write_composite_daily
from seaclim.session import run_dir
from seaclim.sources.tables import SCHEMAS, Tables, conform
from seaclim.plans.stats import COMPOSITE_STATS_DAILY_SQL

DELIVERY_KEY = ["phase", "variable", "month", "depth", "lat", "lon"]
DELIVERY_COLUMNS = [*DELIVERY_KEY, *STATS]


def combine_variable(spark: SparkSession, composite_path: str, variable: str,
                     log: RunLog | None = None) -> str:
    """Check key uniqueness of one variable's composite rows, pivot wide, write the table."""
    rows = read_composite(spark, composite_path).filter(F.col("variable") == variable)
    rsh.check_unique(rows, ["phase", "month", "depth", "lat", "lon"], f"composite of {variable}")
    return write_parquet(rsh.to_wide(rows, variable), run_dir(spark, f"combine_stats_wide_{variable}"),
                         log=log, job="combine", product="combine_stats_wide", variable=variable)


def combine_stats_wide(spark: SparkSession, root: str, variable: str = "temp") -> DataFrame:
    """One wide table per cell and month holding every statistic and phase of a variable."""
    path = combine_variable(spark, stored_composite(spark, root, variable), variable)
    return spark.read.parquet(path)


def combine_all(spark: SparkSession, root: str, variables=VARIABLES) -> dict[str, str]:
    composite = stored_composite(spark, root)
    return {v: combine_variable(spark, composite, v) for v in variables}


def stats_unpivot_names(spark: SparkSession, root: str) -> DataFrame:
    """Wide statistic columns of all variables back to long rows, names parsed."""
    parts = [rsh.unpivot_names(spark.read.parquet(p)) for p in combine_all(spark, root).values()]
    return reduce(DataFrame.unionByName, parts)


def expected_columns_check(spark: SparkSession, root: str) -> DataFrame:
    """Expected ``{stat}_{variable}_{phase}`` names absent from the combined wide tables."""
    return missing_columns(spark, combine_all(spark, root))


def missing_columns(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Expected names that the stored wide table of their variable lacks; only schemas are read.

    ``tables`` maps variables to folders; a variable without one lacks all its names.
    """
    present = {v: set(spark.read.parquet(p).columns) for v, p in tables.items()}
    missing = [(name, v) for name, v in rsh.expected_names() if name not in present.get(v, set())]
    return spark.createDataFrame(missing, "missing_name string, variable string")


def deliver(spark: SparkSession, composite_path: str, log: RunLog | None = None) -> str:
    """One folder per phase / variable / two-digit month, one float32 file in each.

    Rows are hash-partitioned on the folder keys so each folder is written by a
    single task, hence a single file.
    """
    rows = read_composite(spark, composite_path)
    out = rows.select("phase", "variable", F.lpad(F.col("month").cast("string"), 2, "0").alias("month"),
                      "depth", "lat", "lon", *[F.col(s).cast("float").alias(s) for s in STATS])
    path = run_dir(spark, "deliver_month_files")
    return write_parquet(out.repartition("phase", "variable", "month"), path,
                         ["phase", "variable", "month"], log=log, job="delivery",
                         product="deliver_month_files")


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Delivered files read back; phase, variable and month come from the folder names."""
    back = (spark.read.option("basePath", path).parquet(path)
            .withColumn("month", F.col("month").cast("int"))
            .withColumn("phase", F.col("phase").cast("string"))
            .withColumn("variable", F.col("variable").cast("string")))
    return back.select(*DELIVERY_COLUMNS)


def deliver_month_files(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the daily composite per phase, variable and month; return it read back."""
    return read_delivery(spark, deliver(spark, stored_composite(spark, root)))


def rounded_composite(spark: SparkSession, composite_path: str) -> DataFrame:
    rows = read_composite(spark, composite_path)
    return rows.select(*DELIVERY_KEY, *[F.col(s).cast("float").alias(s) for s in STATS])


def delivery_roundtrip_check(spark: SparkSession, root: str) -> DataFrame:
    """Keys missing from, extra in, or different in the delivery against the composite."""
    composite = stored_composite(spark, root)
    delivered = read_delivery(spark, deliver(spark, composite))
    return quality.table_differences(rounded_composite(spark, composite), delivered,
                                     DELIVERY_KEY, list(STATS))


def delivered_vs_final_check(spark: SparkSession, root: str) -> DataFrame:
    """Delivered month files against the combined wide tables, cell by cell: counts per variable, phase, statistic and month."""
    composite = stored_composite(spark, root)
    delivered = read_delivery(spark, deliver(spark, composite))
    variables = [r.variable for r in read_composite(spark, composite).select("variable").distinct().collect()]
    final = [rsh.phase_rows(spark.read.parquet(combine_variable(spark, composite, v)), v) for v in variables]
    if not final:
        final = [delivered.limit(0)]
    return quality.cell_differences(delivered, reduce(DataFrame.unionByName, final))


def phase_identity_check(spark: SparkSession, root: str) -> DataFrame:
    """How often the phase variants of each statistic are identical."""
    return quality.phase_identity(composite_daily_wide(spark, root))


def stat_order_check(spark: SparkSession, root: str) -> DataFrame:
    """Composite rows whose statistics break their natural order."""
    return quality.stat_order(composite_daily_wide(spark, root))


def compressed_rewrite(spark: SparkSession, root: str, level: int = 4) -> DataFrame:
    """Rewrite the monthly product with zstd at ``level``; return it read back."""
    m = conform(Tables(spark, root).ocean_monthly, SCHEMAS["ocean_monthly"], "ocean_monthly")
    path = write_parquet(m, run_dir(spark, "compressed_rewrite"), compression="zstd",
                         **{"parquet.compression.codec.zstd.level": str(level)})
    return spark.read.parquet(path).select(*m.columns)


def job_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Run the statistics, layout and delivery jobs with logging; return this run's log rows."""
    from seaclim.plans.layout import relayout
    log = RunLog(spark, root)
    composite = write_composite_daily(spark, root, log=log)
    for v in VARIABLES:
        combine_variable(spark, composite, v, log=log)
    relayout(spark, root, "temp", 0, 51, log=log)
    deliver(spark, composite, log=log)
    return log.table().filter(F.col("run_id") == log.run_id)


# DuckDB SQL stating what the queries above return, over the input tables as views.

DELIVERED_VS_FINAL_CHECK_SQL = "WITH comp AS (" + COMPOSITE_STATS_DAILY_SQL + ")\n" + """
, s AS (SELECT unnest(['mean', 'std', 'min', 'max', 'median', 'quantile_05', 'quantile_95']) AS stat)
SELECT variable, phase, stat, month, count(*) AS n_cells, 0 AS n_only_delivered, 0 AS n_only_final, 0 AS n_differ,
       CASE WHEN count(CASE stat WHEN 'mean' THEN mean WHEN 'std' THEN std WHEN 'min' THEN min WHEN 'max' THEN max
                       WHEN 'median' THEN median WHEN 'quantile_05' THEN quantile_05 ELSE quantile_95 END) > 0 THEN 0.0 END AS max_abs_diff
FROM comp, s GROUP BY ALL"""


COMPRESSED_REWRITE_SQL = "SELECT month_time, variable, depth, lat, lon, value, tile_id, source_file FROM ocean_monthly"


STAT_ORDER_CHECK_SQL = "WITH comp AS (" + COMPOSITE_STATS_DAILY_SQL + ")\n" + """
, j AS (SELECT c.*, a.max AS all_max, a.min AS all_min FROM comp c JOIN comp a
        ON a.phase = 'alltime' AND a.variable = c.variable AND a.month = c.month
       AND a.depth IS NOT DISTINCT FROM c.depth AND a.lat = c.lat AND a.lon = c.lon),
k AS (SELECT *, CASE
    WHEN list_sort(list_filter([min, quantile_05, median, quantile_95, max], lambda x: x IS NOT NULL))
         <> list_filter([min, quantile_05, median, quantile_95, max], lambda x: x IS NOT NULL) THEN 'quantile_order'
    WHEN list_sort(list_filter([min, mean, max], lambda x: x IS NOT NULL))
         <> list_filter([min, mean, max], lambda x: x IS NOT NULL) THEN 'mean_range'
    WHEN std < 0 THEN 'std_sign'
    WHEN phase <> 'alltime' AND max > all_max THEN 'phase_max'
    WHEN phase <> 'alltime' AND min < all_min THEN 'phase_min' END AS rule FROM j)
SELECT variable, phase, month, depth, lat, lon, rule FROM k WHERE rule IS NOT NULL"""


PHASE_IDENTITY_CHECK_SQL = "WITH comp AS (" + COMPOSITE_STATS_DAILY_SQL + ")\n" + """
, l AS (UNPIVOT comp ON mean, std, min, max, median, quantile_05, quantile_95 INTO NAME stat VALUE val),
w AS (SELECT variable, stat, month, depth, lat, lon,
             max(val) FILTER (WHERE phase = 'el_nino') AS e, max(val) FILTER (WHERE phase = 'la_nina') AS la,
             max(val) FILTER (WHERE phase = 'neutral') AS n
      FROM l GROUP BY ALL)
SELECT variable, stat, count(*) FILTER (WHERE e IS NOT NULL AND la IS NOT NULL AND n IS NOT NULL) AS n_cells,
       count(*) FILTER (WHERE abs(e - la) <= 1e-12 * greatest(abs(e), abs(la)) AND abs(la - n) <= 1e-12 * greatest(abs(la), abs(n))) AS n_all_equal,
       count(*) FILTER (WHERE e IS NOT NULL AND la IS NOT NULL AND n IS NOT NULL AND (abs(e - la) <= 1e-12 * greatest(abs(e), abs(la)) OR abs(la - n) <= 1e-12 * greatest(abs(la), abs(n)) OR abs(e - n) <= 1e-12 * greatest(abs(e), abs(n))))
         AS n_any_two_equal,
       CASE WHEN count(*) FILTER (WHERE e IS NOT NULL AND la IS NOT NULL AND n IS NOT NULL) > 0 THEN
         count(*) FILTER (WHERE e IS NOT NULL AND la IS NOT NULL AND n IS NOT NULL AND (abs(e - la) <= 1e-12 * greatest(abs(e), abs(la)) OR abs(la - n) <= 1e-12 * greatest(abs(la), abs(n)) OR abs(e - n) <= 1e-12 * greatest(abs(e), abs(n))))
         / count(*) FILTER (WHERE e IS NOT NULL AND la IS NOT NULL AND n IS NOT NULL) END AS share_any_two
FROM w GROUP BY variable, stat"""
