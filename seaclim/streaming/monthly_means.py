"""Monthly means per cell that follow the daily rows and their corrections as they arrive.

The stream keeps two tables: the current value of every observation, and the means of every (variable, year)
computed from them. After a micro-batch only the means of the years it changed are computed anew. A late
correction thus takes the old value out of its month's mean, and a batch that comes again after a stop,
even one between the two tables, gives the same means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seaclim.functions.timeutil import utc_month_start
from seaclim.plans.curate import CURATED_PARTITIONS, current_table, upsert_curated
from seaclim.plans.sql_parts import CURRENT_CTE, with_ctes
from seaclim.session import table_dir
from seaclim.sources.tables import Tables, table_path
from seaclim.sources.versions import VersionedTable
from seaclim.streaming.ingest import start_batches

MEAN_KEY = ["variable", "month_start", "depth", "lat", "lon"]
MEAN_SCHEMA = T.StructType([
    T.StructField("variable", T.StringType()), T.StructField("month_start", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in ("depth", "lat", "lon", "mean_value")],
    T.StructField("n_values", T.LongType()), T.StructField("obs_year", T.IntegerType())])


def means_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, MEAN_SCHEMA, CURATED_PARTITIONS)


def monthly_means(current: DataFrame) -> DataFrame:
    """Mean and number of the non-missing current values per variable, UTC month, depth and cell."""
    return (current.groupBy("variable", utc_month_start("obs_time").alias("month_start"), "depth", "lat", "lon")
            .agg(F.avg("value").alias("mean_value"), F.count("value").alias("n_values"))
            .withColumn("obs_year", F.year("month_start")))


def start_means(spark: SparkSession, source: str, encoding: DataFrame, table: str, checkpoint: str, **options):
    """Keep ``{table}/means`` up to date with the daily rows of ``source`` (``options`` as in ``start_batches``)."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changed = upsert_curated(session, batch, f"{table}/current")
        if changed:
            means_table(session, f"{table}/means").replace(
                monthly_means(current_table(session, f"{table}/current").read(changed)))

    return start_batches(spark, source, encoding, checkpoint, refresh, **options)


def stream_monthly_means(spark: SparkSession, root: str) -> DataFrame:
    """Stream the folder's daily rows into its monthly means until caught up; return the means."""
    table = table_dir(spark, root, "stream_means")
    start_means(spark, table_path(root, "ocean_daily"), Tables(spark, root).var_encoding, table,
                f"{table}/checkpoint").awaitTermination()
    return means_table(spark, f"{table}/means").read().select(*MEAN_KEY, "mean_value", "n_values")


STREAM_MONTHLY_MEANS_SQL = with_ctes(CURRENT_CTE) + """
SELECT variable, CAST(date_trunc('month', timezone('UTC', obs_time)) AS DATE) AS month_start, depth, lat, lon,
       avg(value) AS mean_value, count(value) AS n_values
FROM cur GROUP BY ALL"""
