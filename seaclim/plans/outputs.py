"""Writing products and logging each write to an append-only run log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seaclim.session import table_dir

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_files", T.LongType()),
])


class RunLog:
    """Append one row per written product to ``<work root>/.../run_log``.

    Set ``RunLog.active`` (or pass ``log=``) to record writes of a job; the
    row count comes from the written Parquet footers, not from recomputing.
    """

    def __init__(self, spark: SparkSession, source_dir: str, run_id: str | None = None):
        self.spark = spark
        self.path = table_dir(spark, source_dir, "run_log")
        self.run_id = run_id or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        self.rows: list[tuple] = []

    def record(self, job: str, product: str, path: str, started_at: datetime,
               variable: str | None = None) -> None:
        written = self.spark.read.parquet(path)
        n_rows = written.count()
        n_files = len(written.inputFiles())
        row = (job, product, variable, path, started_at, datetime.now(timezone.utc), n_rows, n_files)
        self.rows.append(row)
        (self.spark.createDataFrame([row], RUN_LOG_SCHEMA)
         .withColumn("run_id", F.lit(self.run_id))
         .coalesce(1).write.mode("append").parquet(self.path))

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists", log: RunLog | None = None, job: str = "",
                  product: str = "", variable: str | None = None, **options) -> str:
    """Write ``df`` as Parquet at ``path`` and log it; returns the path."""
    started = datetime.now(timezone.utc)
    writer = df.write.mode(mode)
    for k, v in options.items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if log is not None:
        log.record(job, product or path.rsplit("/", 1)[-1], path, started, variable)
    return path
