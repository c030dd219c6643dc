"""Register of finished runs, from which later jobs take the newest stored product instead of computing it again.

A run is entered once its files are complete, with a stamp of the input files it was computed from. A product
counts only while its inputs are still those files, so new or corrected data is never served from an old run.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaclim.session import table_dir
from seaclim.sources.tables import table_path
from seaclim.sources.versions import read_or_empty

RUNS_SCHEMA = "product string, variable string, inputs string, path string, finished_at timestamp"


def input_stamp(spark: SparkSession, root: str, tables: tuple[str, ...]) -> str:
    """Number and checksum of the names, sizes and times of the tables' files; their content is not read."""
    parts = []
    for name in tables:
        files = spark.read.format("binaryFile").load(table_path(root, name)).select("path", "length", "modificationTime")
        found = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)")).alias("sum")).first()
        parts.append(f"{name}:{found.n}:{found['sum']}")
    return " ".join(parts)


def finished_runs(spark: SparkSession, root: str) -> DataFrame:
    """All finished runs on the tables of folder ``root``, one row each."""
    return read_or_empty(spark, table_dir(spark, root, "finished_runs"), RUNS_SCHEMA)


def enter(spark: SparkSession, root: str, product: str, variable: str | None, inputs: str, path: str) -> None:
    (spark.createDataFrame([(product, variable, inputs, path, datetime.now(timezone.utc))], RUNS_SCHEMA)
     .coalesce(1).write.mode("append").parquet(table_dir(spark, root, "finished_runs")))


def newest(spark: SparkSession, root: str, product: str, inputs: str, variables: tuple[str | None, ...] = (None,)) -> str | None:
    """Folder of the newest finished run of ``product`` on these inputs, for one of ``variables`` (None: all of them)."""
    wanted = F.lit(False)
    for v in variables:
        wanted = wanted | F.col("variable").eqNullSafe(F.lit(v))
    row = (finished_runs(spark, root).filter((F.col("product") == product) & (F.col("inputs") == inputs) & wanted)
           .orderBy(F.desc("finished_at")).first())
    return row.path if row else None


def stored(spark: SparkSession, root: str, product: str, tables: tuple[str, ...], write: Callable[[], str],
           variable: str | None = None) -> str:
    """Folder of the newest run of ``product`` on the present ``tables``; ``write`` makes one if there is none.

    A run for all variables serves for each of them.
    """
    inputs = input_stamp(spark, root, tables)
    path = newest(spark, root, product, inputs, (None, variable))
    if path is None:
        path = write()
        enter(spark, root, product, variable, inputs, path)
    return path
