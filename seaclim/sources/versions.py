"""Tables whose partitions are replaced as a whole, each by writing a new version and then naming it.

A table folder holds ``data/run=<name>/<partition folders>``, written once and never changed, and
``versions``, an append-only list of which run holds which partition from which commit on. A commit is one
small file. A job that stops before it leaves the table as it was, so no swap has to be finished later and
rows are written once. Readers see the partitions of the last commits.

Runs that no partition names any more stay until an operator removes them (``superseded_runs`` lists them).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_or_empty(spark: SparkSession, path: str | list[str], schema: T.StructType | str, **options) -> DataFrame:
    """Parquet at ``path``, or no rows if nothing was written yet."""
    try:
        return spark.read.schema(schema).options(**options).parquet(*([path] if isinstance(path, str) else path))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


class VersionedTable:
    """A Parquet table at ``path`` with ``schema``, partitioned by ``partition_by`` (columns with plain names as values)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str]):
        self.spark, self.path, self.schema, self.partition_by = spark, path, schema, partition_by
        self.keys = T.StructType([schema[c] for c in partition_by])
        self.log_schema = T.StructType([*self.keys, T.StructField("run", T.StringType()),
                                        T.StructField("number", T.LongType())])

    def _log(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/versions", self.log_schema)

    def partitions(self) -> dict[tuple, str]:
        """The run that holds each partition now; one small row for each partition."""
        newest = Window.partitionBy(*self.partition_by).orderBy(F.desc("number"))
        rows = self._log().withColumn("n", F.row_number().over(newest)).filter("n = 1").collect()
        return {tuple(r[c] for c in self.partition_by): r.run for r in rows}

    def read(self, wanted: set[tuple] | None = None) -> DataFrame:
        """The table's rows, or those of the ``wanted`` partitions; no other folder is listed."""
        folders = [f"{self.path}/data/run={run}/" + "/".join(f"{c}={v}" for c, v in zip(self.partition_by, key))
                   for key, run in self.partitions().items() if wanted is None or key in wanted]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return read_or_empty(self.spark, folders, self.schema, basePath=f"{self.path}/data")

    def replace(self, rows: DataFrame, rebalance: bool = True) -> set[tuple]:
        """Replace every partition that ``rows`` has rows of; returns them.

        A rebalance on the partition columns splits a large partition over several writers and merges small ones.
        Rows that are dealt out that way already need none.
        """
        run = uuid.uuid4().hex
        folder = f"{self.path}/data/run={run}"
        rows = rows.select(*self.schema.names)
        if rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.partitionBy(*self.partition_by).parquet(folder)
        written = self.spark.read.schema(self.schema).parquet(folder).select(*self.partition_by).distinct().collect()
        self._commit(run, written)
        return {tuple(r) for r in written}

    def _commit(self, run: str, written: list) -> None:
        if written:
            number = (self._log().agg(F.max("number")).first()[0] or 0) + 1
            (self.spark.createDataFrame([(*r, run, number) for r in written], self.log_schema)
             .coalesce(1).write.mode("append").parquet(f"{self.path}/versions"))

    def superseded_runs(self) -> set[str]:
        """Runs whose partitions have all been replaced since; their folders can be removed."""
        return {r.run for r in self._log().select("run").distinct().collect()} - set(self.partitions().values())
