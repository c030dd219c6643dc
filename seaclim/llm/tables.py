"""Reading the text tables, and writing intermediate tables to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seaclim.session import run_dir, shuffles_dropped
from seaclim.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder that all executors share, and read back.

    This cuts the lineage: losing an executor afterwards costs a read, not a
    recomputation, and later plans see the written table only.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    with shuffles_dropped(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_class(doc_id: str | Column, classes: int) -> Column:
    """Stable class 0..classes-1 of a row: the CRC-32 of its id as text, modulo ``classes``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str)
                   else doc_id.cast("string").cast("binary")) % classes
