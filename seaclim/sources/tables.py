"""Readers for the input tables, with explicit schemas checked up front.

Each table is one Parquet data set ``<root>/<name>.parquet`` (a file or a folder of
files). Reading goes through ``spark.read.parquet`` so column pruning and filter
pushdown reach the scan; the check below fails fast when a column is missing and
casts to the declared type (a no-op when types already match).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERTEX = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

SCHEMAS: dict[str, T.StructType] = {
    "ocean_daily": T.StructType([
        T.StructField("obs_time", T.TimestampType()),
        T.StructField("variable", T.StringType()),
        T.StructField("grid", T.StringType()),
        T.StructField("depth", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("raw", T.ShortType()),
        T.StructField("tile_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "ocean_monthly": T.StructType([
        T.StructField("month_time", T.TimestampType()),
        T.StructField("variable", T.StringType()),
        T.StructField("depth", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("value", T.FloatType()),
        T.StructField("tile_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
    ]),
    "climate_index": T.StructType([
        T.StructField("datetime", T.DateType()),
        T.StructField("oni", T.DoubleType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]),
    "var_encoding": T.StructType([
        T.StructField("variable", T.StringType()),
        T.StructField("scale_factor", T.DoubleType()),
        T.StructField("add_offset", T.DoubleType()),
        T.StructField("fill_value", T.ShortType()),
        T.StructField("valid_min", T.ShortType()),
        T.StructField("valid_max", T.ShortType()),
        T.StructField("units", T.StringType()),
        T.StructField("long_name", T.StringType()),
        T.StructField("grid", T.StringType()),
        T.StructField("has_depth", T.BooleanType()),
    ]),
    "file_catalog": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("time_period", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("tile_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("file_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]),
    "region_polygon": T.StructType([
        T.StructField("region_id", T.LongType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("vertices", T.ArrayType(VERTEX)),
    ]),
    "stored_stats": T.StructType([
        T.StructField("run_time", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("depth", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("stat", T.StringType()),
        T.StructField("value", T.FloatType()),
    ]),
    "depth_levels": T.StructType([
        T.StructField("depth_idx", T.IntegerType()),
        T.StructField("depth", T.DoubleType()),
        T.StructField("thickness", T.DoubleType()),
    ]),
}


class SchemaError(ValueError):
    """An input table lacks a column the job needs."""


def conform(df: DataFrame, schema: T.StructType, name: str = "input") -> DataFrame:
    """Keep the declared columns in declared order and types; fail on missing ones."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaError(f"{name} lacks columns {missing}; has {df.columns}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``root`` and conform it to its schema."""
    return conform(spark.read.parquet(table_path(root, name)), SCHEMAS[name], name)


class Tables:
    """Lazy handles to the input tables of one data set folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


INDEX_CSV_SCHEMA = "datetime date, oni double"


def read_index_csv(spark: SparkSession, path: str) -> DataFrame:
    """A monthly index delivered as a header CSV (``datetime,oni``), as the index table.

    ``month`` and ``year`` are derived from ``datetime``; an empty ``oni`` field
    is NULL.
    """
    raw = spark.read.schema(INDEX_CSV_SCHEMA).option("header", True).csv(path)
    return conform(raw.withColumn("month", F.month("datetime")).withColumn("year", F.year("datetime")),
                   SCHEMAS["climate_index"], "climate_index")
