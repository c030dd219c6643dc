"""File catalogue: search, distinct values, latest listing, names, path discovery.

The catalogue lists every file of the collection (one row per listing; a path
may be listed more than once, and typed variable names vary in case and
surrounding spaces). Variable names are normalised with ``lower(trim(.))``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaclim.functions.sizing import positions
from seaclim.functions.timeutil import utc_month, utc_year
from seaclim.sources.tables import SCHEMAS, conform

SEARCH_COLUMNS = ("variable", "time_period", "source", "domain")


def normal_variable(c: Column | str = "variable") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def latest_listing(catalog: DataFrame) -> DataFrame:
    """One row per path: the listing with the latest ``modified_at`` (tie: larger
    ``file_id``), variable normalised, ``n_listings`` counting the path's listings.

    A grouped ``max`` over a struct led by the ordering fields: one aggregate,
    partial aggregation before the shuffle, no window sort.
    """
    cat = conform(catalog, SCHEMAS["file_catalog"], "file_catalog")
    fields = ["modified_at", "file_id", "variable", "time_period", "source", "domain", "tile_id",
              "year", "month", "file_bytes"]
    best = (cat.groupBy("path")
            .agg(F.max(F.struct(*fields)).alias("b"), F.count(F.lit(1)).alias("n_listings")))
    return best.select("path", "b.file_id", normal_variable("b.variable").alias("variable"),
                       "b.time_period", "b.source", "b.domain", "b.tile_id", "b.year", "b.month",
                       "b.file_bytes", "b.modified_at", "n_listings")


def search(catalog: DataFrame, variables=("temp",), time_periods=("daily",)) -> DataFrame:
    """Distinct paths whose listings match the variables (any case, spaces trimmed)
    and time periods (exact); the latest listing of the path supplies the fields."""
    cat = conform(catalog, SCHEMAS["file_catalog"], "file_catalog")
    wanted = [v.strip().lower() for v in variables]
    hits = (cat.filter(normal_variable("variable").isin(*wanted)
                       & F.col("time_period").isin(*list(time_periods))))
    fields = ["modified_at", "file_id", "variable", "time_period", "year", "month"]
    best = hits.groupBy("path").agg(F.max(F.struct(*fields)).alias("b"))
    return best.select("path", "b.file_id", normal_variable("b.variable").alias("variable"),
                       "b.time_period", "b.year", "b.month")


def unique_values(catalog: DataFrame, columns=SEARCH_COLUMNS) -> DataFrame:
    """(column_name, value, position) for the distinct non-NULL values of each column."""
    cat = conform(catalog, SCHEMAS["file_catalog"], "file_catalog")
    exprs = [F.struct(F.lit(c).alias("column_name"),
                      (normal_variable(c) if c == "variable" else F.col(c)).alias("value"))
             for c in columns]
    vals = (cat.select(F.explode(F.array(*exprs)).alias("e")).select("e.*")
            .filter(F.col("value").isNotNull()).distinct())
    return positions(vals, "value", partition_col="column_name").select(
        "column_name", "value", F.col("position").cast("int"))


# File-name date patterns: '_YYYY_MM.', '_YYYYMM_' (year and month) and
# '_month_YYYY.' (year only), tried in this order.
NAME_YEAR_MONTH = r"_(\d{4})_(\d{2})\."
NAME_YEARMONTH = r"_(\d{4})(\d{2})_"
NAME_MONTHLY_YEAR = r"_month_(\d{4})\."


def period_from_name(catalog: DataFrame) -> DataFrame:
    """Year and month parsed from each path's file name, and whether all listings agree."""
    cat = conform(catalog, SCHEMAS["file_catalog"], "file_catalog")
    name = F.regexp_extract("path", r"([^/]*)$", 1)

    def grab(pattern: str, i: int) -> Column:
        return F.regexp_extract(name, pattern, i)

    ym, yyyymm, my = name.rlike(NAME_YEAR_MONTH), name.rlike(NAME_YEARMONTH), name.rlike(NAME_MONTHLY_YEAR)
    year = (F.when(ym, grab(NAME_YEAR_MONTH, 1)).when(yyyymm, grab(NAME_YEARMONTH, 1))
            .when(my, grab(NAME_MONTHLY_YEAR, 1))).cast("int")
    month = F.when(ym, grab(NAME_YEAR_MONTH, 2)).when(yyyymm, grab(NAME_YEARMONTH, 2)).cast("int")
    parsed = cat.select("path", "year", "month", year.alias("name_year"), month.alias("name_month"))
    agree = F.col("year").eqNullSafe(F.col("name_year")) & F.col("month").eqNullSafe(F.col("name_month"))
    return (parsed.groupBy("path")
            .agg(F.first("name_year").alias("name_year"), F.first("name_month").alias("name_month"),
                 F.bool_and(agree).alias("agrees")))


def discover(catalog: DataFrame, extension: str = ".nc", search_string: str = "_temp_",
             search_string2: str | None = "1995") -> DataFrame:
    """Distinct paths ending with ``extension`` and containing the search strings,
    numbered in ascending binary order (distributed numbering, no single task)."""
    cat = conform(catalog, SCHEMAS["file_catalog"], "file_catalog")
    cond = F.col("path").endswith(extension) & F.col("path").contains(search_string)
    if search_string2:
        cond = cond & F.col("path").contains(search_string2)
    paths = cat.filter(cond).select("path").distinct()
    return positions(paths, "path").select("path", "position")


def rows_per_file(rows: DataFrame, time_col: str) -> DataFrame:
    """``path, variable, year, month, n_rows``: the rows of each source file, counted before anything is joined."""
    return (rows.groupBy(F.col("source_file").alias("path"), "variable", utc_year(time_col).alias("year"),
                         utc_month(time_col).alias("month")).agg(F.count("*").alias("n_rows")))


def reconcile(catalog: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row per catalogued or loaded file: ``path, status, n_rows, n_misplaced``.

    status is 'loaded', 'not_loaded' (catalogued, without rows) or 'unlisted' (rows, not catalogued). ``n_misplaced`` counts
    rows of another variable or time than the file's latest listing names; NULL for unlisted files. A listing
    without a month covers its year. ``loaded`` comes from ``rows_per_file``.
    """
    listing = latest_listing(catalog).select(F.col("path").alias("listed"), F.col("variable").alias("v"),
                                             F.col("year").alias("y"), F.col("month").alias("m"))
    elsewhere = ((F.col("variable") != F.col("v")) | (F.col("year") != F.col("y"))
                 | F.coalesce(F.col("month") != F.col("m"), F.lit(False)))
    zero = F.lit(0).cast("long")
    files = (loaded.join(listing, F.col("path") == F.col("listed"), "full_outer")
             .groupBy(F.coalesce("path", "listed").alias("file"))
             .agg(F.max("listed").alias("listed"), F.sum("n_rows").alias("n"), F.sum(F.when(elsewhere, F.col("n_rows"))).alias("off")))
    status = F.when(F.col("listed").isNull(), "unlisted").when(F.col("n").isNull(), "not_loaded").otherwise("loaded")
    return files.select(F.col("file").alias("path"), status.alias("status"), F.coalesce("n", zero).alias("n_rows"),
                        F.when(F.col("listed").isNotNull(), F.coalesce("off", zero)).alias("n_misplaced"))
