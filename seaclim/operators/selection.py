"""Selections by label, position, box, nearest point and stride; variable pairing.

Range and equality filters are plain column predicates so Catalyst pushes them
into the Parquet scan. Lookups against dimension tables (depth levels, chosen
nearest labels) are broadcast joins against tables whose size does not grow
with the data.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaclim.functions.grid import grid_of, lat_index, lon_index, nearest_key, speed
from seaclim.functions.missing import missing_to_null
from seaclim.functions.timeutil import utc_date

MONTHLY_KEY = ["variable", "month_time", "depth", "lat", "lon"]


def select_variables(df: DataFrame, variables) -> DataFrame:
    """Rows whose variable is one of ``variables`` (exact names)."""
    return df.filter(F.col("variable").isin(*list(variables)))


def level_depths(levels: DataFrame, first: int, stop: int) -> list[float]:
    """Depths of the level positions ``first`` to ``stop - 1``.

    The model has a few dozen levels, so their depths can stand in a filter, which then reaches the scan.
    """
    return [r.depth for r in levels.filter(F.col("depth_idx").between(first, stop - 1)).select("depth").distinct().collect()]


def depth_level(df: DataFrame, levels: DataFrame, k: int) -> DataFrame:
    """Rows at the depth of level position ``k``, with ``depth_idx`` added."""
    level = levels.filter(F.col("depth_idx") == k).select("depth", "depth_idx")
    return df.filter(F.col("depth").isin(level_depths(levels, k, k + 1))).join(level, "depth", "inner")


def box(df: DataFrame, lat_range=(-5.0, 5.0), lon_range=(190.0, 240.0)) -> DataFrame:
    """Rows inside a lat-lon box, all bounds inclusive."""
    return df.filter(F.col("lat").between(*lat_range) & F.col("lon").between(*lon_range))


def year_range(df: DataFrame, time_col: str, first_year: int, last_year: int) -> DataFrame:
    """Rows whose UTC year lies in [first_year, last_year], as a pushable time range."""
    lo = datetime(first_year, 1, 1, tzinfo=timezone.utc)
    hi = datetime(last_year + 1, 1, 1, tzinfo=timezone.utc)
    return df.filter((F.col(time_col) >= F.lit(lo)) & (F.col(time_col) < F.lit(hi)))


def nearest_cells(df: DataFrame, lat0: float, lon0: float | None = None) -> DataFrame:
    """Per grid ('t' or 'u'), the latitude nearest ``lat0`` and, if given, the longitude
    nearest ``lon0`` along it; ties go to the larger label.

    Each choice is a ``min_by`` aggregate over the rows, so only partial results
    are shuffled; the answer has one row per grid.
    """
    g = df.withColumn("grid", grid_of(F.col("variable")))
    lats = g.groupBy("grid").agg(F.min_by("lat", nearest_key(F.col("lat"), lat0)).alias("lat"))
    if lon0 is None:
        return lats
    on_row = g.join(F.broadcast(lats), ["grid", "lat"], "left_semi")
    return (on_row.groupBy("grid", "lat")
            .agg(F.min_by("lon", nearest_key(F.col("lon"), lon0)).alias("lon")))


def at_cells(df: DataFrame, cells: DataFrame) -> DataFrame:
    """Rows of ``df`` at the chosen (grid, lat[, lon]) of their variable's grid."""
    keys = [c for c in ("grid", "lat", "lon") if c in cells.columns]
    g = df.withColumn("grid", grid_of(F.col("variable")))
    return g.join(F.broadcast(cells), keys, "left_semi").drop("grid")


def strided(df: DataFrame, levels: DataFrame, k: int) -> DataFrame:
    """Every k-th grid row and column and every second depth level (2-D rows by the
    horizontal test only)."""
    g = grid_of(F.col("variable"))
    idx = levels.select("depth", "depth_idx")
    joined = df.join(idx, "depth", "left")
    keep = (((lat_index(F.col("lat"), g) % k) == 0) & ((lon_index(F.col("lon"), g) % k) == 0)
            & (F.col("depth").isNull() | (F.col("depth_idx") % 2 == 0)))
    return joined.filter(keep).drop("depth_idx")


def first_days(values: DataFrame, observed: DataFrame, n: int, time_col: str = "obs_time") -> DataFrame:
    """Rows of ``values`` whose UTC date is among the ``n`` earliest distinct dates of ``observed``.

    The last of these dates is looked up first, from the times alone. It bounds the time by a
    constant, so that ``values`` reads and reduces the chosen days only.
    """
    days = observed.select(utc_date(time_col).alias("day")).filter("day is not null").distinct().orderBy("day").limit(n)
    last = days.agg(F.max("day")).first()[0]
    if last is None:
        return values.filter(F.lit(False))
    end = datetime(last.year, last.month, last.day, tzinfo=timezone.utc) + timedelta(days=1)
    return values.filter(F.col(time_col) < F.lit(end))


def pair_variables(df: DataFrame, first: str, second: str, keys: list[str],
                   require_values: bool) -> DataFrame:
    """Put two variables of the same key side by side with one aggregation (no join).

    Keeps keys that have a row of each variable; with ``require_values`` also
    drops keys where either value is missing (jointly, so pairs stay aligned).
    """
    v = missing_to_null("value")
    a, b = F.col("variable") == first, F.col("variable") == second
    out = (df.filter(F.col("variable").isin(first, second)).groupBy(*keys)
           .agg(F.max(F.when(a, v)).alias(first), F.max(F.when(b, v)).alias(second),
                F.max(a.cast("int")).alias("__has_a"), F.max(b.cast("int")).alias("__has_b"))
           .filter((F.col("__has_a") == 1) & (F.col("__has_b") == 1)))
    if require_values:
        out = out.filter(F.col(first).isNotNull() & F.col(second).isNotNull())
    return out.drop("__has_a", "__has_b")


def temp_salt_pairs(monthly: DataFrame) -> DataFrame:
    keys = ["month_time", "depth", "lat", "lon"]
    out = pair_variables(monthly, "temp", "salt", keys, require_values=True)
    return out.select(*keys, "temp", "salt", (-F.col("depth")).alias("neg_depth"))


def current_speed(monthly: DataFrame) -> DataFrame:
    keys = ["month_time", "depth", "lat", "lon"]
    out = pair_variables(monthly, "u", "v", keys, require_values=False)
    return out.select(*keys, "u", "v", speed(F.col("u"), F.col("v")).alias("speed"))
