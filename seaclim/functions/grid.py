"""Grid geometry: cell indices, staggered grids, nearest labels, weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variables on the velocity (u) grid; every other variable lives on t-cells.
U_GRID_VARIABLES = ("u", "v")
# Variables of the product and the grid each one lives on.
VARIABLES = ("temp", "salt", "u", "v", "mld", "eta_t")
# Grid origin: first t-cell centre (lat, lon) and spacing, degrees; u-cells sit
# half a cell (0.05 degrees) further north and east.
LAT0, LON0, STEP, U_OFFSET = -74.95, 0.05, 0.1, 0.05


def grid_of(variable: Column) -> Column:
    """'u' for velocity components, 't' otherwise."""
    return F.when(variable.isin(*U_GRID_VARIABLES), F.lit("u")).otherwise(F.lit("t"))


def lat_index(lat: Column, grid: Column) -> Column:
    shift = F.when(grid == "u", F.lit(U_OFFSET)).otherwise(F.lit(0.0))
    return F.round((lat - shift - F.lit(LAT0)) / F.lit(STEP)).cast("int")


def lon_index(lon: Column, grid: Column) -> Column:
    shift = F.when(grid == "u", F.lit(U_OFFSET)).otherwise(F.lit(0.0))
    return F.round((lon - shift - F.lit(LON0)) / F.lit(STEP)).cast("int")


def nearest_key(label: Column, target: float) -> Column:
    """Ordering key for "nearest label, larger label on a tie" with ``min_by``.

    Distances are rounded to 1e-9 degrees so labels the same distance away on
    either side tie exactly despite binary rounding.
    """
    return F.struct(F.round(F.abs(label - F.lit(float(target))), 9).alias("d"), (-label).alias("neg"))


def cos_lat(lat: Column) -> Column:
    return F.cos(F.radians(lat))


def speed(u: Column, v: Column) -> Column:
    return F.sqrt(u * u + v * v)
