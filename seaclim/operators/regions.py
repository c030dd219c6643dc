"""Region membership of grid cells and regional means.

Regions are polygon rings in (lon, lat) degrees; an edge goes the shorter way round in longitude, so a ring
may lie across the 0/360 meridian (but not around a pole). Cells are matched to regions with a binned
equi-join instead of testing every cell against every region: each region is listed under the 1-degree
bins that its bounding box touches, each cell computes its bin, and only cells sharing a bin with a region get
the exact point-in-ring test. The test is an even-odd ray cast written with Spark's higher-order
``aggregate`` over the ring's edges, boundary inclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaclim.functions.grid import cos_lat
from seaclim.sources.tables import SCHEMAS, conform

EPS = 1e-9
BIN_DEGREES = 1.0


def point_in_ring(vertices: Column, lon: Column, lat: Column, eps: float = EPS) -> Column:
    """True when (lon, lat) lies inside the ring or on its boundary.

    The ring closes implicitly: the last edge joins the last vertex to the
    first (a repeated closing vertex only adds a zero-length edge).
    """
    n = F.size(vertices)

    def step(acc, i):
        a = vertices[i]
        b = vertices[(i + 1) % n]
        xi, yi, xj, yj = a["lon"], a["lat"], b["lon"], b["lat"]
        cross = (xj - xi) * (lat - yi) - (yj - yi) * (lon - xi)
        on_edge = ((F.abs(cross) <= F.lit(eps))
                   & lon.between(F.least(xi, xj) - eps, F.greatest(xi, xj) + eps)
                   & lat.between(F.least(yi, yj) - eps, F.greatest(yi, yj) + eps))
        crosses = ((yi > lat) != (yj > lat)) & (lon < (xj - xi) * (lat - yi) / (yj - yi) + xi)
        return F.struct((acc["inside"] != crosses).alias("inside"),
                        (acc["edge"] | on_edge).alias("edge"))

    start = F.struct(F.lit(False).alias("inside"), F.lit(False).alias("edge"))
    r = F.aggregate(F.sequence(F.lit(0), n - 1), start, step)
    return r["inside"] | r["edge"]


def unwrapped(vertices: Column) -> Column:
    """The ring with whole turns added to its longitudes, so that no edge is wider than half a turn."""

    def follow(ring: Column, v: Column) -> Column:
        turns = F.round((v["lon"] - F.element_at(ring, -1)["lon"]) / 360)
        return F.concat(ring, F.array(F.struct((v["lon"] - 360 * turns).alias("lon"), v["lat"].alias("lat"))))

    first = F.transform(F.slice(vertices, 1, 1), lambda v: F.struct(v["lon"].alias("lon"), v["lat"].alias("lat")))
    return F.aggregate(vertices, first, follow)


def _bin(c: Column) -> Column:
    return F.floor(c / F.lit(BIN_DEGREES)).cast("int")


def _lon_bin(bin_lon: Column) -> Column:
    return F.pmod(bin_lon, F.lit(int(360 / BIN_DEGREES)))


def rings(regions: DataFrame) -> DataFrame:
    """``region_id, region_name, vertices, west``: unwrapped rings with their westernmost longitude."""
    r = conform(regions, SCHEMAS["region_polygon"], "region_polygon")
    return (r.select("region_id", "region_name", unwrapped(F.col("vertices")).alias("vertices"))
            .withColumn("west", F.array_min(F.transform("vertices", lambda v: v["lon"]))))


def region_bins(ring_table: DataFrame) -> DataFrame:
    """``region_id, bin_lat, bin_lon``: the bins that each ring's bounding box touches."""
    lons = F.transform("vertices", lambda v: v["lon"])
    lats = F.transform("vertices", lambda v: v["lat"])
    boxed = ring_table.select("region_id", _bin(F.array_min(lons)).alias("lon0"), _bin(F.array_max(lons)).alias("lon1"),
                              _bin(F.array_min(lats)).alias("lat0"), _bin(F.array_max(lats)).alias("lat1"))
    return (boxed.withColumn("bin_lat", F.explode(F.sequence("lat0", "lat1")))
            .withColumn("bin_lon", F.explode(F.array_distinct(F.transform(F.sequence("lon0", "lon1"), _lon_bin))))
            .select("region_id", "bin_lat", "bin_lon"))


def assign_regions(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Rows of ``points`` (with lat, lon) once per region containing them."""
    ring_table = rings(regions)
    keyed = points.withColumn("bin_lat", _bin(F.col("lat"))).withColumn("bin_lon", _lon_bin(_bin(F.col("lon"))))
    joined = keyed.join(region_bins(ring_table), ["bin_lat", "bin_lon"], "inner").join(ring_table, "region_id")
    # The point's longitude in the turn that begins at the ring's western end.
    lon = F.col("lon") - 360 * F.floor((F.col("lon") - F.col("west") + 1e-6) / 360)
    return (joined.filter(point_in_ring(F.col("vertices"), lon, F.col("lat")))
            .drop("bin_lat", "bin_lon", "vertices", "west"))


def region_cells(cells: DataFrame, regions: DataFrame) -> DataFrame:
    """Bridge table (region_id, region_name, lat, lon) for distinct cells."""
    return (assign_regions(cells.select("lat", "lon").distinct(), regions)
            .select("region_id", "region_name", "lat", "lon"))


def weighted_region_mean(values: DataFrame, regions: DataFrame,
                         time_col: str = "month_time") -> DataFrame:
    """cos(lat)-weighted mean over each region's cells with a value, per variable, time, depth.

    The polygon test runs once per distinct cell (the bridge table), not once
    per value row: a cell has a row for every month, depth and variable. The
    values then meet the bridge in an equi-join on (lat, lon), which adaptive
    execution broadcasts while the bridge is small and shuffles when it grows
    with the grid.
    """
    v = F.col("value")
    w = F.when(v.isNotNull(), cos_lat(F.col("lat")))
    bridge = region_cells(values, regions).select("region_id", "lat", "lon")
    inside = values.join(bridge, ["lat", "lon"], "inner")
    return (inside.groupBy("region_id", "variable", time_col, "depth")
            .agg((F.sum(v * w) / F.sum(w)).alias("weighted_mean"), F.count(v).alias("n_cells")))
