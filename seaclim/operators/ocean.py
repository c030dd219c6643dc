"""Physical quantities derived from temperature, salinity, currents and sea level."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaclim.functions.missing import strict
from seaclim.functions.seawater import density, pressure
from seaclim.functions.timeutil import utc_date, utc_month, utc_year

#: Heat that warms a cubic metre of sea water by one degree, J/(m³ K).
VOLUME_HEAT = 4.1e6
#: Coefficients of Lanczos' series for the gamma function with g = 7.
LANCZOS = (0.99999999999980993, 676.5203681218851, -1259.1392167224028, 771.32342877765313, -176.61502916214059,
           12.507343278686905, -0.13857109526572012, 9.9843695780195716e-6, 1.5056327351493116e-7)


def water_masses(monthly: DataFrame) -> DataFrame:
    """Mean temperature, salinity and density per calendar month, depth and cell: ``month, depth, lat, lon, temp, salt, density``.

    A mean is NULL if any value of the calendar month is missing, and cells without both means are left out. Density is NULL
    outside -2..40 °C and 0..42 psu.
    """
    def mean(variable: str) -> Column:
        own = F.when(F.col("variable") == variable, F.col("value"))
        return strict(F.avg(own), own, F.count_if(F.col("variable") == variable)).alias(variable)

    rows = monthly.filter(F.col("variable").isin("temp", "salt") & F.col("depth").isNotNull())
    means = (rows.groupBy(utc_month("month_time").alias("month"), "depth", "lat", "lon").agg(mean("temp"), mean("salt"))
             .filter("temp is not null and salt is not null"))
    known = F.col("temp").between(-2, 40) & F.col("salt").between(0, 42)
    return means.withColumn("density", F.when(known, density(F.col("salt"), F.col("temp"), pressure(F.col("depth"), F.col("lat")))))


def heat_above(monthly: DataFrame, bottom: float = 100.0) -> DataFrame:
    """Heat in J/m² between the surface and ``bottom`` metres: ``month_time, lat, lon, heat``.

    A profile joins its non-missing temperatures linearly and is constant above the shallowest. Profiles that end above
    ``bottom`` are left out. A profile has at most one value per model level.
    """
    point = F.struct("depth", F.col("value").alias("t"))
    profiles = (monthly.filter((F.col("variable") == "temp") & F.col("value").isNotNull() & F.col("depth").isNotNull())
                .groupBy("month_time", "lat", "lon").agg(F.array_sort(F.collect_list(point)).alias("p"))
                .filter(F.element_at("p", -1)["depth"] >= bottom))
    p = F.col("p")

    def layer(total: Column, i: Column) -> Column:
        """Adds the layer between points i and i + 1, cut at the bottom."""
        above, below = F.get(p, i), F.get(p, i + 1)
        thick = F.greatest(F.lit(0.0), F.least(below["depth"], F.lit(bottom)) - above["depth"])
        at_end = above["t"] + (below["t"] - above["t"]) * thick / (below["depth"] - above["depth"])
        return total + thick * (above["t"] + at_end) / 2

    first = F.get(p, F.lit(0))
    pairs = F.slice(F.sequence(F.lit(0), F.size(p)), F.lit(1), F.size(p) - 1)
    total = F.aggregate(pairs, F.least(first["depth"], F.lit(bottom)) * first["t"], layer)
    return profiles.select("month_time", "lat", "lon", (total * VOLUME_HEAT).alias("heat"))


def kinetic_energy(currents: DataFrame) -> DataFrame:
    """Kinetic energy of the mean flow and of the eddies, per phase, calendar month, depth and cell, in m²/s².

    ``currents`` has the values of ``u`` and ``v`` with the phase of their month. A date weighs the same however often it was
    sampled, and counts only with both components. 'alltime' takes every date.
    """
    def mean(variable: str) -> Column:
        return F.avg(F.when(F.col("variable") == variable, F.col("value"))).alias(variable)

    days = (currents.filter(F.col("variable").isin("u", "v") & F.col("value").isNotNull())
            .groupBy("depth", "lat", "lon", utc_date("obs_time").alias("date"), F.col("phase").alias("own"))
            .agg(mean("u"), mean("v")).filter("u is not null and v is not null"))
    served = days.withColumn("phase", F.explode(F.array_compact(F.array(F.lit("alltime"), "own"))))
    return (served.groupBy("phase", F.month("date").alias("month"), "depth", "lat", "lon")
            .agg(((F.avg("u") ** 2 + F.avg("v") ** 2) / 2).alias("mean_ke"),
                 ((F.var_pop("u") + F.var_pop("v")) / 2).alias("eddy_ke"),
                 F.covar_pop("u", "v").alias("momentum_flux"), F.count("*").alias("n_days")))


def _gamma_after(k: Column) -> Column:
    """Gamma function of 1 + k for k > -1."""
    z = k + 1  # the series holds for Gamma(z + 1); Gamma(1 + k) is that over z
    series = sum((F.lit(c) / (z + i) for i, c in enumerate(LANCZOS[1:], 1)), F.lit(LANCZOS[0]))
    t = z + 7.5
    return F.lit(math.sqrt(2 * math.pi)) * F.pow(t, z + 0.5) * F.exp(-t) * series / z


def return_levels(values: DataFrame, years: tuple[int, ...] = (10, 50, 100), least_maxima: int = 10) -> DataFrame:
    """Heights that yearly maxima exceed on average once in so many years: ``lat, lon, n_years, highest, level_<years>``.

    The generalised extreme value distribution is fitted to each cell's yearly maxima by L-moments (Hosking 1985). Levels are
    NULL with fewer than ``least_maxima`` maxima or if all are equal. A cell gathers one number per year.
    """
    maxima = (values.filter(F.col("value").isNotNull()).groupBy("lat", "lon", utc_year("obs_time").alias("year"))
              .agg(F.max("value").alias("x")).groupBy("lat", "lon").agg(F.array_sort(F.collect_list("x")).alias("x")))
    n = F.size("x").cast("double")

    def moment(weight) -> Column:
        """Mean of the sorted maxima, each weighted by its place from 0."""
        return F.aggregate(F.transform("x", lambda x, i: x * weight(i)), F.lit(0.0), lambda a, b: a + b) / n

    b0, b1 = moment(lambda i: F.lit(1.0)), moment(lambda i: i / (n - 1))
    b2 = moment(lambda i: i * (i - 1) / ((n - 1) * (n - 2)))
    usable = (F.size("x") >= max(3, least_maxima)) & (F.element_at("x", 1) < F.element_at("x", -1))
    fitted = (maxima.withColumn("m", F.when(usable, F.struct(b0.alias("l1"), (2 * b1 - b0).alias("l2"), (6 * b2 - 6 * b1 + b0).alias("l3"))))
              .withColumn("c", 2 / (3 + F.col("m.l3") / F.col("m.l2")) - math.log(2) / math.log(3))
              .withColumn("k", 7.859 * F.col("c") + 2.9554 * F.col("c") ** 2))
    k, l1, l2 = F.col("k"), F.col("m.l1"), F.col("m.l2")
    gamma = _gamma_after(k)
    scale = l2 * k / ((1 - F.pow(F.lit(2.0), -k)) * gamma)

    def level(t: int) -> Column:
        y = -math.log(1 - 1 / t)
        straight = l2 / math.log(2)  # the limit for k = 0, where Euler's constant takes the place of the gamma term
        return F.when(F.abs(k) > 1e-9, l1 - scale * (1 - gamma) / k + scale * (1 - F.pow(F.lit(y), k)) / k).otherwise(
            l1 - straight * (0.5772156649015329 + math.log(y)))

    return fitted.select("lat", "lon", F.size("x").cast("long").alias("n_years"), F.element_at("x", -1).alias("highest"),
                         *[level(t).alias(f"level_{t}") for t in years])
