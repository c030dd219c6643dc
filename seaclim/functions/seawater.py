"""Density of sea water as column expressions.

The polynomials are those of the international equation of state of sea water (1980) in practical salinity,
temperature and pressure. For sea water they agree with TEOS-10 to a few hundredths of a kg/m³.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of rising powers of temperature (°C); salinity S in psu, pressure p in bar.
DENSITY_PURE = (999.842594, 6.793952e-2, -9.095290e-3, 1.001685e-4, -1.120083e-6, 6.536332e-9)
DENSITY_S = (8.24493e-1, -4.0899e-3, 7.6438e-5, -8.2467e-7, 5.3875e-9)
DENSITY_S15 = (-5.72466e-3, 1.0227e-4, -1.6546e-6)
DENSITY_S2 = (4.8314e-4,)
BULK_PURE = (19652.21, 148.4206, -2.327105, 1.360477e-2, -5.155288e-5)
BULK_S = (54.6746, -0.603459, 1.09987e-2, -6.1670e-5)
BULK_S15 = (7.944e-2, 1.6483e-2, -5.3009e-4)
BULK_P = (3.239908, 1.43713e-3, 1.16092e-4, -5.77905e-7)
BULK_P_S = (2.2838e-3, -1.0981e-5, -1.6078e-6)
BULK_P_S15 = (1.91075e-4,)
BULK_P2 = (8.50935e-5, -6.12293e-6, 5.2787e-8)
BULK_P2_S = (-9.9348e-7, 2.0816e-8, 9.1697e-10)


def _polynomial(coefficients: tuple[float, ...], t: Column) -> Column:
    return reduce(lambda total, c: total * t + F.lit(c), reversed(coefficients[:-1]), F.lit(coefficients[-1]))


def pressure(depth: Column, lat: Column) -> Column:
    """Pressure in dbar at a depth in metres (Saunders 1981)."""
    c1 = F.lit(5.92e-3) + F.lit(5.25e-3) * F.sin(F.radians(lat)) ** 2
    return (1 - c1 - F.sqrt((1 - c1) ** 2 - F.lit(8.84e-6) * depth)) / F.lit(4.42e-6)


def density(salt: Column, temp: Column, dbar: Column) -> Column:
    """In-situ density in kg/m³ from practical salinity, in-situ temperature in °C and pressure in dbar."""
    t = temp * F.lit(1.00024)  # the polynomials take the temperature scale of 1968
    p = dbar / 10
    s15 = salt * F.sqrt(salt)

    def of(pure, by_s, by_s15) -> Column:
        return _polynomial(pure, t) + salt * _polynomial(by_s, t) + s15 * _polynomial(by_s15, t)

    surface = of(DENSITY_PURE, DENSITY_S, DENSITY_S15) + salt * salt * F.lit(DENSITY_S2[0])
    by_p2 = _polynomial(BULK_P2, t) + salt * _polynomial(BULK_P2_S, t)
    bulk = of(BULK_PURE, BULK_S, BULK_S15) + p * (of(BULK_P, BULK_P_S, BULK_P_S15) + p * by_p2)
    return surface / (1 - p / bulk)
