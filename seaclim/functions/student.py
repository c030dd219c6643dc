"""Tail probabilities of Student's t distribution, for columns."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

TERMS = 500


def incomplete_beta(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The regularised incomplete beta function I_x(a, b) for 0 <= x <= 1, by its continued fraction.

    The fraction converges fast below x = (a + 1) / (a + b + 2); beyond, I_x(a, b) = 1 - I_{1-x}(b, a) is used.
    """
    swapped = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(swapped, 1 - x, x), np.where(swapped, b, a), np.where(swapped, a, b)
    log_gamma = np.frompyfunc(math.lgamma, 1, 1)
    with np.errstate(divide="ignore"):
        front = np.exp((log_gamma(a + b) - log_gamma(a) - log_gamma(b)).astype(float) + a * np.log(x) + b * np.log1p(-x)) / a
    # Numerator and denominator of successive approximants, both scaled to a denominator of 1.
    p0, q0, p1, q1 = np.zeros_like(x), np.ones_like(x), np.ones_like(x), np.ones_like(x)
    for k in range(1, TERMS):
        m = k // 2
        c = (m * (b - m) / ((a + 2 * m - 1) * (a + 2 * m)) if k % 2 == 0
             else -(a + m) * (a + b + m) / ((a + 2 * m) * (a + 2 * m + 1))) * x
        p, q = p1 + c * p0, q1 + c * q0
        done = np.abs(p / q - p1) <= 1e-15 * np.abs(p1)
        p0, q0, p1, q1 = p1 / q, 1 / q, p / q, np.ones_like(x)
        if k > 2 and done.all():
            break
    return np.where(swapped, 1 - front * p1, front * p1)


@F.pandas_udf(DoubleType())
def two_sided_p(t: pd.Series, freedom: pd.Series) -> pd.Series:
    """Probability of a value at least as far from 0 as ``t`` with ``freedom`` degrees of freedom."""
    t, freedom = t.to_numpy(float), freedom.to_numpy(float)
    return pd.Series(incomplete_beta(freedom / (freedom + t * t), freedom / 2, np.full_like(t, 0.5)))
