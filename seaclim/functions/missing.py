"""Missing values and the statistics registry.

NaN and NULL both mean "missing" in the source data. Spark aggregates ignore
NULL but not NaN (``max`` over NaN is NaN, ``percentile`` sorts NaN last), so
values are normalised to NULL first. Two policies then apply:

* skip missing: plain aggregates over the NULL-normalised column;
* strict (missing propagates): the aggregate is NULL unless every row of the
  group has a value, ``count(v) == count(*)``.

Standard deviation is the population one (``stddev_pop``); quantiles are exact
and interpolate linearly at position q*(n-1) (``percentile``), never approximate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATS = ("mean", "std", "min", "max", "median", "quantile_05", "quantile_95")
QUANTILES = (("quantile_05", 0.05), ("median", 0.5), ("quantile_95", 0.95))


def missing_to_null(c: Column | str) -> Column:
    """Double column with NaN turned into NULL."""
    c = F.col(c) if isinstance(c, str) else c
    c = c.cast("double")
    return F.when(~F.isnan(c), c)


def complete(v: Column, rows: Column | None = None) -> Column:
    """True when no row of the group is missing ``v``; ``rows`` counts the group."""
    rows = F.count(F.lit(1)) if rows is None else rows
    return F.count(v) == rows


def strict(agg: Column, v: Column, rows: Column | None = None) -> Column:
    """``agg`` if the group has no missing value, else NULL."""
    return F.when(complete(v, rows), agg)


def _strict_reducer(agg):
    return lambda v: strict(agg(v), v)


# Named reducers for ``reduce_by``: the plain names propagate missing values
# (NULL if any value of the group is missing), the ``nan`` names skip them.
# min and max always skip missing values.
REDUCERS = {
    "mean": _strict_reducer(F.avg),
    "nanmean": F.avg,
    "std": _strict_reducer(F.stddev_pop),
    "nanstd": F.stddev_pop,
    "median": _strict_reducer(F.median),
    "nanmedian": F.median,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "count": F.count,
}
