"""Long <-> wide statistics tables and statistic-name parsing.

Wide column names follow ``{stat}_{variable}_{phase}``; statistics, variables
and phases may contain underscores themselves (``quantile_05``, ``eta_t``,
``la_nina``), so names are parsed against the known statistic and phase lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaclim.functions.grid import VARIABLES
from seaclim.functions.missing import STATS
from seaclim.operators.phases import PHASES

WIDE_KEY = ["month", "depth", "lat", "lon"]
NAME_PATTERN = r"^({stats})_(.+)_({phases})$".format(stats="|".join(STATS), phases="|".join(PHASES))


class DuplicateKeyError(ValueError):
    """A merge input has more than one row for a key."""


def wide_name(stat: str, variable: str, phase: str) -> str:
    return f"{stat}_{variable}_{phase}"


def expected_names(variables=VARIABLES) -> list[tuple[str, str]]:
    """All (name, variable) pairs a complete set of wide tables carries."""
    return [(wide_name(s, v, p), v) for v in variables for p in PHASES for s in STATS]


def check_unique(df: DataFrame, keys: list[str], what: str = "input") -> None:
    """Raise ``DuplicateKeyError`` if any key occurs twice (one aggregate, one row fetched)."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what}: key {dup[0].asDict()} occurs more than once")


def to_wide(composite: DataFrame, variable: str) -> DataFrame:
    """One row per (month, depth, lat, lon) with ``{stat}_{variable}_{phase}`` columns.

    Conditional aggregation on (key) with one ``max(when(phase = p, stat))`` per
    column: a single hash aggregate, no join chain.
    """
    rows = composite.filter(F.col("variable") == variable)
    cols = [F.max(F.when(F.col("phase") == p, F.col(s))).alias(wide_name(s, variable, p))
            for p in PHASES for s in STATS]
    return rows.groupBy(*WIDE_KEY).agg(*cols)


def phase_rows(wide: DataFrame, variable: str) -> DataFrame:
    """A variable's wide table as one row per phase, month and cell, with one float32 column per statistic."""
    phases = F.array(*[F.struct(F.lit(p).alias("phase"), *[F.col(wide_name(s, variable, p)).cast("float").alias(s) for s in STATS])
                       for p in PHASES])
    return wide.select(F.lit(variable).alias("variable"), *WIDE_KEY, F.explode(phases).alias("r")).select(
        "r.phase", "variable", *WIDE_KEY, *[f"r.{s}" for s in STATS])


def unpivot_names(wide: DataFrame, keys: list[str] = WIDE_KEY) -> DataFrame:
    """Wide statistic columns to rows (variable, stat, phase, keys, value), NULLs dropped."""
    value_cols = [c for c in wide.columns if c not in keys]
    long = wide.unpivot(keys, value_cols, "name", "value").filter(F.col("value").isNotNull())
    return long.select(F.regexp_extract("name", NAME_PATTERN, 2).alias("variable"),
                       F.regexp_extract("name", NAME_PATTERN, 1).alias("stat"),
                       F.regexp_extract("name", NAME_PATTERN, 3).alias("phase"),
                       *keys, F.col("value").cast("double").alias("value"))


def matching_columns(df: DataFrame, prefixes=(), keyword: str | None = None) -> list[str]:
    """Columns whose name starts with one of ``prefixes`` or contains ``keyword``."""
    return [c for c in df.columns
            if any(c.startswith(p) for p in prefixes) or (keyword is not None and keyword in c)]


def select_matching(df: DataFrame, keys: list[str] = WIDE_KEY, prefixes=(),
                    keyword: str | None = None) -> DataFrame:
    """The key columns plus the statistic columns picked by prefix or keyword."""
    return df.select(*keys, *[c for c in matching_columns(df, prefixes, keyword) if c not in keys])
