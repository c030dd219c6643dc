"""Data-quality checks, each returning a table of findings or counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaclim.functions.missing import STATS
from seaclim.functions.timeutil import utc_date
from seaclim.operators.curate import MONTH_KEY, by_cell_month
from seaclim.operators.phases import CLASS_PHASES, PHASES

CELL = ["variable", "depth", "lat", "lon"]
DAILY_KEY = ["variable", "obs_time", "depth", "lat", "lon"]


def duplicate_keys(daily: DataFrame) -> DataFrame:
    """Keys of the raw daily table with more than one row, and how the rows differ.

    Repeated keys are a small share of all keys, so they are found first with a
    row count per key (a hash aggregate that reads only the key columns); only the rows of those keys go through the costlier
    distinct counts and whole-row comparison. The semi join on the repeated
    keys is planned at run time: broadcast while the key list is small, a
    shuffle join when it is not.
    """
    repeated = (by_cell_month(daily.select(*DAILY_KEY)).groupBy(*MONTH_KEY).agg(F.count(F.lit(1)).alias("__n"))
                .filter(F.col("__n") > 1).select(*DAILY_KEY))
    same_key = [daily[k].eqNullSafe(repeated[k]) for k in DAILY_KEY]
    rows = daily.join(repeated.hint("shuffle_hash"), same_key, "left_semi")
    everything = F.struct(*[F.col(c) for c in rows.columns])
    return (rows.groupBy(*DAILY_KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("ingested_at").alias("n_versions"),
                 (F.countDistinct("raw") + F.max(F.col("raw").isNull().cast("int"))).alias("n_raw_values"),
                 F.min(everything).alias("__lo"), F.max(everything).alias("__hi"))
            .filter(F.col("n_rows") > 1)
            .select(*DAILY_KEY, "n_rows", "n_versions", F.col("n_raw_values").cast("long"),
                    F.col("__lo").eqNullSafe(F.col("__hi")).alias("exact_repeats")))


def missing_share(values: DataFrame, source: str) -> DataFrame:
    """Rows and missing values per variable."""
    return (values.groupBy("variable")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.col("value").isNull().cast("long")).alias("n_missing"))
            .select(F.lit(source).alias("source"), "variable", "n_rows", "n_missing",
                    (F.col("n_missing") / F.col("n_rows")).alias("missing_share")))


def period_length(values: DataFrame, start: date = date(1993, 1, 1),
                  end: date = date(2023, 12, 31), time_col: str = "obs_time") -> DataFrame:
    """Days covered per variable, first and last day, gaps, against an expected period."""
    expected = (end - start).days + 1
    days = values.select("variable", utc_date(time_col).alias("d")).distinct()
    span = F.datediff(F.col("last_date"), F.col("first_date")) + 1
    return (days.groupBy("variable")
            .agg(F.count(F.lit(1)).alias("n_days"), F.min("d").alias("first_date"),
                 F.max("d").alias("last_date"))
            .select("variable", "n_days", "first_date", "last_date",
                    (span - F.col("n_days")).cast("long").alias("n_gap_days"),
                    F.lit(expected).cast("long").alias("expected_days"),
                    ((F.col("n_days") == expected) & (F.col("first_date") == F.lit(start))
                     & (F.col("last_date") == F.lit(end))).alias("complete")))


def value_range(values: DataFrame) -> DataFrame:
    v = F.col("value")
    return (values.groupBy("variable")
            .agg(F.min(v).alias("min_value"), F.max(v).alias("max_value"),
                 F.count(F.when(v < 0, 1)).alias("n_negative"), F.count(v).alias("n_values")))


def phase_identity(wide: DataFrame) -> DataFrame:
    """Per (variable, stat): how often the three phase values are all, or any two, equal."""
    rows = F.array(*[F.struct(F.lit(s).alias("stat"),
                              *[F.col(f"{p}_{s}").cast("double").alias(p) for p in CLASS_PHASES])
                     for s in STATS])
    long = wide.select("variable", F.explode(rows).alias("r")).select("variable", "r.*")
    e, la, n = F.col("el_nino"), F.col("la_nina"), F.col("neutral")
    full = e.isNotNull() & la.isNotNull() & n.isNotNull()
    all_eq = full & (e == la) & (la == n)
    any_two = full & ((e == la) | (la == n) | (e == n))
    return (long.groupBy("variable", "stat")
            .agg(F.count(F.when(full, 1)).alias("n_cells"),
                 F.count(F.when(all_eq, 1)).alias("n_all_equal"),
                 F.count(F.when(any_two, 1)).alias("n_any_two_equal"))
            .withColumn("share_any_two", F.when(F.col("n_cells") > 0,
                                                F.col("n_any_two_equal") / F.col("n_cells"))))


def _le(a: Column, b: Column) -> Column:
    """a <= b, true when either side is NULL (only non-NULL values are compared)."""
    return F.coalesce(a <= b, F.lit(True))


def _chain(cols: list[Column]) -> Column:
    """Non-NULL values of ``cols`` are non-decreasing."""
    ok = F.lit(True)
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            ok = ok & _le(cols[i], cols[j])
    return ok


def stat_order(wide: DataFrame) -> DataFrame:
    """Composite rows whose statistics break their order, with the first failed rule."""
    out = []
    for p in PHASES:
        c = {s: F.col(f"{p}_{s}") for s in STATS}
        rule = (F.when(~_chain([c["min"], c["quantile_05"], c["median"], c["quantile_95"], c["max"]]),
                       "quantile_order")
                .when(~_chain([c["min"], c["mean"], c["max"]]), "mean_range")
                .when(~F.coalesce(c["std"] >= 0, F.lit(True)), "std_sign"))
        if p != "alltime":
            rule = (rule.when(~_le(c["max"], F.col("alltime_max")), "phase_max")
                    .when(~_le(F.col("alltime_min"), c["min"]), "phase_min"))
        out.append(F.struct(F.lit(p).alias("phase"), rule.alias("rule")))
    rows = wide.select("variable", "month", "depth", "lat", "lon", F.explode(F.array(*out)).alias("r"))
    return (rows.filter(F.col("r.rule").isNotNull())
            .select("variable", "r.phase", "month", "depth", "lat", "lon", "r.rule"))


def table_differences(left: DataFrame, right: DataFrame, keys: list[str], value_cols: list[str],
                      left_name: str = "missing_in_delivery",
                      right_name: str = "extra_in_delivery") -> DataFrame:
    """Keys present on one side only, or whose values differ (NULL vs value differs).

    ``left`` is the expected table, ``right`` the one checked. One full outer
    join on null-safe keys.
    """
    # keys renamed per side, so tables sharing lineage (a table against a copy
    # derived from it) join without ambiguity
    lk = {k: f"__l_{k}" for k in keys}
    rk = {k: f"__r_{k}" for k in keys}
    lt = left.select(*[F.col(k).alias(lk[k]) for k in keys], F.struct(*value_cols).alias("__l"),
                     F.lit(True).alias("__in_l"))
    rt = right.select(*[F.col(k).alias(rk[k]) for k in keys], F.struct(*value_cols).alias("__r"),
                      F.lit(True).alias("__in_r"))
    cond = [F.col(lk[k]).eqNullSafe(F.col(rk[k])) for k in keys]
    j = lt.join(rt, cond, "full_outer")
    finding = (F.when(F.col("__in_r").isNull(), F.lit(left_name))
               .when(F.col("__in_l").isNull(), F.lit(right_name))
               .when(~F.col("__l").eqNullSafe(F.col("__r")), F.lit("value_mismatch")))
    return (j.select(finding.alias("finding"),
                     *[F.coalesce(F.col(lk[k]), F.col(rk[k])).alias(k) for k in keys])
            .filter(F.col("finding").isNotNull()))


def cell_differences(delivered: DataFrame, final: DataFrame) -> DataFrame:
    """Cells of two sets of statistics that differ, per variable, phase, statistic and month.

    Both have ``phase, variable, month, depth, lat, lon`` and a column per statistic. ``n_cells`` counts the cells on either
    side, ``n_only_delivered`` and ``n_only_final`` those on one side only, ``n_differ`` those with unequal values (NULL
    equals NULL alone); ``max_abs_diff`` is the largest difference of two values. All statistics are compared in one join.
    """
    group, cell = ["variable", "phase", "month"], ["depth", "lat", "lon"]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(k).alias(f"{name}_{k}") for k in group + cell], F.struct(*STATS).alias(name))

    same = [F.col(f"d_{k}").eqNullSafe(F.col(f"f_{k}")) for k in group + cell]
    joined = side(delivered, "d").join(side(final, "f"), same, "full_outer")
    d, f = F.col("d"), F.col("f")
    per_stat = [F.struct(F.lit(s).alias("stat"),
                         F.count_if(d.isNotNull() & f.isNotNull() & ~d[s].eqNullSafe(f[s])).alias("n_differ"),
                         F.max(F.abs(f[s].cast("double") - d[s].cast("double"))).alias("max_abs_diff")) for s in STATS]
    return (joined.groupBy(*[F.coalesce(f"d_{k}", f"f_{k}").alias(k) for k in group])
            .agg(F.count("*").alias("n_cells"), F.count_if(f.isNull()).alias("n_only_delivered"),
                 F.count_if(d.isNull()).alias("n_only_final"), F.array(*per_stat).alias("stats"))
            .select("variable", "phase", "month", "n_cells", "n_only_delivered", "n_only_final", F.explode("stats").alias("s"))
            .select("variable", "phase", "s.stat", "month", "n_cells", "n_only_delivered", "n_only_final", "s.n_differ",
                    "s.max_abs_diff"))
