"""Per-cell climatologies and climate-phase composites.

All statistics are exact aggregates over long-form values ``(variable, depth,
lat, lon, <time>, value)`` with ``value`` NULL where missing.

Composite in one pass: the phase of each row comes from a broadcast month
lookup and one aggregate per (cell, month) computes every statistic of every
phase (strict all-time ones included) with phase-conditional inputs, so the
data is scanned and shuffled once for all phases.

Quantiles are exact (``percentile``, linear interpolation at q*(n-1)). Its
buffer is a value -> count map that is built map-side and merged after the
shuffle, so a group's footprint in one task is bounded by its number of
distinct values, not its row count: a heavily sampled cell (the station cell
holds a tenth of all daily rows) is pre-aggregated before it is shuffled, and
packed 16-bit daily values have at most 65536 distinct values per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaclim.functions.missing import QUANTILES, REDUCERS, STATS, complete, missing_to_null, strict
from seaclim.functions.timeutil import utc_month
from seaclim.operators.phases import CLASS_PHASES, PHASES
from seaclim.sources.tables import SCHEMAS, conform

CELL = ["variable", "depth", "lat", "lon"]
MONTHLY_KEY = ["variable", "month_time", "depth", "lat", "lon"]
STAT_FIELDS = [*STATS, "n_values"]


def monthly_values(monthly: DataFrame, by_cell: bool = False) -> DataFrame:
    """Monthly product with NaN turned into NULL and exact repeats once.

    Rows equal in the key are copies, so one per key is kept. The de-duplication
    is an aggregate with a map-side partial step, so copies are dropped before
    any shuffle however many there are. ``by_cell`` hash-partitions rows by cell
    first instead, which lets the windows and aggregates per cell that follow
    reuse one shuffle; use it only where copies are known to be few.
    """
    m = conform(monthly, SCHEMAS["ocean_monthly"], "ocean_monthly")
    if by_cell:
        m = m.repartition(*CELL)
    return m.dropDuplicates(MONTHLY_KEY).withColumn("value", missing_to_null("value"))


def _phase_value(phase: str) -> Column:
    return F.when(F.col("phase") == phase, F.col("value"))


def composite_wide(values: DataFrame, time_col: str) -> DataFrame:
    """One row per (cell, month) with ``{phase}_{stat}`` columns for all four phases.

    ``values`` carries a ``phase`` column (NULL for rows of unindexed months:
    they count in 'alltime' only). 'alltime' mean, std and quantiles are NULL
    when any value of the month is missing; phase statistics skip missing
    values.

    A single hash aggregate (partial before the shuffle, final after it) on
    (cell, month) computes moments, extremes and exact quantiles of all phases;
    each phase sees ``when(phase = p, value)``, so no row is copied per phase.
    """
    v = F.col("value")
    rows = values.withColumn("month", utc_month(time_col))
    aggs = _moment_columns(v, "alltime_", strict_mode=True)
    aggs += _quantile_columns(v, "alltime_", strict_mode=True)
    for p in CLASS_PHASES:
        pv = F.when(F.col("phase") == p, v)
        aggs += _moment_columns(pv, f"{p}_")
        aggs += _quantile_columns(pv, f"{p}_")
    return rows.groupBy(*CELL, "month").agg(*aggs)


def value_counts(rows: DataFrame, keys: list[str], extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows per (keys, extra, value) over non-missing values: the value histogram of each group.

    Grouping on the value as well spreads one large group over all tasks; each
    group keeps at most one row per distinct value.
    """
    v = F.col("value")
    return (rows.filter(v.isNotNull()).groupBy(*keys, *extra, "value")
            .agg(F.count(F.lit(1)).alias("__n")))


def weighted_quantiles(v: Column, alias: str, levels=QUANTILES) -> Column:
    """Exact quantile array of ``v`` over a value histogram (``__n`` rows per value)."""
    return F.percentile(v, F.array(*[F.lit(q) for _, q in levels]), F.col("__n")).alias(alias)


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], right_cols: list[str]) -> DataFrame:
    """``left`` with ``right_cols`` of ``right`` joined on ``keys`` (NULL equals NULL, left join)."""
    same = [left[k].eqNullSafe(right[k]) for k in keys]
    return left.join(right, same, "left").select(*[left[c] for c in left.columns],
                                                 *[right[c] for c in right_cols])


def composite_wide_packed(packed: DataFrame, time_col: str, encoding: DataFrame) -> DataFrame:
    """Same result as ``composite_wide``, from packed whole numbers (``raw``, NULL where missing).

    Packed values with a ``month`` are taken to lie in tasks by cell and calendar month already (see
    ``latest_packed``); others are dealt out so. They are counted there per phase and value. A group's footprint is bounded by its distinct values. All seven statistics of every phase come from these counts in
    one aggregate. Sums and squares stay whole numbers until the end, so they are exact and do not
    depend on the order of the rows: groups of equal samples have equal statistics.
    """
    keys = [*CELL, "month"]
    if "month" not in packed.columns:
        packed = packed.select(*CELL, utc_month(time_col).alias("month"), "phase", "raw").repartition(*keys)
    counts = packed.groupBy(*keys, "phase", "raw").agg(F.count(F.lit(1)).alias("n"))
    raw, n = F.col("raw").cast("long"), F.col("n")
    levels = F.array(*[F.lit(q) for _, q in QUANTILES])
    aggs = [(F.count_if(raw.isNull()) == 0).alias("__complete")]
    for p in PHASES:
        mine = raw.isNotNull() if p == "alltime" else raw.isNotNull() & (F.col("phase") == p)
        r = F.when(mine, raw)
        aggs += [F.sum(F.when(mine, n)).alias(f"{p}_n"), F.sum(r * n).alias(f"{p}_s"), F.sum(r * r * n).alias(f"{p}_ss"),
                 F.min(r).alias(f"{p}_lo"), F.max(r).alias(f"{p}_hi"), F.percentile(r, levels, n).alias(f"{p}_q")]
    scales = encoding.select("variable", F.col("scale_factor").alias("__scale"), F.col("add_offset").alias("__offset"))
    groups = counts.groupBy(*keys).agg(*aggs).join(scales, "variable")
    scale = F.col("__scale")

    def physical(c: Column) -> Column:
        return c * scale + F.col("__offset")

    out = []
    for p in PHASES:
        def kept(c: Column) -> Column:
            return F.when(F.col("__complete"), c) if p == "alltime" else c

        size, total, squares = (F.col(f"{p}_{x}") for x in ("n", "s", "ss"))
        exact = "decimal(38,0)"
        spread = (size.cast("decimal(18,0)") * squares.cast("decimal(19,0)")).cast(exact) - (
            total.cast("decimal(18,0)") * total.cast("decimal(18,0)")).cast(exact)
        # The levels lie evenly around the median, so a negative scale turns them around.
        q = F.when(scale < 0, F.reverse(f"{p}_q")).otherwise(F.col(f"{p}_q"))
        quantiles = [q[i] for i in range(len(QUANTILES))]
        ends = [physical(F.col(f"{p}_{x}")) for x in ("lo", "hi")]
        out += [kept(physical(total / size)).alias(f"{p}_mean"),
                kept(F.sqrt(spread.cast("double")) / size * F.abs(scale)).alias(f"{p}_std"),
                F.least(*ends).alias(f"{p}_min"), F.greatest(*ends).alias(f"{p}_max"),
                *[kept(physical(q)).alias(f"{p}_{name}") for (name, _), q in zip(QUANTILES, quantiles)],
                F.coalesce(size, F.lit(0)).alias(f"{p}_n_values")]
    return groups.select(*keys, *out)


def _quantile_columns(v: Column, prefix: str, strict_mode: bool = False,
                      levels=QUANTILES) -> list[Column]:
    """Exact quantile columns ``{prefix}{name}``; strict ones are NULL when a value is missing."""
    arr = F.percentile(v, F.array(*[F.lit(q) for _, q in levels]))
    if strict_mode:
        arr = strict(arr, v)
    return [arr.getItem(i).alias(prefix + name) for i, (name, _) in enumerate(levels)]


def _moment_columns(v: Column, prefix: str, strict_mode: bool = False) -> list[Column]:
    guard = (lambda a: strict(a, v)) if strict_mode else (lambda a: a)
    return [guard(F.avg(v)).alias(prefix + "mean"), guard(F.stddev_pop(v)).alias(prefix + "std"),
            F.min(v).alias(prefix + "min"), F.max(v).alias(prefix + "max"),
            F.count(v).alias(prefix + "n_values")]


def densify_months(wide: DataFrame, keys: list[str] = CELL) -> DataFrame:
    """Give every cell all twelve calendar months, empty months with NULL statistics.

    Cells gather their (at most twelve) month rows into a map, then a sequence
    1..12 is looked up in it; no join and no unbounded collection.
    """
    stat_cols = [c for c in wide.columns if c not in keys and c != "month"]
    packed = wide.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct(*stat_cols)))).alias("by_month"))
    dense = packed.select(*keys, "by_month", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return dense.select(*keys, "month", *[F.col("by_month")[F.col("month")][c].alias(c)
                                          for c in stat_cols])


def stack_phases(wide: DataFrame, keys: list[str] = CELL) -> DataFrame:
    """Wide ``{phase}_{stat}`` columns to one row per phase with the stat columns."""
    rows = F.array(*[F.struct(F.lit(p).alias("phase"),
                              *[F.col(f"{p}_{s}").alias(s) for s in STAT_FIELDS]) for p in PHASES])
    out = wide.select(*keys, "month", F.explode(rows).alias("r"))
    return out.select(keys[0], "r.phase", "month", *keys[1:],
                      *[F.col(f"r.{s}").cast("double").alias(s) for s in STATS],
                      F.coalesce(F.col("r.n_values"), F.lit(0)).cast("long").alias("n_values"))


def composite_stats(values: DataFrame, time_col: str) -> DataFrame:
    """Seven statistics per (variable, phase, month, depth, lat, lon), 48 rows per cell."""
    return stack_phases(densify_months(composite_wide(values, time_col)))


def _stat_columns(v: Column, strict_mode) -> list[Column]:
    """The seven statistics and ``n_values`` of ``v``; ``strict_mode`` is a bool or a
    boolean column (per group) saying whether mean, std and quantiles become NULL
    when a value is missing."""
    def guard(a: Column) -> Column:
        if isinstance(strict_mode, bool):
            return strict(a, v) if strict_mode else a
        return F.when(strict_mode, strict(a, v)).otherwise(a)
    arr = guard(F.percentile(v, F.array(*[F.lit(q) for _, q in QUANTILES])))
    return [guard(F.avg(v)).alias("mean"), guard(F.stddev_pop(v)).alias("std"),
            F.min(v).alias("min"), F.max(v).alias("max"),
            *[arr.getItem(i).alias(name) for i, (name, _) in enumerate(QUANTILES)],
            F.count(v).alias("n_values")]


def densify_month_phase(long: DataFrame, keys: list[str] = CELL) -> DataFrame:
    """All 12 months x 4 phases per cell from long (cell, month, phase) statistics rows.

    Like ``densify_months``: a cell's at most 48 rows are gathered into a map and
    the full (month, phase) grid is looked up in it.
    """
    stat_cols = [*STATS, "n_values"]
    packed = long.groupBy(*keys).agg(F.map_from_entries(F.collect_list(
        F.struct(F.struct("month", "phase"), F.struct(*stat_cols)))).alias("by_key"))
    grid = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(p).alias("phase"))
                     for m in range(1, 13) for p in PHASES])
    dense = packed.select(*keys, "by_key", F.explode(grid).alias("k"))
    hit = F.element_at(F.col("by_key"), F.col("k"))
    return dense.select(keys[0], F.col("k.phase").alias("phase"), F.col("k.month").alias("month"),
                        *keys[1:], *[hit[c].cast("double").alias(c) for c in STATS],
                        F.coalesce(hit["n_values"], F.lit(0)).cast("long").alias("n_values"))


def composite_stats_grouping_sets(values: DataFrame, time_col: str) -> DataFrame:
    """Same rows as ``composite_stats``, computed with GROUPING SETS.

    One scan: each row is expanded into its (cell, month) and its (cell, month,
    phase) grouping set, and one aggregate computes both; ``grouping(phase)``
    tells the all-time rows (strict) from the phase rows. Rows of unindexed
    months form a phase-NULL group that is dropped. Compared with the
    phase-filtered form it doubles the rows entering the aggregate but keeps one
    set of buffers per group.
    """
    rows = values.withColumn("month", utc_month(time_col))
    all_time = F.grouping("phase") == 1
    out = (rows.groupingSets([[*CELL, "month"], [*CELL, "month", "phase"]], *CELL, "month", "phase")
           .agg(*_stat_columns(F.col("value"), all_time), all_time.alias("__all")))
    label = F.when(F.col("__all"), F.lit("alltime")).otherwise(F.col("phase"))
    long = out.withColumn("phase", label).filter(F.col("phase").isNotNull()).drop("__all")
    return densify_month_phase(long)


def composite_stats_per_phase(values: DataFrame, time_col: str) -> DataFrame:
    """Same rows as ``composite_stats``, as four separate aggregations (all time and
    one per phase), each reading the input again; kept as the baseline the
    one-pass forms are measured against."""
    rows = values.withColumn("month", utc_month(time_col))
    parts = [rows.groupBy(*CELL, "month").agg(*_stat_columns(F.col("value"), True))
             .withColumn("phase", F.lit("alltime"))]
    for p in CLASS_PHASES:
        parts.append(rows.filter(F.col("phase") == p).groupBy(*CELL, "month")
                     .agg(*_stat_columns(F.col("value"), False)).withColumn("phase", F.lit(p)))
    long = parts[0]
    for part in parts[1:]:
        long = long.unionByName(part)
    return densify_month_phase(long)


def base_stats(values: DataFrame, time_col: str = "month_time") -> DataFrame:
    """Monthly mean, std (strict: NULL if any value missing), min, max (skip missing)."""
    v = F.col("value")
    return (values.withColumn("month", utc_month(time_col)).groupBy(*CELL, "month")
            .agg(strict(F.avg(v), v).alias("mean"), strict(F.stddev_pop(v), v).alias("std"),
                 F.min(v).alias("min"), F.max(v).alias("max"))
            .select("variable", "month", "depth", "lat", "lon", "mean", "std", "min", "max"))


def quantile_stats(values: DataFrame, time_col: str = "month_time",
                   skip_missing: bool = False) -> DataFrame:
    """Monthly 5th percentile, median and 95th percentile per cell (exact)."""
    return (values.withColumn("month", utc_month(time_col)).groupBy(*CELL, "month")
            .agg(*_quantile_columns(F.col("value"), "", strict_mode=not skip_missing))
            .select("variable", "month", "depth", "lat", "lon", *[n for n, _ in QUANTILES]))


def mean_climatology(values: DataFrame, time_col: str = "month_time") -> DataFrame:
    """Mean of each calendar month over all years per cell, skipping missing values."""
    v = F.col("value")
    return (values.withColumn("month", utc_month(time_col)).groupBy(*CELL, "month")
            .agg(F.avg(v).alias("clim_mean"), F.count(v).alias("n_years"))
            .select("variable", "month", "depth", "lat", "lon", "clim_mean", "n_years"))


def all_time_stats(values: DataFrame) -> DataFrame:
    """Seven statistics of each cell's whole record, missing values skipped.

    The quantiles come from value histograms (see
    ``composite_wide_packed``): a cell's whole record is the largest group
    there is, and the heavily sampled station cell is its extreme case.
    """
    v = F.col("value")
    moments = values.groupBy(*CELL).agg(*_moment_columns(v, ""))
    quants = value_counts(values, CELL).groupBy(*CELL).agg(weighted_quantiles(v, "__q"))
    joined = join_on_keys(moments, quants, CELL, ["__q"])
    return joined.select(*moments.columns, *[F.col("__q").getItem(i).alias(name)
                                             for i, (name, _) in enumerate(QUANTILES)])


def time_of_extremes(values: DataFrame, time_col: str = "obs_time") -> DataFrame:
    """Largest and smallest value per (cell, month) and the earliest time each occurs."""
    v = F.col("value")
    t = F.unix_micros(F.col(time_col))
    hi = F.max(F.when(v.isNotNull(), F.struct(v.alias("v"), (-t).alias("t"))))
    lo = F.min(F.when(v.isNotNull(), F.struct(v.alias("v"), t.alias("t"))))
    return (values.withColumn("month", utc_month(time_col)).groupBy(*CELL, "month")
            .agg(hi.alias("hi"), lo.alias("lo"))
            .select("variable", "month", "depth", "lat", "lon",
                    F.col("hi.v").alias("max_value"),
                    F.timestamp_micros(-F.col("hi.t")).alias("time_of_max"),
                    F.col("lo.v").alias("min_value"),
                    F.timestamp_micros(F.col("lo.t")).alias("time_of_min")))


def quantile_depth_mean(values: DataFrame, q: float = 0.95) -> DataFrame:
    """Strict q-quantile over time at each depth, then the strict mean over depths.

    Rows are counted per value first, missing ones too, as a cell-depth's whole record is a large group. One aggregate
    over these counts gives the quantile and tells whether a value is missing.
    """
    v = F.col("value")
    counts = values.filter(F.col("depth").isNotNull()).groupBy(*CELL, "value").agg(F.count(F.lit(1)).alias("__n"))
    per_depth = counts.groupBy(*CELL).agg(complete(v).alias("__complete"), weighted_quantiles(v, "__q", [("qv", q)])).select(
        *CELL, F.when(F.col("__complete"), F.col("__q").getItem(0)).alias("qv"))
    qv = F.col("qv")
    return (per_depth.groupBy("variable", "lat", "lon")
            .agg(strict(F.avg(qv), qv).alias("q95_depth_mean"), F.count(F.lit(1)).alias("n_depths")))


PRODUCT = ["variable", "phase", "kind"]
#: The kind of stored product that each statistic is taken from.
KINDS = {"base_stats": ("mean", "std", "min", "max"), "quantile_stats": ("median", "quantile_05", "quantile_95")}


def product_runs(stored: DataFrame) -> DataFrame:
    """``variable, phase, kind, run_time``: the latest run of each stored product, one small row each."""
    return stored.groupBy(*PRODUCT).agg(F.max("run_time").alias("run_time"))


def latest_runs(stored: DataFrame) -> DataFrame:
    """Rows of the latest ``run_time`` of each (variable, phase, kind), exact repeats once.

    The latest runs are one small row per product; the statistics are joined to them, not sorted.
    """
    return stored.join(product_runs(stored), [*PRODUCT, "run_time"], "left_semi").distinct()


def combine_runs(stored: DataFrame, runs: DataFrame) -> DataFrame:
    """The statistics that ``runs`` names, as columns ``{stat}_{phase}``: a row per variable, month and cell.

    What a product's run lacks stays NULL; older runs never fill it. Repeated rows are equal, so a maximum picks one.
    """
    known = F.lit(False)
    for kind, stats in KINDS.items():
        known = known | ((F.col("kind") == kind) & F.col("stat").isin(*stats))
    rows = stored.filter(known & F.col("phase").isin(*PHASES)).join(runs, [*PRODUCT, "run_time"], "left_semi")
    return rows.groupBy("variable", "month", "depth", "lat", "lon").agg(
        *[F.max(F.when((F.col("stat") == s) & (F.col("phase") == p), F.col("value"))).alias(f"{s}_{p}")
          for p in PHASES for s in STATS])


def outdated_products(runs: DataFrame, arrivals: DataFrame) -> DataFrame:
    """How many observations behind each product and calendar month arrived after the product's latest run.

    ``arrivals`` has one row per observation, with ``obs_time``, ``phase`` (NULL if unindexed) and ``ingested_at``. Each
    observation meets the few runs of its variable and is counted in its task; only counts are shuffled.
    """
    keys = [*PRODUCT, "run_time", "month"]
    observed = arrivals.select(F.col("variable").alias("v"), F.col("phase").alias("p"), "ingested_at",
                               utc_month("obs_time").alias("month"))
    same = (F.col("v") == F.col("variable")) & ((F.col("phase") == "alltime") | (F.col("phase") == F.col("p")))
    counts = observed.join(F.broadcast(runs), same).groupBy(*keys).agg(  # a row per product: variables x phases x kinds
        F.count("*").alias("n_observations"), F.count_if(F.col("ingested_at") > F.col("run_time")).alias("n_newer"))
    months = runs.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    n = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_observations", "n_newer")}
    return months.join(counts, keys, "left").select(
        *PRODUCT, "month", "run_time", *[c.alias(name) for name, c in n.items()], (n["n_newer"] > 0).alias("needs_rerun"))


def strict_min_max(values: DataFrame) -> DataFrame:
    """Min and max over all time per cell, NULL when any value of the cell is missing."""
    v = F.col("value")
    return (values.groupBy(*CELL)
            .agg(strict(F.min(v), v).alias("min_value"), strict(F.max(v), v).alias("max_value"),
                 F.count(F.lit(1)).alias("n_times")))


def depth_time_mean(values: DataFrame) -> DataFrame:
    """Mean over all times and depth levels per horizontal cell of 3-D variables."""
    v = F.col("value")
    return (values.filter(F.col("depth").isNotNull()).groupBy("variable", "lat", "lon")
            .agg(F.avg(v).alias("mean_value"), F.count(v).alias("n_values")))


def phase_mean_difference(values: DataFrame) -> DataFrame:
    """Mean over all el_nino rows minus mean over all la_nina rows per cell."""
    out = values.groupBy(*CELL).agg(F.avg(_phase_value("el_nino")).alias("mean_el_nino"),
                                    F.avg(_phase_value("la_nina")).alias("mean_la_nina"))
    return out.withColumn("difference", F.col("mean_el_nino") - F.col("mean_la_nina"))


def phase_stat_difference(wide: DataFrame) -> DataFrame:
    """el_nino minus la_nina for each statistic, from the dense wide composite."""
    return wide.select("variable", "month", "depth", "lat", "lon",
                       *[(F.col(f"el_nino_{s}") - F.col(f"la_nina_{s}")).cast("double").alias(f"{s}_diff")
                         for s in STATS])


def reduce_by(values: DataFrame, keys: list[str], funcs: list[str], value: str = "value") -> DataFrame:
    """Aggregate ``value`` by ``keys`` with named reducers, one column ``{func}_{value}`` each.

    Names are those of ``functions.missing.REDUCERS`` plus ``argmax`` / ``argmin``
    (time of the largest / smallest value, earliest on ties; needs a ``time``
    column). Everything is one hash aggregate with partial aggregation.
    """
    v = F.col(value)
    cols = []
    for name in funcs:
        if name in ("argmax", "argmin"):
            t = F.unix_micros(F.col("time"))
            if name == "argmax":
                pick = F.max(F.when(v.isNotNull(), F.struct(v.alias("v"), (-t).alias("t"))))
                cols.append(F.timestamp_micros(-pick["t"]).alias(f"{name}_{value}"))
            else:
                pick = F.min(F.when(v.isNotNull(), F.struct(v.alias("v"), t.alias("t"))))
                cols.append(F.timestamp_micros(pick["t"]).alias(f"{name}_{value}"))
        elif name in REDUCERS:
            cols.append(REDUCERS[name](v).alias(f"{name}_{value}"))
        else:
            raise ValueError(f"unknown reducer {name!r}; known: {sorted(REDUCERS)} argmax argmin")
    return values.groupBy(*keys).agg(*cols)
