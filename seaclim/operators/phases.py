"""Climate phases from a monthly index: thresholds, runs, events, calendars.

A month is warm when ``oni >= warm`` and cold when ``oni <= cold`` (NULL is
neither). A run is a maximal sequence of consecutive calendar months that are
all warm (or all cold); a month missing from the index breaks the run. Warm
months of runs of at least ``min_run`` months are 'el_nino', cold ones
'la_nina', everything else 'neutral'. Detection runs on the whole index; any
period crop comes afterwards, so a run that began earlier keeps its length.

The index has one row per calendar month (a few hundred to a few thousand rows
however large the gridded data grows), so its windows run without a partition
key; that pattern is never applied to gridded data.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seaclim.functions.timeutil import month_serial, utc_month_start
from seaclim.sources.tables import SCHEMAS, conform

PHASES = ("alltime", "neutral", "la_nina", "el_nino")
EVENT_PHASES = ("el_nino", "la_nina")
CLASS_PHASES = ("el_nino", "la_nina", "neutral")


def phase_months(index: DataFrame, warm: float = 0.5, cold: float = -0.5,
                 min_run: int = 5) -> DataFrame:
    """One row per distinct index month with flags, run length and phase."""
    idx = conform(index, SCHEMAS["climate_index"], "climate_index").dropDuplicates(["datetime"])
    m = (idx.withColumn("month_start", F.trunc("datetime", "month"))
         .withColumn("serial", month_serial(F.year("datetime"), F.month("datetime")))
         .withColumn("warm", F.coalesce(F.col("oni") >= F.lit(warm), F.lit(False)))
         .withColumn("cold", F.coalesce(F.col("oni") <= F.lit(cold), F.lit(False)))
         .withColumn("kind", F.when(F.col("warm"), "w").when(F.col("cold"), "c")))
    # gaps and islands: within one kind, consecutive serials share serial - row_number
    by_kind = Window.partitionBy("kind").orderBy("serial")
    m = m.withColumn("run_id", F.when(F.col("kind").isNotNull(),
                                      F.col("serial") - F.row_number().over(by_kind)))
    run = Window.partitionBy("kind", "run_id")
    m = m.withColumn("run_length", F.when(F.col("kind").isNotNull(),
                                          F.count(F.lit(1)).over(run).cast("int")))
    phase = (F.when(F.col("warm") & (F.col("run_length") >= min_run), "el_nino")
             .when(F.col("cold") & (F.col("run_length") >= min_run), "la_nina")
             .otherwise("neutral"))
    return m.select("datetime", "month_start", F.year("datetime").alias("year"),
                    F.month("datetime").alias("month"), "oni", "warm", "cold", "run_length",
                    phase.alias("phase"), "run_id")


def phase_lookup(index: DataFrame, **params) -> DataFrame:
    """(month_start, phase) per index month."""
    return phase_months(index, **params).select("month_start", "phase")


def with_phase(df: DataFrame, time_col: str, index: DataFrame, how: str = "left",
               **params) -> DataFrame:
    """Attach the phase of each row's UTC month; ``how='inner'`` drops unindexed months."""
    keyed = df.withColumn("month_start", utc_month_start(time_col))
    return keyed.join(phase_lookup(index, **params), "month_start", how).drop("month_start")


def in_phase(time_col: str, index: DataFrame, phase: str, **params) -> Column:
    """Whether a time lies in a month of ``phase``, as ranges of constant times that reach the scan.

    The index has one row a month; neighbouring months make one range.
    """
    months = sorted(r.month_start for r in phase_lookup(index, **params).filter(F.col("phase") == phase).collect())
    ranges: list[list[datetime]] = []
    for month in months:
        begin = datetime(month.year, month.month, 1, tzinfo=timezone.utc)
        end = datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=timezone.utc)
        if ranges and ranges[-1][1] >= begin:
            ranges[-1][1] = end
        else:
            ranges.append([begin, end])
    t = F.col(time_col)
    return reduce(or_, [(t >= F.lit(begin)) & (t < F.lit(end)) for begin, end in ranges], F.lit(False))


def event_runs(phases: DataFrame) -> DataFrame:
    """One row per el_nino or la_nina event with start, end, length, peak, mean."""
    ev = phases.filter(F.col("phase").isin(*EVENT_PHASES))
    peak = F.when(F.col("phase") == "el_nino", F.max("oni")).otherwise(F.min("oni"))
    return (ev.groupBy("phase", "run_id")
            .agg(F.min("datetime").alias("run_start"), F.max("datetime").alias("run_end"),
                 F.count(F.lit(1)).cast("int").alias("n_months"), peak.alias("peak_oni"),
                 F.avg("oni").alias("mean_oni"))
            .select("phase", "run_start", "run_end", "n_months", "peak_oni", "mean_oni"))


def event_peaks(phases: DataFrame) -> DataFrame:
    """``phase, run_id, peak_month``: first month with the largest index of a warm event, or the smallest of a cold one."""
    strength = F.when(F.col("phase") == "el_nino", -F.col("oni")).otherwise(F.col("oni"))
    return (phases.filter(F.col("phase").isin(*EVENT_PHASES)).groupBy("phase", "run_id")
            .agg(F.min(F.struct(strength, "month_start"))["month_start"].alias("peak_month")))


def lifecycle(series: DataFrame, phases: DataFrame, keys: list[str], months: int = 12) -> DataFrame:
    """Mean course of ``series`` (``keys, month_start, value``) from ``months`` before the events' peaks to ``months`` after.

    Returns ``phase, keys, lag, mean_value, n_events`` for lags at which any event has a value. A month that lies near
    the peaks of several events serves each of them. The few events and lags are joined to the series by month.
    """
    lags = event_peaks(phases).withColumn("lag", F.explode(F.sequence(F.lit(-months), F.lit(months))))
    around = lags.withColumn("month_start", F.add_months("peak_month", F.col("lag")))
    return (series.filter(F.col("value").isNotNull()).join(around, "month_start").groupBy("phase", *keys, "lag")
            .agg(F.avg("value").alias("mean_value"), F.count("value").alias("n_events")))


def _phase_rows(spark, names=CLASS_PHASES) -> DataFrame:
    return spark.createDataFrame([(p,) for p in names], "phase string")


def phase_totals(phases: DataFrame, start: date = date(1993, 1, 1),
                 end: date = date(2022, 12, 31)) -> DataFrame:
    """Months, share of the period and events per phase inside [start, end]."""
    inside = phases.filter(F.col("month_start").between(F.lit(start), F.lit(end)))
    counts = inside.groupBy("phase").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.countDistinct(F.when(F.col("phase").isin(*EVENT_PHASES), F.col("run_id"))).alias("n_events"))
    # every index month has exactly one phase, so the three counts add up to the period
    n_months = F.coalesce("n_months", F.lit(0)).cast("long")
    return (_phase_rows(phases.sparkSession).join(counts, "phase", "left")
            .select("phase", n_months.alias("n_months"),
                    (n_months / F.sum(n_months).over(Window.partitionBy())).alias("share"),
                    F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events")))


def daily_calendar(index: DataFrame, start: date = date(1993, 1, 1),
                   end: date = date(2023, 12, 31), **params) -> DataFrame:
    """Every day of [start, end] with its month's phase (NULL when the month is unindexed)."""
    spark = index.sparkSession
    months = (spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end),
                                                         F.expr("interval 1 month"))).alias("m"))
              .select(F.trunc("m", "month").alias("month_start")).distinct())
    days = months.select("month_start", F.explode(F.sequence(
        F.greatest(F.col("month_start"), F.lit(start)),
        F.least(F.last_day("month_start"), F.lit(end)))).alias("date"))
    return (days.join(phase_lookup(index, **params), "month_start", "left")
            .select("date", "month_start", "phase"))


def event_heatmap(phases: DataFrame, years=range(1993, 2023)) -> DataFrame:
    """Month x year table of oni per event phase, NULL outside that phase's months."""
    spark = phases.sparkSession
    years = [int(y) for y in years]
    grid = spark.createDataFrame([(p, m) for p in EVENT_PHASES for m in range(1, 13)],
                                 "phase string, month int")
    vals = (phases.filter(F.col("phase").isin(*EVENT_PHASES) & F.col("year").isin(*years))
            .groupBy("phase", "month").pivot("year", years).agg(F.max("oni")))
    out = grid.join(vals, ["phase", "month"], "left")
    return out.select("phase", "month", *[F.col(str(y)).cast("double").alias(str(y)) for y in years])
