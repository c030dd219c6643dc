"""Climate-phase jobs on the monthly index and the daily calendar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaclim.functions.timeutil import utc_date
from seaclim.operators import phases as ph
from seaclim.session import run_dir
from seaclim.sources.tables import Tables
from seaclim.plans.sql_parts import PHASE_CTE, with_ctes

YEARS = range(1993, 2023)


def enso_phase_months(spark: SparkSession, root: str) -> DataFrame:
    """Phase of every index month from thresholds and minimum run length."""
    return ph.phase_months(Tables(spark, root).climate_index).drop("run_id")


def enso_event_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each warm and cold event with start, end, length, peak and mean index."""
    return ph.event_runs(ph.phase_months(Tables(spark, root).climate_index))


def enso_phase_totals(spark: SparkSession, root: str) -> DataFrame:
    """Months, share and events per phase within 1993-01..2022-12."""
    return ph.phase_totals(ph.phase_months(Tables(spark, root).climate_index))


def daily_phase_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Phase of every day 1993-01-01..2023-12-31."""
    return ph.daily_calendar(Tables(spark, root).climate_index)


def observed_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct UTC dates of the daily rows (partial aggregation keeps the shuffle tiny)."""
    return Tables(spark, root).ocean_daily.select(utc_date("obs_time").alias("date")).distinct()


def phase_sample_counts(spark: SparkSession, root: str) -> DataFrame:
    """Observed days per calendar month and phase (36 rows, zeros included)."""
    t = Tables(spark, root)
    days = ph.with_phase(observed_days(spark, root).withColumn(
        "ts", F.timestamp_seconds(F.unix_date("date").cast("long") * 86400)), "ts", t.climate_index,
        how="inner")
    counts = days.groupBy(F.month("date").alias("month"), "phase").agg(F.count(F.lit(1)).alias("n_days"))
    grid = spark.range(1, 13).select(F.col("id").cast("int").alias("month")).select(
        "month", F.explode(F.array(*[F.lit(p) for p in ph.CLASS_PHASES])).alias("phase"))
    return (grid.join(counts, ["month", "phase"], "left")
            .select("month", "phase", F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days")))


def enso_event_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Month x year tables of index values during warm and during cold events."""
    return ph.event_heatmap(ph.phase_months(Tables(spark, root).climate_index), YEARS)


def heatmap_csv_export(spark: SparkSession, root: str, phase: str = "el_nino") -> DataFrame:
    """Write the month x year table of a phase as one header CSV; return it read back as text."""
    table = enso_event_heatmap(spark, root).filter(F.col("phase") == phase).drop("phase")
    text = table.select(F.col("month").cast("string").alias("month"),
                        *[F.col(str(y)).cast("string").alias(str(y)) for y in YEARS])
    out = run_dir(spark, f"heatmap_csv_export_{phase}")
    # 12 rows: one output file is the product, not a bottleneck
    text.orderBy(F.col("month").cast("int")).coalesce(1).write.option("header", True).csv(out)
    schema = ", ".join(["month string"] + [f"`{y}` string" for y in YEARS])
    back = spark.read.schema(schema).option("header", True).csv(out)
    return back.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in back.columns])


def cold_event_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the cold-event month x year table as one header CSV; return it read back as text."""
    return heatmap_csv_export(spark, root, "la_nina")


def phase_partition_check(spark: SparkSession, root: str, start: date = date(1993, 1, 1),
                          end: date = date(2023, 12, 31)) -> DataFrame:
    """Do the phases partition the period's months and observed days?"""
    t = Tables(spark, root)
    lookup = ph.phase_lookup(t.climate_index)
    months = (spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end),
                                                         F.expr("interval 1 month"))).alias("d"))
              .select(F.trunc("d", "month").alias("month_start"), F.lit("month").alias("unit")))
    days = (observed_days(spark, root).filter(F.col("date").between(F.lit(start), F.lit(end)))
            .select(F.trunc("date", "month").alias("month_start"), F.lit("day").alias("unit")))
    units = months.unionByName(days).join(lookup, "month_start", "left")
    p = F.col("phase")
    out = units.groupBy("unit").agg(
        F.count(F.when(p == "el_nino", 1)).alias("n_el_nino"),
        F.count(F.when(p == "la_nina", 1)).alias("n_la_nina"),
        F.count(F.when(p == "neutral", 1)).alias("n_neutral"),
        F.count(F.when(p.isNull(), 1)).alias("n_unlabelled"),
        F.count(F.lit(1)).alias("n_total"))
    return out.withColumn("balance", F.col("n_el_nino") + F.col("n_la_nina") + F.col("n_neutral")
                          + F.col("n_unlabelled") - F.col("n_total"))


# DuckDB SQL stating what the queries above return, over the input tables as views.

ENSO_PHASE_MONTHS_SQL = with_ctes(PHASE_CTE) + """
SELECT datetime, month_start, year, month, oni, warm, cold, run_length, phase FROM ph"""


ENSO_EVENT_RUNS_SQL = with_ctes(PHASE_CTE) + """
SELECT phase, min(datetime) AS run_start, max(datetime) AS run_end, CAST(count(*) AS INTEGER) AS n_months,
       CASE WHEN phase = 'el_nino' THEN max(oni) ELSE min(oni) END AS peak_oni, avg(oni) AS mean_oni
FROM ph WHERE phase <> 'neutral' GROUP BY phase, kind, run_id"""


ENSO_PHASE_TOTALS_SQL = with_ctes(PHASE_CTE) + """
, inside AS (SELECT * FROM ph WHERE datetime BETWEEN DATE '1993-01-01' AND DATE '2022-12-31')
SELECT q.phase, count(i.datetime) AS n_months,
       count(i.datetime) / (SELECT count(*) FROM inside) AS share,
       CASE WHEN q.phase = 'neutral' THEN 0 ELSE count(DISTINCT i.run_id) END AS n_events
FROM (VALUES ('el_nino'), ('la_nina'), ('neutral')) q(phase) LEFT JOIN inside i ON i.phase = q.phase
GROUP BY q.phase"""


DAILY_PHASE_CALENDAR_SQL = with_ctes(PHASE_CTE) + """
SELECT CAST(d.day AS DATE) AS date, CAST(date_trunc('month', d.day) AS DATE) AS month_start, p.phase
FROM range(DATE '1993-01-01', DATE '2024-01-01', INTERVAL 1 DAY) d(day)
LEFT JOIN ph p ON p.month_start = CAST(date_trunc('month', d.day) AS DATE)"""


PHASE_SAMPLE_COUNTS_SQL = with_ctes(PHASE_CTE) + """
, days AS (SELECT DISTINCT CAST(timezone('UTC', obs_time) AS DATE) AS day FROM ocean_daily),
c AS (SELECT CAST(month(d.day) AS INTEGER) AS month, p.phase, count(*) AS n FROM days d
      JOIN ph p ON p.month_start = CAST(date_trunc('month', d.day) AS DATE) GROUP BY ALL)
SELECT CAST(m.month AS INTEGER) AS month, q.phase, coalesce(c.n, 0) AS n_days
FROM range(1, 13) m(month) JOIN (VALUES ('el_nino'), ('la_nina'), ('neutral')) q(phase) ON true
LEFT JOIN c ON c.month = m.month AND c.phase = q.phase"""




_YEAR_COLS = ", ".join(f'max(oni) FILTER (WHERE year = {y} AND ph.phase = q.phase) AS "{y}"' for y in YEARS)


ENSO_EVENT_HEATMAP_SQL = with_ctes(PHASE_CTE) + f"""
SELECT q.phase, CAST(m.month AS INTEGER) AS month, {_YEAR_COLS}
FROM (VALUES ('el_nino'), ('la_nina')) q(phase) JOIN range(1, 13) m(month) ON true
LEFT JOIN ph ON ph.month = m.month
GROUP BY q.phase, m.month"""


PHASE_PARTITION_CHECK_SQL = with_ctes(PHASE_CTE) + """
, units AS (
  SELECT 'month' AS unit, CAST(d AS DATE) AS month_start
  FROM range(DATE '1993-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) r(d)
  UNION ALL
  SELECT 'day', CAST(date_trunc('month', day) AS DATE) FROM
    (SELECT DISTINCT CAST(timezone('UTC', obs_time) AS DATE) AS day FROM ocean_daily)
  WHERE day BETWEEN DATE '1993-01-01' AND DATE '2023-12-31')
SELECT unit, count(*) FILTER (WHERE phase = 'el_nino') AS n_el_nino,
       count(*) FILTER (WHERE phase = 'la_nina') AS n_la_nina,
       count(*) FILTER (WHERE phase = 'neutral') AS n_neutral,
       count(*) FILTER (WHERE phase IS NULL) AS n_unlabelled, count(*) AS n_total, CAST(0 AS BIGINT) AS balance
FROM units u LEFT JOIN ph p ON p.month_start = u.month_start GROUP BY unit"""
