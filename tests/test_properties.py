"""Properties the products must have whatever the data: anomalies average to zero over
their own climatology, and the phases split every period without overlap."""

import pytest
from pyspark.sql import functions as F

from seaclim.plans import monthly, phases

from .conftest import data_dir

CELL = ["variable", "depth", "lat", "lon"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_anomalies_average_to_zero_per_cell_and_month(spark, folder):
    a = monthly.monthly_anomaly(spark, data_dir(folder))
    per = (a.groupBy(*CELL, F.month("month_time").alias("m"))
           .agg(F.avg("anomaly").alias("mean_anomaly"), F.max(F.abs("value")).alias("scale")))
    worst = per.filter(F.abs("mean_anomaly") > 1e-9 * F.greatest(F.lit(1.0), F.col("scale"))).count()
    assert per.filter(F.col("mean_anomaly").isNotNull()).count() > 0
    assert worst == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_phase_anomalies_average_to_zero_within_each_phase(spark, folder):
    a = monthly.phase_anomaly(spark, data_dir(folder))
    per = (a.groupBy(*CELL, "phase", F.month("month_time").alias("m"))
           .agg(F.avg("anomaly").alias("mean_anomaly"), F.max(F.abs("value")).alias("scale")))
    assert per.filter(F.abs("mean_anomaly") > 1e-9 * F.greatest(F.lit(1.0), F.col("scale"))).count() == 0


def test_daily_calendar_days_have_exactly_one_phase(spark):
    cal = phases.daily_phase_calendar(spark, data_dir("odd"))
    assert cal.groupBy("date").count().filter(F.col("count") != 1).count() == 0
    assert cal.filter(~F.col("phase").isin("el_nino", "la_nina", "neutral")).count() == 0
