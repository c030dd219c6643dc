"""Statistics on small hand-built series, checked against brute force in Python.

Rules under test: NaN and NULL both mean missing; 'alltime' mean, std and
quantiles are missing when any value of the month is missing, min and max skip
missing values; phase statistics skip missing values; std is the population
deviation; quantiles interpolate linearly at q*(n-1); every cell gets all
twelve months and four phases.
"""

import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seaclim.operators import climatology as clim

SCHEMA = "variable string, depth double, lat double, lon double, obs_time timestamp, value double, phase string"


def quantile(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def brute(values, strict):
    present = [v for v in values if v is not None and not math.isnan(v)]
    if not present:
        return dict(mean=None, std=None, min=None, max=None, median=None, quantile_05=None,
                    quantile_95=None, n_values=0)
    broken = strict and len(present) < len(values)
    mean = sum(present) / len(present)
    out = dict(mean=mean, std=math.sqrt(sum((x - mean) ** 2 for x in present) / len(present)),
               min=min(present), max=max(present), median=quantile(present, 0.5),
               quantile_05=quantile(present, 0.05), quantile_95=quantile(present, 0.95),
               n_values=len(present))
    if broken:
        for k in ("mean", "std", "median", "quantile_05", "quantile_95"):
            out[k] = None
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_composite_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    phases = ["el_nino", "la_nina", "neutral", None]
    for cell in range(6):
        lat = -0.05 + 0.1 * cell
        # a cell seen in a few months only; the others must come back as NULL rows
        for month in (1, 2, 7) if cell % 2 else (3, 12):
            for year in range(1993, 1993 + rnd.randint(1, 6)):
                phase = rnd.choice(phases)
                for day in (1, 15, 28):
                    r = rnd.random()
                    value = None if r < 0.05 else float("nan") if r < 0.1 else round(rnd.gauss(20, 3), 3)
                    rows.append(("temp", 5.0, lat, 180.05, datetime(year, month, day, 12), value, phase))
    # repeated equal values: quantiles must return the value itself
    for day in range(1, 6):
        rows.append(("salt", None, 10.05, 10.05, datetime(2000, 5, day, 12), 34.7, "el_nino"))
    df = spark.createDataFrame(rows, SCHEMA).withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    got = {(r.variable, r.phase, r.month, r.depth, r.lat, r.lon): r.asDict()
           for r in clim.composite_stats(df, "obs_time").collect()}

    cells = {(r[0], r[1], r[2], r[3]) for r in rows}
    assert len(got) == 48 * len(cells)
    for (var, depth, lat, lon) in cells:
        for month in range(1, 13):
            mine = [r for r in rows if (r[0], r[1], r[2], r[3]) == (var, depth, lat, lon)
                    and r[4].month == month]
            for phase in ("alltime", "el_nino", "la_nina", "neutral"):
                subset = [r[5] for r in mine if phase == "alltime" or r[6] == phase]
                want = brute(subset, strict=phase == "alltime")
                have = got[(var, phase, month, depth, lat, lon)]
                for k, v in want.items():
                    assert close(have[k], v), (var, lat, month, phase, k, have[k], v)
    salt = got[("salt", "el_nino", 5, None, 10.05, 10.05)]
    assert salt["median"] == 34.7 and salt["quantile_05"] == 34.7 and salt["std"] == pytest.approx(0, abs=1e-12)


def test_monthly_quantiles_strict_and_skipping(spark):
    rows = [("temp", 0.0, 0.0, 0.0, datetime(y, 1, 15, 12), v, None)
            for y, v in zip(range(1993, 1999), [1.0, 2.0, None, 4.0, 8.0, 16.0])]
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("obs_time", "month_time")
    strict = clim.quantile_stats(df).collect()[0]
    assert strict.median is None and strict.quantile_05 is None
    skip = clim.quantile_stats(df, skip_missing=True).collect()[0]
    assert skip.median == 4.0
    assert skip.quantile_95 == pytest.approx(quantile([1, 2, 4, 8, 16], 0.95))
    base = clim.base_stats(df).collect()[0]
    assert base["mean"] is None and base["std"] is None and base["min"] == 1.0 and base["max"] == 16.0


def test_time_of_extremes_takes_earliest_tie(spark):
    rows = [("mld", None, 1.0, 2.0, datetime(2001, 3, d, 12), v, None)
            for d, v in [(1, 5.0), (2, 9.0), (3, 9.0), (4, None), (5, 1.0), (6, 1.0)]]
    df = spark.createDataFrame(rows, SCHEMA)
    r = clim.time_of_extremes(df).collect()[0]
    assert (r.max_value, r.time_of_max) == (9.0, datetime(2001, 3, 2, 12))
    assert (r.min_value, r.time_of_min) == (1.0, datetime(2001, 3, 5, 12))


def test_strict_min_max_and_phase_difference(spark):
    rows = [("temp", 0.0, 0.0, 0.0, datetime(2001, 1, 1), 3.0, "el_nino"),
            ("temp", 0.0, 0.0, 0.0, datetime(2001, 2, 1), None, "la_nina"),
            ("temp", 0.0, 0.0, 0.0, datetime(2001, 3, 1), 1.0, "la_nina"),
            ("temp", 0.0, 0.0, 0.1, datetime(2001, 1, 1), 2.0, "neutral")]
    df = spark.createDataFrame(rows, SCHEMA)
    mm = {r.lon: r for r in clim.strict_min_max(df).collect()}
    assert mm[0.0].min_value is None and mm[0.0].max_value is None
    assert mm[0.1].min_value == 2.0
    diff = {r.lon: r for r in clim.phase_mean_difference(df).collect()}
    assert diff[0.0].difference == 2.0 and diff[0.1].difference is None


@pytest.mark.parametrize("form", [clim.composite_stats_grouping_sets, clim.composite_stats_per_phase])
def test_other_composite_forms_give_the_same_rows(spark, form):
    rnd = random.Random(7)
    rows = []
    for lon in (180.05, 180.15):
        for day in range(1, 29, 3):
            for month in (1, 2, 7):
                phase = {1: "el_nino", 2: None, 7: "la_nina"}[month] if lon < 180.1 else "neutral"
                value = rnd.choice([None, float("nan"), rnd.uniform(-2, 30), 4.0])
                rows.append(("temp", 2.5, -0.05, lon, datetime(2001, month, day, 12), value, phase))
    values = spark.createDataFrame(rows, SCHEMA).withColumn(
        "value", F.when(~F.isnan("value"), F.col("value")))
    one_pass = clim.composite_stats(values, "obs_time")
    other = form(values, "obs_time").select(*one_pass.columns)
    key = ["variable", "phase", "month", "depth", "lat", "lon"]
    a = {tuple(r[k] for k in key): r for r in one_pass.collect()}
    b = {tuple(r[k] for k in key): r for r in other.collect()}
    assert a.keys() == b.keys() and len(a) == 2 * 48
    for k in a:
        for c in one_pass.columns:
            x, y = a[k][c], b[k][c]
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-12, abs=1e-12), (k, c)
            else:
                assert x == y, (k, c)


def _odd_values(spark):
    rnd = random.Random(11)
    rows = []
    for lon in (180.05, 180.15, 180.25):
        for day in range(1, 29, 2):
            for month in (1, 2, 7):
                phase = {1: "el_nino", 2: None, 7: "la_nina"}[month] if lon < 180.2 else "neutral"
                for _ in range(3 if lon == 180.05 else 1):  # one heavily sampled cell
                    value = rnd.choice([None, float("nan"), float(rnd.randint(-5, 5)), -0.0, 4.0])
                    rows.append(("temp", 2.5, -0.05, lon, datetime(2001, month, day, 12), value, phase))
    rows.append(("mld", None, -0.05, 180.05, datetime(2001, 1, 1, 12), 30.0, "el_nino"))
    return spark.createDataFrame(rows, SCHEMA).withColumn("value", F.when(~F.isnan("value"), F.col("value")))


def _same_rows(a, b, key):
    ra = {tuple(r[k] for k in key): r for r in a.collect()}
    rb = {tuple(r[k] for k in key): r for r in b.select(*a.columns).collect()}
    assert ra.keys() == rb.keys()
    for k in ra:
        for c in a.columns:
            x, y = ra[k][c], rb[k][c]
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-12, abs=1e-12), (k, c)
            else:
                assert x == y, (k, c)


@pytest.mark.parametrize("scale, offset", [(1.0, 0.0), (-0.25, 10.0)])
def test_statistics_from_counts_of_packed_values_equal_direct_ones(spark, scale, offset):
    packed = _odd_values(spark).withColumn("raw", F.col("value").cast("short"))
    values = packed.withColumn("value", F.col("raw") * scale + offset)
    encoding = spark.createDataFrame([(v, scale, offset) for v in ("temp", "mld")], "variable string, scale_factor double, add_offset double")
    key = ["variable", "depth", "lat", "lon", "month"]
    _same_rows(clim.composite_wide(values, "obs_time"), clim.composite_wide_packed(packed, "obs_time", encoding), key)


@pytest.mark.parametrize("form", [clim.composite_stats_grouping_sets, clim.composite_stats_per_phase])
def test_other_composite_forms_agree_on_the_odd_tables(spark, form):
    import os
    from seaclim.plans.stats import phased_daily
    values = phased_daily(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    key = ["variable", "phase", "month", "depth", "lat", "lon"]
    _same_rows(clim.composite_stats(values, "obs_time"), form(values, "obs_time"), key)
