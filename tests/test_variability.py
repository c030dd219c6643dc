"""Heatwaves, trends, modes and event courses on small hand-made series."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from seaclim.functions.seawater import density, pressure
from seaclim.operators.heatwaves import day_means, hot_spells
from seaclim.operators.phases import lifecycle, phase_months
from seaclim.operators.regions import assign_regions
from seaclim.operators.variability import index_response, leading_modes
from seaclim.plans import variability

from .compare import diff
from .conftest import data_dir, duck

REGIONS = "region_id long, region_name string, kind string, vertices array<struct<lon: double, lat: double>>"
INDEX = "datetime date, oni double, month int, year int"


def test_heatwaves_go_on_over_the_year_end_and_end_at_a_missing_day(spark):
    hot = {date(2001, 12, 29) + timedelta(i): 30.0 + (i == 4) for i in range(6)}          # six days over the year end
    hot |= {date(2003, 1, 10) + timedelta(i): 31.0 for i in range(9) if i != 4}           # four days, a gap, four days
    hot |= {date(2004, 1, 1) + timedelta(i): 30.0 for i in range(5)}                      # five days
    days = [date(y, m, d) for y in range(1990, 2020) for m in (1, 12) for d in range(1, 32)]
    rows = [(0.05, 10.05, d, hot.get(d, 20.0)) for d in days if d != date(2003, 1, 14)]
    rows += [(0.05, 20.05, d, 20.0) for d in days]                                       # never hot
    got = hot_spells(spark.createDataFrame(rows, "lat double, lon double, date date, value double")).collect()
    assert sorted((r.lon, r.start_date, r.end_date, r.n_days, r.peak_date) for r in got) == [
        (10.05, date(2001, 12, 29), date(2002, 1, 3), 6, date(2002, 1, 2)),
        (10.05, date(2004, 1, 1), date(2004, 1, 5), 5, date(2004, 1, 1))]
    january = sum(v for _, lon, d, v in rows if lon == 10.05 and d.month == 1) / sum(lon == 10.05 and d.month == 1 for _, lon, d, _ in rows)
    last = next(r for r in got if r.start_date.year == 2004)
    assert last.mean_intensity == pytest.approx(30 - january) == last.max_intensity


def test_a_day_counts_once_however_often_it_was_sampled(spark):
    rows = [(0.0, 1.0, datetime(2001, 1, 1, h), v) for h, v in ((0, 1.0), (1, 2.0), (23, 6.0), (5, None))]
    rows.append((0.0, 1.0, datetime(2001, 1, 2), None))
    got = day_means(spark.createDataFrame(rows, "lat double, lon double, obs_time timestamp, value double")).collect()
    assert [tuple(r) for r in got] == [(0.0, 1.0, date(2001, 1, 1), 3.0)]


def test_trend_and_response_equal_a_numpy_fit(spark):
    rng = np.random.default_rng(1)
    months = [(y, m) for y in range(1993, 2003) for m in range(1, 13)]
    oni = {k: None if k == (1995, 3) else round(float(rng.normal()), 1) for k in months}
    index = [(date(y, m, 15), v, m, y) for (y, m), v in oni.items() if (y, m) != (1996, 7)]
    series, rows = {}, []
    for lat in range(3):
        for i, (y, m) in enumerate(months):
            a = None if rng.random() < 0.1 else 0.3 * lat * i / 120 - 0.5 * (oni[y, m] or 0) + float(rng.normal())
            rows.append(("temp", None, float(lat), 1.0, datetime(y, m, 15, 12), a))
            if a is not None and oni[y, m] is not None and (y, m) != (1996, 7):
                series.setdefault(lat, []).append((1, i / 120, oni[y, m], a))
    odd = {10: [None] * 5, 11: [1.0, 2.0, 0.5], 12: [0.25] * 9}                            # nothing, too few, constant
    rows += [("temp", None, float(lat), 1.0, datetime(1993, i + 4, 15, 12), a) for lat, own in odd.items() for i, a in enumerate(own)]
    values = spark.createDataFrame(rows, "variable string, depth double, lat double, lon double, month_time timestamp, anomaly double")
    got = {int(r.lat): r for r in index_response(values, spark.createDataFrame(index + index[:2], INDEX)).collect()}
    for lat, own in series.items():
        x, y = np.array(own)[:, :3], np.array(own)[:, 3]
        fit = np.linalg.lstsq(x, y, rcond=None)[0]
        r2 = 1 - ((y - x @ fit) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert tuple(got[lat])[4:7] == pytest.approx((fit[1], fit[2], r2)) and got[lat].n_months == len(own)
    assert tuple(got[10])[4:] == (None, None, None, 0) and tuple(got[11])[4:] == (None, None, None, 3)
    assert got[12].r2 is None and got[12].trend_per_decade == pytest.approx(0) and got[12].n_months == 9


def test_modes_equal_a_numpy_decomposition(spark):
    rng = np.random.default_rng(4)
    n, cells = 30, [(float(lat), float(lon)) for lat in (-60, 0, 45) for lon in range(5)]
    matrix = rng.normal(size=(n, 3)) @ (np.array([[9], [4], [1]]) * rng.normal(size=(3, len(cells)))) + rng.normal(size=(n, len(cells)))
    times = [datetime(1993 + i // 12, i % 12 + 1, 15, 12) for i in range(n)]
    rows = [(*cell, t, float(matrix[i, j])) for i, t in enumerate(times) for j, cell in enumerate(cells)]
    matrix[0, 0] = matrix[1, 1] = 0
    rows[0] = (*cells[0], times[0], None)
    del rows[len(cells) + 1]                                                              # an absent row counts as 0 too
    rows += [(10.0, 10.0, t, None) for t in times]
    table = spark.createDataFrame(rows, "lat double, lon double, month_time timestamp, anomaly double").repartition(3)
    series, patterns = leading_modes(table)
    weights = np.sqrt(np.cos(np.radians([lat for lat, _ in cells])))
    u, s, _ = np.linalg.svd(matrix * weights, full_matrices=False)
    got, shapes = series.collect(), patterns.collect()
    for mode in range(3):
        pc = u[:, mode] * math.sqrt(n)
        pc *= np.sign(pc[np.abs(pc).argmax()])
        own = sorted((r for r in got if r.mode == mode + 1), key=lambda r: r.month_time)
        assert [r.pc for r in own] == pytest.approx(pc, abs=1e-9)
        assert own[0].explained_share == pytest.approx(s[mode] ** 2 / (s ** 2).sum())
        shape = {(r.lat, r.lon): r.pattern for r in shapes if r.mode == mode + 1}
        assert [shape[c] for c in cells] == pytest.approx(matrix.T @ pc / n) and len(shape) == len(cells)


def test_fewer_modes_where_nothing_is_left_to_explain(spark):
    schema = "lat double, lon double, month_time timestamp, anomaly double"
    rows = [(0.0, float(c), datetime(2000, m, 15), float(c * m)) for c in (1, 2) for m in range(1, 6)]
    assert {r.mode for r in leading_modes(spark.createDataFrame(rows, schema))[0].collect()} == {1}
    for empty in ([], [(0.0, 0.0, datetime(2000, 1, 1), 0.0)], [(0.0, 0.0, datetime(2000, 1, 1), None)]):
        series, patterns = leading_modes(spark.createDataFrame(empty, schema))
        assert series.count() == patterns.count() == 0


def test_a_month_serves_every_event_near_it(spark):
    def index(y, m, v):
        return date(y, m, 15), v, m, y

    # Warm from January to May 2000 with its peak in February and again in April; cold from July to December, peak in August.
    warm = [index(2000, m, v) for m, v in zip(range(1, 6), (0.5, 1.5, 1.0, 1.5, 0.6))]
    cold = [index(2000, m, v) for m, v in zip(range(7, 13), (-0.6, -2.0, -1.0, -0.9, -0.8, -0.5))]
    other = [index(2002, m, 1.0 + (m == 3)) for m in range(1, 6)]
    phases = phase_months(spark.createDataFrame([*warm, index(2000, 6, 0.0), *cold, *other], INDEX))
    series = spark.createDataFrame([("r", date(2000, 2, 1), 1.0), ("r", date(2000, 8, 1), 3.0), ("r", date(2001, 3, 1), 10.0),
                                    ("r", date(2002, 4, 1), 5.0), ("r", date(2000, 9, 1), None)], "k string, month_start date, value double")
    got = {(r.phase, r.lag): (r.mean_value, r.n_events) for r in lifecycle(series, phases, ["k"]).collect()}
    assert got == {("el_nino", 0): (1.0, 1), ("el_nino", 6): (3.0, 1), ("la_nina", -6): (1.0, 1), ("la_nina", 0): (3.0, 1),
                   ("la_nina", 7): (10.0, 1), ("el_nino", -12): (10.0, 1), ("el_nino", 1): (5.0, 1)}


def test_rings_across_the_meridian_hold_their_cells(spark):
    square = [(350.0, -5.0), (10.0, -5.0), (10.0, 5.0), (350.0, 5.0)]
    regions = spark.createDataFrame([(1, "across", "box", square), (2, "west of it", "box", [(300.0, -5.0), (350.0, -5.0), (350.0, 5.0), (300.0, 5.0)]),
                                     (3, "below zero", "box", [(-10.0, 0.0), (5.0, 0.0), (5.0, 5.0), (-10.0, 5.0)])], REGIONS)
    points = [(5.0, 1.0), (355.0, -1.0), (0.0, 0.0), (359.95, 5.0), (350.0, 0.0), (10.05, 0.0), (349.95, 0.0), (180.0, 0.0)]
    got = assign_regions(spark.createDataFrame(points, "lon double, lat double"), regions).collect()
    assert sorted((r.region_id, r.lon) for r in got) == [
        (1, 0.0), (1, 5.0), (1, 350.0), (1, 355.0), (1, 359.95), (2, 349.95), (2, 350.0), (3, 0.0), (3, 5.0), (3, 350.0), (3, 359.95)]


def test_density_equals_published_check_values(spark):
    # Practical salinity, temperature (°C) and pressure (dbar) with the density of the 1980 equation of state, ...
    eos80 = [(0, 5, 0, 999.96675), (35, 5, 0, 1027.67547), (35, 25, 10_000, 1062.53817), (35, 5, 10_000, 1069.48914)]
    # ... and absolute salinity, temperature and pressure with the density of TEOS-10.
    teos10 = [(34.7118, 28.7856, 10, 1021.8402), (34.8915, 28.4329, 50, 1022.2627), (35.0256, 22.8103, 125, 1024.4277),
              (34.8472, 10.2600, 250, 1027.7902), (34.7366, 6.8863, 600, 1029.8377), (34.7324, 4.4036, 1000, 1032.0024)]
    rows = [(float(s), t / 1.00024, float(p), r, 1e-4) for s, t, p, r in eos80]
    rows += [(s * 35 / 35.16504, t, float(p), r, 0.03) for s, t, p, r in teos10]
    table = spark.createDataFrame(rows, "s double, t double, p double, want double, within double")
    for r in table.withColumn("got", density(F.col("s"), F.col("t"), F.col("p"))).collect():
        assert abs(r.got - r.want) < r.within, r
    dbar = spark.range(1).select(pressure(F.lit(7321.45), F.lit(30.0)).alias("p")).first().p
    assert dbar == pytest.approx(7500.006, abs=0.01)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (variability.marine_heatwave_events, variability.MARINE_HEATWAVE_EVENTS_SQL),
    (variability.trend_and_enso_response, variability.TREND_AND_ENSO_RESPONSE_SQL),
    (variability.enso_lifecycle_composite, variability.ENSO_LIFECYCLE_COMPOSITE_SQL)], ids=["heatwaves", "trend", "lifecycle"])
def test_jobs_match_their_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert diff(job(spark, root).toPandas(), duck(root).execute(sql).df()) is None
