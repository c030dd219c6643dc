"""Water masses, heat, kinetic energy and return levels on small hand-made values."""

import math
from datetime import datetime

import numpy as np
import pytest

from seaclim.operators.ocean import heat_above, kinetic_energy, return_levels, water_masses
from seaclim.plans import ocean

from .compare import diff
from .conftest import data_dir, duck

MONTHLY = "month_time timestamp, variable string, depth double, lat double, lon double, value double"
DAILY = "obs_time timestamp, variable string, depth double, lat double, lon double, value double, phase string"
JAN, JAN2 = datetime(2001, 1, 15, 12), datetime(2002, 1, 15, 12)


def test_water_masses_need_complete_months_of_both(spark):
    rows = [(JAN, "temp", 0.0, 0.0, 1.0, 9.0), (JAN2, "temp", 0.0, 0.0, 1.0, 11.0), (JAN, "salt", 0.0, 0.0, 1.0, 35.0),
            (JAN, "temp", 0.0, 0.0, 2.0, 9.0), (JAN2, "temp", 0.0, 0.0, 2.0, None), (JAN, "salt", 0.0, 0.0, 2.0, 35.0),
            (JAN, "temp", 0.0, 0.0, 3.0, 9.0), (JAN, "temp", 0.0, 0.0, 4.0, 41.0), (JAN, "salt", 0.0, 0.0, 4.0, 35.0)]
    got = {r.lon: r for r in water_masses(spark.createDataFrame(rows, MONTHLY)).collect()}
    assert got.keys() == {1.0, 4.0}
    assert (got[1.0].temp, got[1.0].salt) == (10.0, 35.0) and got[1.0].density == pytest.approx(1026.95, abs=0.01)
    assert got[4.0].density is None


def test_heat_follows_the_profile_down_to_the_bottom(spark):
    profiles = {1.0: [(10.0, 20.0), (60.0, 10.0), (160.0, 0.0)],    # 200 + 750 + (10 + 6) / 2 * 40
                2.0: [(10.0, 20.0), (99.0, 10.0)],                  # ends too high
                3.0: [(10.0, 20.0), (50.0, None), (100.0, 2.0), (300.0, 90.0)],  # 200 + 990
                4.0: [(150.0, 3.0)]}                                # constant above its only value
    rows = [(JAN, "temp", d, 0.0, lon, t) for lon, own in profiles.items() for d, t in own] + [(JAN, "salt", 100.0, 0.0, 1.0, 1.0)]
    got = {r.lon: r.heat / 4.1e6 for r in heat_above(spark.createDataFrame(rows, MONTHLY)).collect()}
    assert got == pytest.approx({1.0: 1270.0, 3.0: 1190.0, 4.0: 300.0})


def test_oceans_hold_cells_on_both_sides_of_the_meridian(spark):
    cells = [(0.05, -10.0), (359.0, -10.0), (300.0, 0.0), (200.0, 0.0), (80.0, -10.0), (60.0, 50.0)]
    got = ocean.assign_regions(spark.createDataFrame(cells, "lon double, lat double"), ocean.ocean_table(spark)).collect()
    assert sorted((r.lon, r.region_name) for r in got) == [(0.05, "Atlantic"), (80.0, "Indian"), (200.0, "Pacific"),
                                                            (300.0, "Atlantic"), (359.0, "Atlantic")]


def test_energy_of_mean_flow_and_eddies_adds_up(spark):
    rows = []
    for day, u, v, phase in ((1, 1.0, 0.0, "el_nino"), (2, 3.0, 4.0, "el_nino"), (3, 2.0, 2.0, None)):
        rows += [(datetime(2001, 1, day, 12), "u", 2.5, 0.0, 0.1, u, phase), (datetime(2001, 1, day, 12), "v", 2.5, 0.0, 0.1, v, phase)]
    rows += [(datetime(2001, 1, 1, 1), "u", 2.5, 0.0, 0.1, 1.0, "el_nino"), (datetime(2001, 1, 4), "u", 2.5, 0.0, 0.1, 99.0, None)]
    got = {r.phase: r for r in kinetic_energy(spark.createDataFrame(rows, DAILY)).collect()}
    assert got.keys() == {"alltime", "el_nino"}
    warm = got["el_nino"]
    assert (warm.mean_ke, warm.eddy_ke, warm.momentum_flux, warm.n_days) == pytest.approx((4.0, 2.5, 2.0, 2))
    assert got["alltime"].mean_ke + got["alltime"].eddy_ke == pytest.approx((1 + 25 + 8) / 6) and got["alltime"].n_days == 3


def expected_levels(maxima):
    x, n = sorted(maxima), len(maxima)
    b = [sum(math.comb(i, r) / math.comb(n - 1, r) * v for i, v in enumerate(x)) / n for r in range(3)]
    l1, l2, l3 = b[0], 2 * b[1] - b[0], 6 * b[2] - 6 * b[1] + b[0]
    c = 2 / (3 + l3 / l2) - math.log(2) / math.log(3)
    k = 7.859 * c + 2.9554 * c * c
    g = math.gamma(1 + k)
    a = l2 * k / ((1 - 2 ** -k) * g)
    return [l1 - a * (1 - g) / k + a * (1 - (-math.log(1 - 1 / t)) ** k) / k for t in (10, 50, 100)]


def test_return_levels_follow_the_fitted_distribution(spark):
    rng = np.random.default_rng(3)
    cells = {float(i): rng.gumbel(size=rng.integers(10, 31)) ** (1 + i % 3) for i in range(12)}
    cells |= {20.0: np.full(15, 2.0), 21.0: np.arange(9.0), 22.0: np.array([1.0])}
    rows = [(datetime(1990 + y, m, 1), "eta_t", None, 0.0, lon, float(x) - (m == 2), None)
            for lon, own in cells.items() for y, x in enumerate(own) for m in (1, 2)] + [(JAN, "eta_t", None, 0.0, 30.0, None, None)]
    got = {r.lon: r for r in return_levels(spark.createDataFrame(rows, DAILY)).collect()}
    assert got.keys() == cells.keys()
    for lon, own in cells.items():
        r = got[lon]
        assert (r.n_years, r.highest) == (len(own), max(own))
        if lon < 20:
            assert [r.level_10, r.level_50, r.level_100] == pytest.approx(expected_levels(own), rel=1e-9)
        else:
            assert (r.level_10, r.level_50, r.level_100) == (None, None, None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_kinetic_energy_matches_its_sql(spark, folder):
    root = data_dir(folder)
    assert diff(ocean.eddy_kinetic_energy(spark, root).toPandas(), duck(root).execute(ocean.EDDY_KINETIC_ENERGY_SQL).df()) is None


def test_jobs_run_on_odd_tables(spark):
    root = data_dir("odd")
    masses = ocean.region_ts_density(spark, root).toPandas()
    assert len(masses) and not masses.duplicated(["region_id", "month", "depth", "lat", "lon"]).any()
    heat = ocean.ocean_heat_content(spark, root).toPandas()
    assert len(heat) and abs(heat.groupby(["ocean", heat.month_time.dt.month]).anomaly.mean()).max() < 1
    assert ocean.sea_level_return_levels(spark, root).count() > 0
