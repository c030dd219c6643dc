"""Tests of events against neutral months, on small made-up series and published quantiles."""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from seaclim.functions.student import incomplete_beta
from seaclim.operators.significance import event_differences, false_discovery_rate
from seaclim.plans import variability

from .conftest import data_dir

VALUES = "variable string, depth double, lat double, lon double, month_time timestamp, phase string, value double"


def tail(t, freedom):
    """Two-sided tail of Student's t by numerical integration over the angle whose tangent is t / sqrt(freedom)."""
    angle = lambda a: np.linspace(a, np.pi / 2, 200_001)
    area = lambda a: np.trapezoid(np.cos(angle(a)) ** (freedom - 1), angle(a))
    return area(np.arctan(abs(t) / np.sqrt(freedom))) / area(0.0)


@pytest.mark.parametrize("freedom, t, p", [(1, 12.706, 0.05), (2, 9.925, 0.01), (10, 2.228, 0.05), (30, 2.750, 0.01), (5, 0.0, 1.0)])
def test_published_quantiles(freedom, t, p):
    x = np.array([freedom / (freedom + t * t)])
    assert incomplete_beta(x, np.array([freedom / 2]), np.array([0.5]))[0] == pytest.approx(p, rel=2e-3)


def test_tails_equal_a_numerical_integral():
    for freedom in (1.0, 1.7, 6.3, 28.0, 400.0):
        for t in (0.01, 0.5, 1.0, 3.0, 8.0):
            got = incomplete_beta(np.array([freedom / (freedom + t * t)]), np.array([freedom / 2]), np.array([0.5]))[0]
            assert got == pytest.approx(tail(t, freedom), rel=1e-3 if freedom < 2 else 1e-6)


def test_welch_test_and_groups_that_cannot_be_tested(spark):
    cells = {0.0: {"el_nino": [3.0, 5.0, 4.0, None], "neutral": [1.0, 2.0, 1.5, 0.5, 1.0], "la_nina": [1.0]},
             1.0: {"el_nino": [2.0, 2.0], "neutral": [1.0, 1.0]},                     # nothing varies
             2.0: {"la_nina": [2.0, 2.0], "neutral": [1.0, 3.0]}}                     # one side varies
    rows = [("temp", None, lat, 1.0, datetime(2000 + i, 1, 15, 12), phase, v)
            for lat, sides in cells.items() for phase, own in sides.items() for i, v in enumerate(own)]
    got = {(r.lat, r.phase): r for r in event_differences(spark.createDataFrame(rows, VALUES)).collect()}
    assert set(got) == {(0.0, "el_nino"), (2.0, "la_nina")}
    r = got[0.0, "el_nino"]
    # Variances 1 and 0.325 of 3 and 5 values: t = 2.8 / sqrt(1/3 + 0.065).
    error = 1 / 3 + 0.065
    freedom = error ** 2 / ((1 / 3) ** 2 / 2 + 0.065 ** 2 / 4)
    assert (r.n_phase, r.n_neutral, r.month) == (3, 5, 1) and r.difference == pytest.approx(2.8)
    assert r.p_value == pytest.approx(tail(2.8 / error ** 0.5, freedom), rel=1e-4)
    assert got[2.0, "la_nina"].p_value == pytest.approx(1.0)


def adjusted(own):
    q = {p: p * len(own) / sum(x <= p for x in own) for p in own}
    return {p: min(v for x, v in q.items() if x >= p) for p in own}


def test_adjusted_values_over_many_ranges_and_ties(spark):
    rng = np.random.default_rng(3)
    rows = [(f, float(p)) for f, n in (("a", 300), ("b", 40), ("c", 1)) for p in np.round(rng.random(n) ** 3, 2)]
    got = false_discovery_rate(spark.createDataFrame(rows, "family string, p_value double"), ["family"]).collect()
    want = {f: adjusted([p for x, p in rows if x == f]) for f in "abc"}
    assert len(got) == len(rows)
    for r in got:
        assert r.p_adjusted == pytest.approx(want[r.family][r.p_value])
    assert false_discovery_rate(spark.createDataFrame([], "family string, p_value double"), ["family"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_monthly_product(spark, folder):
    rows = variability.composite_significance(spark, data_dir(folder)).collect()
    families = defaultdict(list)
    for r in rows:
        families[r.variable, r.phase].append(r.p_value)
    want = {k: adjusted(v) for k, v in families.items()}
    assert rows and len({tuple(r)[:6] for r in rows}) == len(rows)
    for r in rows:
        assert r.p_value <= r.p_adjusted <= 1
        assert r.p_adjusted == pytest.approx(want[r.variable, r.phase][r.p_value])
