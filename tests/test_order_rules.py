"""The order of statistics: one hand-made row for each rule that it breaks."""

import pytest

from seaclim.functions.missing import STATS
from seaclim.operators.phases import PHASES
from seaclim.operators.quality import stat_order

GOOD = {"mean": 5.0, "std": 1.0, "min": 0.0, "max": 10.0, "median": 5.0, "quantile_05": 1.0, "quantile_95": 9.0}


@pytest.mark.parametrize("phase, changed, rule", [
    ("neutral", {"median": 0.5}, "quantile_order"), ("alltime", {"mean": 10.5}, "mean_range"), ("la_nina", {"std": -0.1}, "std_sign"),
    ("el_nino", {"max": 11.0}, "phase_max"), ("el_nino", {"min": -1.0}, "phase_min"), ("neutral", {"median": None, "min": None}, None)])
def test_each_broken_rule_is_named(spark, phase, changed, rule):
    row = {f"{p}_{s}": v for p in PHASES for s, v in (GOOD | (changed if p == phase else {})).items()}
    wide = spark.createDataFrame([("temp", 1, None, 0.0, 0.0, *row.values())], "variable string, month int, depth double, "
                                 "lat double, lon double, " + ", ".join(f"{c} double" for c in row))
    assert set(GOOD) == set(STATS)
    assert [(r.phase, r.rule) for r in stat_order(wide).collect()] == ([(phase, rule)] if rule else [])
