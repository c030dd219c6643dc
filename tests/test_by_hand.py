"""Jobs on a few hand-made rows, with the expected rows written out."""

from datetime import date, datetime

import pytest

from seaclim.plans import curate, monthly, phases, stats
from seaclim.sources.tables import SCHEMAS

from .conftest import write_tables


def tables(spark, folder, **rows):
    return write_tables(spark, str(folder), **{name: spark.createDataFrame(own, SCHEMAS[name]) for name, own in rows.items()})


def value(time, variable, depth, lat, lon, x):
    return time, variable, depth, lat, lon, x, 1, "file.nc"


def noon(day, month=1):
    return datetime(2000, month, day, 12)


def test_days_between_samples_are_interpolated(spark, tmp_path):
    rows = [value(noon(d), "temp", 5.0, 0.05, 0.05, x) for d, x in ((15, 0.0), (19, 4.0), (21, 0.0))]
    rows += [value(noon(d), "mld", None, 0.05, 0.05, x) for d, x in ((1, 1.0), (3, float("nan")), (5, 3.0))]
    got = monthly.interp_linear(spark, tables(spark, tmp_path, ocean_monthly=rows)).collect()
    assert {r.target_time: r.value for r in got if r.variable == "temp"} == {
        noon(15): 0.0, noon(16): 1.0, noon(17): 2.0, noon(18): 3.0, noon(19): 4.0, noon(20): 2.0, noon(21): 0.0}
    mld = {r.target_time: r.value for r in got if r.variable == "mld"}
    assert len(mld) == 5 and mld[noon(2)] is None and mld[noon(4)] is None


def test_blocks_of_three_steps(spark, tmp_path):
    steps = [(1, 1.0), (2, 2.0), (6, 3.0), (10, float("nan")), (11, 5.0), (12, 7.0), (20, 100.0)]
    rows = [value(noon(d), "temp", 5.0, 0.05, 0.05, x) for d, x in steps]
    got = monthly.block_mean_time(spark, tables(spark, tmp_path, ocean_monthly=rows + rows[:1])).collect()
    assert sorted((r.block, r.block_time, r.block_mean) for r in got) == [(0, noon(3), 2.0), (1, noon(11), 6.0)]


def test_every_hundredth_cell_and_second_level(spark, tmp_path):
    levels = [(0, 2.5, 5.0), (1, 7.5, 5.0), (2, 12.5, 5.0)]
    kept = [("temp", 2.5, -74.95, 0.05), ("temp", 12.5, -64.95, 10.05), ("mld", None, -74.95, 10.05), ("u", 2.5, -74.9, 0.1)]
    dropped = [("temp", 7.5, -74.95, 0.05), ("temp", 2.5, -74.85, 0.05), ("temp", 2.5, -74.95, 0.15), ("u", 2.5, -74.8, 0.1)]
    rows = [value(noon(1), *x, 1.0) for x in [*kept, *dropped, kept[0]]]
    got = monthly.strided_decimation(spark, tables(spark, tmp_path, ocean_monthly=rows, depth_levels=levels)).collect()
    assert sorted(map(str, ((r.variable, r.depth, r.lat, r.lon) for r in got))) == sorted(map(str, [*kept, kept[0]]))


def test_nearest_cell_of_each_grid(spark, tmp_path):
    rows = [value(noon(1), "temp", 5.0, *x) for x in ((-2.0, 181.0, 1.0), (0.0, 180.0, 2.0), (0.0, 182.0, 3.0))]  # ties: the larger
    rows += [value(noon(1), "u", 5.0, *x) for x in ((-1.5, 181.0, 4.0), (0.0, 182.0, 5.0))]
    got = monthly.nearest_point_series(spark, tables(spark, tmp_path, ocean_monthly=rows + rows)).collect()
    assert sorted((r.variable, r.lat, r.lon, r.value) for r in got) == [("temp", 0.0, 182.0, 3.0), ("u", -1.5, 181.0, 4.0)]


def test_cells_in_a_region_and_their_weighted_mean(spark, tmp_path):
    ring = [(0.0, -1.0), (10.0, -1.0), (10.0, 61.0), (0.0, 61.0), (0.0, -1.0)]
    rows = [value(noon(1), "temp", 5.0, lat, lon, x) for lat, lon, x in ((0.0, 5.0, 1.0), (60.0, 5.0, 4.0), (0.0, 20.0, 9.0), (-5.0, 5.0, 9.0))]
    root = tables(spark, tmp_path, ocean_monthly=rows, region_polygon=[(7, "box", "sea", ring)])
    assert sorted((r.region_id, r.lat, r.lon) for r in monthly.region_cells(spark, root).collect()) == [(7, 0.0, 5.0), (7, 60.0, 5.0)]
    (r,) = monthly.region_weighted_mean(spark, root).collect()
    assert r.weighted_mean == pytest.approx(2.0) and r.n_cells == 2  # (1 * 1 + 4 * 0.5) / 1.5


def test_repeated_keys_are_described(spark, tmp_path):
    def row(lat, depth, raw, day, source="a.nc"):
        return noon(1), "temp", "t", depth, lat, 0.05, raw, 1, source, noon(day, 2)

    rows = [row(1.0, 5.0, 3, 1), row(1.0, 5.0, 3, 1),                                    # exact copies
            row(2.0, None, 3, 1), row(2.0, None, None, 2), row(2.0, None, None, 2),      # a correction, twice
            row(3.0, 5.0, 3, 1), row(3.0, 5.0, 3, 1, "b.nc"),                            # differ in the file only
            row(4.0, 5.0, 3, 1), row(4.0, None, 3, 1)]                                   # two keys
    got = curate.duplicate_key_check(spark, tables(spark, tmp_path, ocean_daily=rows)).collect()
    assert sorted((r.lat, r.n_rows, r.n_versions, r.n_raw_values, r.exact_repeats) for r in got) == [
        (1.0, 2, 1, 1, True), (2.0, 3, 2, 2, False), (3.0, 2, 1, 1, False)]


def test_a_later_run_replaces_a_product_as_a_whole(spark, tmp_path):
    def row(day, phase, month, x):
        return noon(day), "monthly", "temp", phase, month, 5.0, 0.05, 0.05, "mean", x

    rows = [row(1, "el_nino", 1, 1.0), row(1, "el_nino", 2, 2.0), row(2, "el_nino", 1, None), row(2, "el_nino", 1, None),
            row(1, "neutral", 2, 4.0)]
    got = stats.composite_run_selection(spark, tables(spark, tmp_path, stored_stats=rows)).collect()
    assert sorted((r.phase, r.run_time, r.month, r.value) for r in got) == [("el_nino", noon(2), 1, None), ("neutral", noon(1), 2, 4.0)]


def test_cold_events_as_csv(spark, tmp_path):
    cold = {(1998, m): -0.5 - m / 10 for m in range(3, 8)} | {(2000, m): -1.0 for m in range(1, 5)}  # five months, and only four
    rows = [(date(y, m, 1), cold.get((y, m), 0.0), m, y) for y in range(1993, 2024) for m in range(1, 13)]
    got = phases.cold_event_csv_export(spark, tables(spark, tmp_path, climate_index=rows)).collect()
    cells = {(r.month, c): r[c] for r in got for c in r.asDict() if c != "month" and r[c] != ""}
    assert len(got) == 12 and cells == {("3", "1998"): "-0.8", ("4", "1998"): "-0.9", ("5", "1998"): "-1.0", ("6", "1998"): "-1.1",
                                        ("7", "1998"): "-1.2"}
