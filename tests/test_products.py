"""Products without a SQL statement: checked by round trips and brute force on the composite."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from seaclim.functions.grid import VARIABLES
from seaclim.functions.missing import STATS
from seaclim.operators.phases import PHASES
from seaclim.operators.reshape import expected_names
from seaclim.plans import delivery, layout, monthly, phases, stats
from seaclim.plans.stats import daily_current

from .conftest import data_dir

ROOT = "sf0.001"


@pytest.fixture(scope="module")
def composite(spark):
    return stats.composite_stats_daily(spark, data_dir(ROOT)).toPandas()


def same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and math.isclose(a, b, rel_tol=1e-12,
                                                                                          abs_tol=1e-12)


def test_combine_stats_wide_is_the_composite_pivoted(spark, composite):
    wide = delivery.combine_stats_wide(spark, data_dir(ROOT), "salt").toPandas()
    expected_cols = {f"{s}_salt_{p}" for s in STATS for p in PHASES}
    assert expected_cols <= set(wide.columns)
    part = composite[composite.variable == "salt"]
    keys = ["month", "depth", "lat", "lon"]
    assert len(wide) == len(part.drop_duplicates(keys))
    lookup = {(r.phase, r.month, r.depth, r.lat, r.lon): r for r in part.itertuples()}
    for r in wide.itertuples():
        d = r._asdict()
        for p in PHASES:
            src = lookup[(p, r.month, r.depth, r.lat, r.lon)]
            for s in STATS:
                assert same(d[f"{s}_salt_{p}"], getattr(src, s))


def test_unpivot_names_gives_back_the_composite(spark, composite):
    long = delivery.stats_unpivot_names(spark, data_dir(ROOT)).toPandas()
    want = composite.melt(id_vars=["variable", "phase", "month", "depth", "lat", "lon"], value_vars=list(STATS),
                          var_name="stat", value_name="value").dropna(subset=["value"])
    keys = ["variable", "stat", "phase", "month", "depth", "lat", "lon"]
    merged = want.merge(long, on=keys, how="outer", suffixes=("_want", "_got"), indicator=True)
    assert (merged["_merge"] == "both").all()
    assert ((merged.value_want - merged.value_got).abs() <= 1e-12 * merged.value_want.abs().clip(lower=1)).all()
    assert set(long.variable) <= set(VARIABLES)


def test_unpivot_parses_two_word_parts(spark):
    from seaclim.operators.reshape import unpivot_names
    cols = {"quantile_05_eta_t_la_nina": 1.5, "mean_eta_t_alltime": 2.5, "std_mld_el_nino": None,
            "quantile_95_u_neutral": -0.25}
    wide = spark.createDataFrame([(3, None, 1.0, 2.0, *cols.values())],
                                 "month int, depth double, lat double, lon double, "
                                 + ", ".join(f"{c} double" for c in cols))
    got = {(r.stat, r.variable, r.phase): r.value for r in unpivot_names(wide).collect()}
    assert got == {("quantile_05", "eta_t", "la_nina"): 1.5, ("mean", "eta_t", "alltime"): 2.5,
                   ("quantile_95", "u", "neutral"): -0.25}


def test_expected_columns_are_all_present(spark):
    assert len(expected_names()) == 168
    assert delivery.expected_columns_check(spark, data_dir(ROOT)).count() == 0


def test_a_column_that_a_stored_table_lacks_is_reported(spark, tmp_path):
    names = expected_names()
    tables = {}
    for variable in {v for _, v in names} - {"mld"}:
        columns = [n for n, v in names if v == variable and n != "median_temp_la_nina"]
        tables[variable] = str(tmp_path / variable)
        spark.range(1).select(*[F.lit(1.0).alias(c) for c in columns]).write.parquet(tables[variable])
    found = {tuple(r) for r in delivery.missing_columns(spark, tables).collect()}
    assert found == {("median_temp_la_nina", "temp")} | {(n, v) for n, v in names if v == "mld"}


def test_level_ranges_in_any_order_give_the_whole_layout(spark, tmp_path):
    root = str(tmp_path / "copy")
    for name in ("ocean_daily", "var_encoding", "depth_levels"):
        spark.read.parquet(f"{data_dir(ROOT)}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    for first, stop in ((20, 51), (3, 20), (20, 51), (0, 3), (3, 20)):
        resumed = layout.relayout_resume_levels(spark, root, level_start=first, level_stop=stop)
    whole = layout.relayout_time_major(spark, data_dir(ROOT))
    assert resumed.count() == whole.count() > 0
    assert resumed.exceptAll(whole).isEmpty()


def test_delivery_has_one_file_per_folder_and_round_trips(spark, composite):
    composite_path = stats.write_composite_daily(spark, data_dir(ROOT))
    path = delivery.deliver(spark, composite_path)
    folders = {}
    for dirpath, _, files in os.walk(path):
        data = [f for f in files if f.endswith(".parquet")]
        if data:
            folders[os.path.relpath(dirpath, path)] = len(data)
    n_vars = composite.variable.nunique()
    assert len(folders) == len(PHASES) * n_vars * 12
    assert set(folders.values()) == {1}
    assert all(k.split("/")[2] in {f"month={m:02d}" for m in range(1, 13)} for k in folders)
    back = delivery.read_delivery(spark, path).toPandas()
    assert len(back) == len(composite)
    assert delivery.delivery_roundtrip_check(spark, data_dir(ROOT)).count() == 0


def test_roundtrip_check_reports_a_tampered_delivery(spark):
    composite_path = stats.write_composite_daily(spark, data_dir(ROOT))
    rounded = delivery.rounded_composite(spark, composite_path)
    tampered = rounded.withColumn("mean", F.when((F.col("month") == 1) & (F.col("phase") == "alltime"),
                                                 F.col("mean") + F.lit(1.0)).otherwise(F.col("mean")))
    from seaclim.operators.quality import table_differences
    found = table_differences(rounded, tampered.filter(F.col("month") != 2), delivery.DELIVERY_KEY, list(STATS))
    kinds = {r.finding for r in found.select("finding").distinct().collect()}
    assert kinds == {"value_mismatch", "missing_in_delivery"}


def test_heatmap_csv_is_the_warm_event_table_as_text(spark, tmp_path):
    root = data_dir(ROOT)
    text = phases.heatmap_csv_export(spark, root).toPandas()
    table = phases.enso_event_heatmap(spark, root).filter("phase = 'el_nino'").toPandas()
    assert list(text.columns) == ["month"] + [str(y) for y in range(1993, 2023)]
    assert sorted(text.month.astype(int)) == list(range(1, 13))
    for r in table.itertuples(index=False):
        line = text[text.month == str(r.month)].iloc[0]
        for y in range(1993, 2023):
            v = getattr(r, f"_{y - 1993 + 2}")
            assert line[str(y)] == ("" if pd.isna(v) else repr(float(v)))


def test_point_climatology_check_is_ok(spark):
    out = monthly.point_climatology_check(spark, data_dir(ROOT)).toPandas()
    assert sorted(out.month) == list(range(1, 13))
    assert out.ok.all()
    assert out.depth.nunique() == 1 and out.lat.nunique() == 1


def test_cell_series_is_each_cells_current_values_in_time_order(spark):
    root = data_dir(ROOT)
    nested = layout.cell_series_nested(spark, root, "temp").toPandas()
    flat = daily_current(spark, root).filter("variable = 'temp'").select(
        "depth", "lat", "lon", "obs_time", "value").toPandas()
    assert len(nested) == len(flat.groupby(["depth", "lat", "lon"]))
    for r in nested.itertuples():
        cell = flat[(flat.depth == r.depth) & (flat.lat == r.lat) & (flat.lon == r.lon)].sort_values("obs_time")
        times = [e["obs_time"] for e in r.series]
        assert times == sorted(times) and len(set(times)) == len(times) == r.n_times == len(cell)
        assert r.n_values == cell.value.notna().sum()


def test_job_run_log_has_a_row_per_product(spark):
    log = delivery.job_run_log(spark, data_dir(ROOT)).toPandas()
    assert len(log) >= 1 + len(VARIABLES) + 1 + 1
    assert {"statistics", "combine", "layout", "delivery"} <= set(log.job)
    assert (log.n_rows >= 0).all() and (log.n_files >= 1).all()
    assert (log.finished_at >= log.started_at).all()
