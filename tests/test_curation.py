"""Current value per observation key: decoding, corrections, repeats, upserts in batches."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seaclim.functions.timeutil import utc_year
from seaclim.operators import curate
from seaclim.operators.curate import CURRENT_COLUMNS, candidate_rows, current_values, decode_values, latest_values
from seaclim.plans.curate import current_table, upsert_curated
from seaclim.sources.tables import Tables
from seaclim.sources.versions import VersionedTable

from .conftest import data_dir

DAILY = ("obs_time timestamp, variable string, grid string, depth double, lat double, lon double, "
         "raw smallint, tile_id bigint, source_file string, ingested_at timestamp")
ENCODING = ("variable string, scale_factor double, add_offset double, fill_value smallint, valid_min smallint, "
            "valid_max smallint, units string, long_name string, grid string, has_depth boolean")

T0 = datetime(2001, 1, 1, 12)


def encoding(spark):
    return spark.createDataFrame([
        ("temp", 0.01, 10.0, -32768, -3000, 3000, "degC", "temperature", "t", True),
        ("mld", 0.5, 0.0, -32768, 0, 20000, "m", "mixed layer depth", "t", False)], ENCODING)


def row(var, raw, ingested, lon=180.05, depth=2.5, f="a.nc"):
    return (T0, var, "t", depth if var == "temp" else None, 0.05, lon, raw, 7, f, ingested)


def daily(spark, rows):
    return spark.createDataFrame(rows, DAILY)


def test_latest_correction_wins_and_ties_take_larger_raw(spark):
    rows = [
        row("temp", 100, datetime(2001, 1, 2)),
        row("temp", 200, datetime(2001, 5, 2)),           # later correction: current
        row("temp", 200, datetime(2001, 5, 2)),           # exact repeat
        row("temp", 5, datetime(2001, 1, 2), lon=180.15),
        row("temp", None, datetime(2001, 1, 2), lon=180.15),  # tie, NULL raw is lowest
        row("temp", 7, datetime(2001, 1, 2), lon=180.25),
        row("temp", None, datetime(2002, 1, 2), lon=180.25),  # a correction can erase a value
        row("temp", -32768, datetime(2001, 1, 2), lon=180.35),  # fill
        row("temp", 3001, datetime(2001, 1, 2), lon=180.45),    # out of range
        row("mld", 40, datetime(2001, 1, 2)),
        row("salt", 1, datetime(2001, 1, 2)),                    # no encoding: dropped
    ]
    got = {(r.variable, r.lon): r.value for r in current_values(daily(spark, rows), encoding(spark)).collect()}
    assert got == {("temp", 180.05): 12.0, ("temp", 180.15): 10.05, ("temp", 180.25): None,
                   ("temp", 180.35): None, ("temp", 180.45): None, ("mld", 180.05): 20.0}


def test_decode_status(spark):
    rows = [row("temp", 1, T0), row("temp", None, T0), row("temp", -32768, T0), row("temp", -3001, T0),
            row("salt", 1, T0), row("mld", 3, T0, depth=None)]
    bad_shape = (T0, "mld", "t", 5.0, 0.05, 180.05, 3, 7, "x.nc", T0)
    status = sorted(r.status for r in decode_values(daily(spark, rows + [bad_shape]), encoding(spark)).collect())
    assert status == sorted(["ok", "null", "fill", "out_of_range", "unknown_variable", "ok", "bad_shape"])


def test_upsert_in_batches_equals_one_pass_and_reruns_change_nothing(spark, tmp_path):
    rows = [row("temp", i, datetime(2001, 1, 2 + i % 3), lon=180.05 + 0.1 * (i % 4)) for i in range(12)]
    rows += [(datetime(1999, 6, 1, 12), "mld", "t", None, 0.05, 180.05, 4, 7, "b.nc", datetime(2003, 1, 1))]
    enc = encoding(spark)
    whole = {tuple(r) for r in current_values(daily(spark, rows), enc).collect()}
    table = str(tmp_path / "curated")
    for chunk in (rows[:5], rows[5:9], rows[9:], rows[3:7]):
        upsert_curated(spark, candidate_rows(daily(spark, chunk), enc), table)
    cols = ["variable", "obs_time", "depth", "lat", "lon", "grid", "value", "ingested_at", "source_file"]
    batched = {tuple(r) for r in current_table(spark, table).read().select(*cols).collect()}
    assert batched == whole
    assert current_table(spark, table).read().groupBy("variable", "obs_time", "lat", "lon").count() \
        .filter(F.col("count") > 1).count() == 0


def test_latest_values_pick_the_same_value_as_the_full_current_row(spark):
    rows = [
        row("temp", 100, datetime(2001, 1, 2)),
        row("temp", 200, datetime(2001, 5, 2)),
        row("temp", 5, datetime(2001, 1, 2), lon=180.15),
        row("temp", None, datetime(2001, 1, 2), lon=180.15),
        row("temp", 7, datetime(2001, 1, 2), lon=180.25),
        row("temp", None, datetime(2002, 1, 2), lon=180.25),
        row("temp", -32767, datetime(1960, 1, 2), lon=180.35),       # ingested before 1970
        row("temp", 32767, datetime(1960, 1, 2), lon=180.35),
        row("temp", 3, datetime(1960, 1, 2, 0, 0, 0, 1), lon=180.45),  # one microsecond later wins
        row("temp", 9, datetime(1960, 1, 2), lon=180.45),
        row("temp", -3000, datetime(2001, 1, 2), lon=180.55, f="b.nc"),  # equal version, other file
        row("temp", -3000, datetime(2001, 1, 2), lon=180.55, f="a.nc"),
        row("mld", 40, datetime(2001, 1, 2)),
        row("salt", 1, datetime(2001, 1, 2)),
    ]
    enc = encoding(spark)
    full = {(r.variable, r.lon): r.value for r in current_values(daily(spark, rows), enc).collect()}
    compact = {(r.variable, r.lon): r.value for r in latest_values(daily(spark, rows), enc).collect()}
    assert compact == full
    assert compact[("temp", 180.45)] == 10.03 and compact[("temp", 180.35)] is None


def test_a_stopped_run_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    t = Tables(spark, data_dir("sf0.001"))
    rows = candidate_rows(t.ocean_daily, t.var_encoding)
    early, late = (rows.filter(f"pmod(hash(obs_time), 2) = {i}") for i in range(2))
    table = str(tmp_path / "curated")
    store = current_table(spark, table)
    # A first batch of unknown variables leaves an empty table.
    assert upsert_curated(spark, rows.limit(0), table) == set()
    assert store.read().count() == 0
    upsert_curated(spark, early, table)
    before = store.read().count()

    def stopped(self, run, written):
        raise KeyboardInterrupt

    monkeypatch.setattr(VersionedTable, "_commit", stopped)
    with pytest.raises(KeyboardInterrupt):
        upsert_curated(spark, late, table)
    monkeypatch.undo()
    assert store.read().count() == before and not store.superseded_runs()
    changed = upsert_curated(spark, late, table)
    assert changed == {tuple(r) for r in store.read().select("variable", "obs_year").distinct().collect()}
    assert len(store.superseded_runs()) == 1
    got = store.read().select(*CURRENT_COLUMNS)
    want = current_values(t.ocean_daily, t.var_encoding).select(*CURRENT_COLUMNS)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_a_batch_replaces_only_the_partitions_it_touches(spark, tmp_path):
    table = str(tmp_path / "curated")
    enc = encoding(spark)
    old = (datetime(1999, 6, 1, 12), "temp", "t", 2.5, 0.05, 180.05, 4, 7, "b.nc", datetime(2000, 1, 1))
    upsert_curated(spark, candidate_rows(daily(spark, [old, row("temp", 1, datetime(2001, 1, 2))]), enc), table)
    before = current_table(spark, table).partitions()
    assert upsert_curated(spark, candidate_rows(daily(spark, [row("temp", 2, datetime(2001, 2, 2))]), enc), table) == {("temp", 2001)}
    after = current_table(spark, table).partitions()
    assert before[("temp", 1999)] == after[("temp", 1999)] and before[("temp", 2001)] != after[("temp", 2001)]
    assert sorted(r.value for r in current_table(spark, table).read().collect()) == [10.02, 10.04]


def test_white_space_around_catalogue_variables_does_not_matter(spark):
    from seaclim.sources.catalog import normal_variable
    names = spark.createDataFrame([("temp\t",), (" Temp\n",), ("temp",)], "variable string")
    assert [r[0] for r in names.select(normal_variable()).distinct().collect()] == ["temp"]


def test_a_uri_names_the_same_tables_from_every_folder(tmp_path, monkeypatch):
    from seaclim.session import dataset_tag
    before = dataset_tag("s3a://bucket/data")
    monkeypatch.chdir(tmp_path)
    assert dataset_tag("s3a://bucket/data/") == before


def test_rows_are_shuffled_once_to_be_reduced_and_written_by_year(spark, monkeypatch):
    monkeypatch.setattr(curate, "TASK_ROWS", 4)  # so that a year is cut into pieces
    rows = [row("temp", i, datetime(2001, 1, 2 + i % 3), lon=180.05 + 0.1 * (i % 7)) for i in range(30)]
    rows += [row("mld", i, datetime(2001, 1, 2), lon=180.05 + 0.1 * (i % 2)) for i in range(5)]
    candidates = candidate_rows(daily(spark, rows), encoding(spark)).withColumn("obs_year", utc_year("obs_time"))
    current = curate.reduce_by_year(candidates, [30, 5])
    before, after = (df._jdf.queryExecution().executedPlan().toString().count("Exchange ") for df in (candidates, current))
    assert after == before + 1
    whole = current_values(daily(spark, rows), encoding(spark)).collect()
    assert sorted(map(str, current.select(*CURRENT_COLUMNS).collect())) == sorted(map(str, whole))
    assert len(whole) == 9


def test_years_are_spread_evenly_over_the_tasks(spark, monkeypatch):
    monkeypatch.setattr(curate, "TASK_ROWS", 100)
    rows = [(datetime(year, 1 + i % 12, 2), *row("temp", i, datetime(2020, 1, 2), lon=180.05 + 0.1 * i)[1:])
            for year in range(1993, 2013) for i in range(100)]
    candidates = candidate_rows(daily(spark, rows), encoding(spark)).withColumn("obs_year", utc_year("obs_time"))
    tasks = curate.reduce_by_year(candidates, [100] * 20).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 2000
    assert max(r["count"] for r in tasks) <= 200
