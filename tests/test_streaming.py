"""Streaming ingest: any batch split, restart from the checkpoint, rerun without new files."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seaclim.operators.curate import CURRENT_COLUMNS, current_values
from seaclim.plans.curate import current_table, decode_daily_values
from seaclim.sources.tables import Tables
from seaclim.sources.versions import VersionedTable
from seaclim.streaming.ingest import start_ingest, stream_ingest_daily
from seaclim.streaming.monthly_means import means_table, start_means, stream_monthly_means

from .conftest import data_dir, write_tables


def split_source(folder, out, parts):
    """Copy the daily table as ``parts`` files in shuffled row order."""
    table = pq.read_table(f"{folder}/ocean_daily.parquet")
    n = table.num_rows
    order = [(i * 7919) % n for i in range(n)]
    table = table.take(order)
    step = -(-n // parts)
    paths = []
    for k in range(parts):
        path = f"{out}/part-{k:03d}.parquet"
        pq.write_table(table.slice(k * step, step), path)
        paths.append(path)
    return paths


def test_stream_in_pieces_with_restart_equals_batch(spark, tmp_path):
    root = data_dir("sf0.001")
    t = Tables(spark, root)
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = split_source(root, str(staged), 6)
    src = tmp_path / "incoming"
    src.mkdir()
    table, checkpoint = str(tmp_path / "curated"), str(tmp_path / "checkpoint")

    # first run sees half of the files, then stops
    for p in paths[:3]:
        (src / p.rsplit("/", 1)[-1]).write_bytes(open(p, "rb").read())
    start_ingest(spark, str(src), t.var_encoding, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    first = current_table(spark, table).read().count()

    # restart from the checkpoint after the rest arrived; then once more with nothing new
    for p in paths[3:]:
        (src / p.rsplit("/", 1)[-1]).write_bytes(open(p, "rb").read())
    start_ingest(spark, str(src), t.var_encoding, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    start_ingest(spark, str(src), t.var_encoding, table, checkpoint, max_files_per_trigger=1).awaitTermination()

    got = current_table(spark, table).read().select(*CURRENT_COLUMNS)
    want = current_values(t.ocean_daily, t.var_encoding).select(*CURRENT_COLUMNS)
    assert 0 < first <= want.count()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_backlog_of_many_files_is_written_once(spark, tmp_path):
    root = data_dir("sf0.001")
    source = tmp_path / "incoming"
    source.mkdir()
    split_source(root, str(source), 520)
    table = str(tmp_path / "curated")
    encoding = Tables(spark, root).var_encoding
    start_ingest(spark, str(source), encoding, table, str(tmp_path / "checkpoint")).awaitTermination()
    assert not current_table(spark, table).superseded_runs()


DAILY = ("obs_time timestamp, variable string, grid string, depth double, lat double, lon double, "
         "raw smallint, tile_id bigint, source_file string, ingested_at timestamp")
ENCODING = ("variable string, scale_factor double, add_offset double, fill_value smallint, valid_min smallint, "
            "valid_max smallint, units string, long_name string, grid string, has_depth boolean")


def test_an_empty_daily_table_gives_empty_results(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "none"), ocean_daily=spark.createDataFrame([], DAILY),
                        var_encoding=spark.createDataFrame([], ENCODING))
    assert stream_ingest_daily(spark, root).count() == 0
    assert decode_daily_values(spark, root).count() == 0
    assert stream_monthly_means(spark, root).count() == 0


def test_late_corrections_leave_the_mean_in_any_order_and_after_a_stop(spark, tmp_path, monkeypatch):
    encoding = spark.createDataFrame([("temp", 0.5, 10.0, -32768, -3000, 3000, "degC", "temperature", "t", True)], ENCODING)

    def observed(day, raw, arrived, lon=0.05, month=1):
        return datetime(2001, month, day, 12), "temp", "t", 2.5, 0.05, lon, raw, 7, "a.nc", datetime(arrived, 1, 1)

    files = [
        [observed(1, 2, 2002), observed(2, 4, 2002), observed(3, 6, 2002)],
        [observed(1, 20, 2003), observed(1, 2, 2002)],      # a correction, and an old row again
        [observed(2, None, 2009), observed(9, 8, 2002, lon=1.05), observed(1, 5, 2002, month=2)],  # erased years later
        [observed(9, -32768, 2004, lon=1.05)],               # nothing is left of this cell's month
    ]
    want = {(1, 0.05): (16.5, 2), (2, 0.05): (12.5, 1), (1, 1.05): (None, 0)}
    write = VersionedTable.replace
    for number, order in ((1, (3, 1, 2, 0)), (2, (2, 0, 3, 1))):
        source, table = tmp_path / f"in{number}", str(tmp_path / f"table{number}")
        source.mkdir()
        for k, i in enumerate(order):
            folder = str(tmp_path / f"part{number}-{k}")
            spark.createDataFrame(files[i], DAILY).coalesce(1).write.parquet(folder)
            part = next(p for p in os.listdir(folder) if p.endswith(".parquet"))
            os.rename(f"{folder}/{part}", source / f"{k}.parquet")
            if k == number:  # the run stops after the values were stored and before the means are
                monkeypatch.setattr(VersionedTable, "replace", lambda self, rows: 1 / 0 if self.path.endswith("means")
                                    else write(self, rows))
                with pytest.raises(StreamingQueryException):
                    start_means(spark, str(source), encoding, table, f"{table}/checkpoint").awaitTermination()
                monkeypatch.undo()
            start_means(spark, str(source), encoding, table, f"{table}/checkpoint", max_files_per_trigger=1).awaitTermination()
        got = {(r.month_start.month, r.lon): (r.mean_value, r.n_values) for r in means_table(spark, f"{table}/means").read().collect()}
        assert got == want
