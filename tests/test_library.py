"""Library helpers: named reducers, column selection by name, index CSV reader."""

from datetime import datetime

import pytest

from seaclim.operators.climatology import reduce_by
from seaclim.operators.reshape import matching_columns, select_matching
from seaclim.sources.tables import read_index_csv, read_table

from .conftest import data_dir


def test_named_reducers(spark):
    rows = [("a", datetime(2000, 1, d), v) for d, v in [(1, 1.0), (2, 4.0), (3, 4.0), (4, None)]]
    rows += [("b", datetime(2000, 1, d), v) for d, v in [(1, 2.0), (2, 3.0)]]
    df = spark.createDataFrame(rows, "cell string, time timestamp, value double")
    out = {r.cell: r for r in reduce_by(df, ["cell"], ["mean", "nanmean", "std", "nanstd", "median", "nanmedian",
                                                       "min", "max", "count", "argmax", "argmin"]).collect()}
    a, b = out["a"], out["b"]
    assert a.mean_value is None and a.nanmean_value == 3.0 and a.median_value is None
    assert a.nanmedian_value == 4.0 and a.std_value is None
    assert a.nanstd_value == pytest.approx((((1 - 3) ** 2 + 1 + 1) / 3) ** 0.5)
    assert (a.min_value, a.max_value, a.count_value) == (1.0, 4.0, 3)
    assert a.argmax_value == datetime(2000, 1, 2) and a.argmin_value == datetime(2000, 1, 1)
    assert b.mean_value == 2.5 and b.std_value == 0.5 and b.median_value == 2.5
    with pytest.raises(ValueError):
        reduce_by(df, ["cell"], ["mode"])


def test_columns_by_prefix_and_keyword(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0, 0.0, 1.0, 2.0, 3.0)],
                               "month int, depth double, lat double, lon double, "
                               "mean_temp_alltime double, max_salt_el_nino double, mean_salt_la_nina double")
    assert matching_columns(df, prefixes=["mean_"]) == ["mean_temp_alltime", "mean_salt_la_nina"]
    assert matching_columns(df, keyword="salt") == ["max_salt_el_nino", "mean_salt_la_nina"]
    assert select_matching(df, keyword="el_nino").columns == ["month", "depth", "lat", "lon", "max_salt_el_nino"]


def test_index_csv_reader_round_trip(spark, tmp_path):
    index = read_table(spark, data_dir("sf0.001"), "climate_index")
    index.select("datetime", "oni").coalesce(1).write.option("header", True).csv(str(tmp_path / "oni"))
    back = read_index_csv(spark, str(tmp_path / "oni"))
    assert back.exceptAll(index).count() == 0 and index.exceptAll(back).count() == 0
    assert back.filter("oni IS NULL").count() == index.filter("oni IS NULL").count()
