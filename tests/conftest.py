import os

import duckdb
import pytest

from seaclim.session import build_session

TABLES = ["ocean_daily", "ocean_monthly", "climate_index", "var_encoding", "file_catalog",
          "region_polygon", "depth_levels", "stored_stats"]


def data_dir(name: str) -> str:
    """A data set folder (sf0.001, sf0.01, sf0.1, odd) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    s = build_session(master="local[4]", shuffle_partitions=8,
                      conf={"spark.driver.memory": "4g", "spark.checkpoint.dir": checkpoints})
    yield s
    s.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def write_tables(spark, folder: str, **frames) -> str:
    """Write small DataFrames as ``<folder>/<name>.parquet`` tables; returns ``folder``."""
    for name, df in frames.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
