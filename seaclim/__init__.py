"""seaclim: climatologies and climate-phase composites of gridded ocean data on Spark.

Observations are kept in long form, one row per (variable, time, depth, lat, lon).
Every operator takes DataFrames and returns DataFrames built from built-in Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan and
plans partial aggregation. The jobs in ``seaclim.plans`` compose the operators into
the products (composites, deliveries, layouts, checks).
"""

from seaclim.session import build_session, work_root

__all__ = ["build_session", "work_root"]
