"""Compare a Spark result with a DuckDB result as multisets of rows, floats within tolerance."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm_value(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns]
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(x) for x in rec))

    def key(r):
        return tuple((x is None, round(x, 6) if isinstance(x, float) else (str(x) if x is not None else ""))
                     for x in r)
    return sorted(rows, key=key)


def close(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        a = a.replace(tzinfo=None)
        b = b.replace(tzinfo=None)
    return a == b


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9,
         abs_: float = 1e-9) -> str | None:
    """None when equal, else a short description of the first difference."""
    cols = list(duck_pdf.columns)
    missing = [c for c in cols if c not in spark_pdf.columns]
    if missing:
        return f"columns missing in Spark result: {missing}"
    a, b = normalise(spark_pdf, cols), normalise(duck_pdf, cols)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(cols, ra, rb):
            if not close(x, y, rel, abs_):
                return f"row {i} column {c}: {x!r} != {y!r}\n spark={ra}\n duck={rb}"
    return None
