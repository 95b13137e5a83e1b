"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "date") and callable(v.date) and type(v).__name__ in ("datetime", "Timestamp"):
        if v.hour == v.minute == v.second == v.microsecond == 0:
            return v.date()
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return sorted(
        (tuple(_norm(x) for x in r) for r in df[list(columns)].itertuples(index=False, name=None)),
        key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t),
    )


def spark_rows(sdf, columns=None) -> list[tuple]:
    columns = columns or sdf.columns
    return rows_of(sdf.toPandas(), columns)
