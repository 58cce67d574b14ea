"""Order-insensitive comparison of result rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.8e}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{float(v):.8e}"))
        else:
            out.append((2, repr(v)))
    return out


def rows_of(frame) -> tuple[list[str], list[tuple]]:
    pdf = frame if isinstance(frame, pd.DataFrame) else frame.toPandas()
    cols = list(pdf.columns)
    rows = [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]
    return cols, rows


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9, abs_tol: float = 1e-9, columns: list[str] | None = None):
    """Both frames hold the same multiset of rows (doubles compared with a tolerance)."""
    acols, arows = rows_of(actual)
    ecols, erows = rows_of(expected)
    if columns is not None:
        assert acols == columns, f"columns {acols} != {columns}"
    assert acols == ecols, f"columns {acols} != {ecols}"
    assert len(arows) == len(erows), f"{len(arows)} rows, expected {len(erows)}"
    arows.sort(key=_sort_key)
    erows.sort(key=_sort_key)
    for a, e in zip(arows, erows):
        assert _close(a, e, rel, abs_tol), f"row {a} != expected {e}"
