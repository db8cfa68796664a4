"""Order-insensitive comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return None if np.isnat(v) else pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, bool):
            out.append((1, float(v), ""))
        elif isinstance(v, int):
            out.append((1, v, ""))
        elif isinstance(v, float) and v.is_integer() and abs(v) < 2.0**53:
            out.append((1, int(v), ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.9e}"), ""))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def _close(a, b, rtol: float, atol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return bool(np.isclose(float(a), float(b), rtol=rtol, atol=atol))
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                     rtol: float = 1e-6, atol: float = 1e-9) -> None:
    """Same columns, same number of rows, and equal rows in some order (floats within tolerance)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = rows_of(actual), rows_of(expected)
    if key:
        idx = [list(actual.columns).index(k) for k in key]
        sk = lambda r: _sort_key(tuple(r[i] for i in idx)) + _sort_key(r)
    else:
        sk = _sort_key
    a.sort(key=sk)
    e.sort(key=sk)
    bad = []
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rtol, atol) for x, y in zip(ra, re_)):
            bad.append((ra, re_))
            if len(bad) >= 5:
                break
    assert not bad, "rows differ (actual, expected):\n" + "\n".join(map(str, bad))
