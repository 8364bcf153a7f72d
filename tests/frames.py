"""Comparison of result tables from Spark and from the SQL statements."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _is_array_column(s: pd.Series) -> bool:
    return s.dtype == object and s.notna().any() and \
        s.dropna().map(lambda x: isinstance(x, (list, tuple, np.ndarray))).all()


def _expand_arrays(df: pd.DataFrame) -> pd.DataFrame:
    """Array columns become one float column per position, compared with tolerance."""
    out = {}
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if _is_array_column(s):
            width = int(s.dropna().map(len).max())
            for i in range(width):
                out[f"{c}[{i}]"] = s.map(lambda x, i=i: float(x[i]) if x is not None and len(x) > i else np.nan)
        else:
            out[c] = s
    return pd.DataFrame(out)


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[ns]")
        elif s.dtype == object and s.dropna().map(lambda x: hasattr(x, "year")).all() and s.notna().any():
            s = pd.to_datetime(s).astype("datetime64[ns]")
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_numeric_dtype(s):
            s = s.astype("float64")
        elif s.dtype == object and s.dropna().map(lambda x: isinstance(x, (bool, int, float, np.number))).all() \
                and s.notna().any():
            s = s.astype("float64")
        out[c] = s
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False,
                        rtol: float = 1e-6, atol: float = 1e-6) -> None:
    """Same columns and the same multiset of rows, numbers within tolerance."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    cols = list(expected.columns)
    a = _normalise(_expand_arrays(actual[cols]))
    e = _normalise(_expand_arrays(expected[cols]))
    assert list(a.columns) == list(e.columns), (list(a.columns), list(e.columns))
    cols = list(e.columns)
    if not ordered:
        a = a.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
        e = e.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in cols:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) and pd.api.types.is_float_dtype(y):
            both_null = x.isna() & y.isna()
            close = np.isclose(x.fillna(0).to_numpy(), y.fillna(0).to_numpy(), rtol=rtol, atol=atol)
            ok = both_null | (close & x.notna() & y.notna())
        else:
            ok = (x == y) | (x.isna() & y.isna())
        bad = (~ok).to_numpy().nonzero()[0]
        assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, e.g.\n{a.iloc[bad[:5]]}\n{e.iloc[bad[:5]]}"
