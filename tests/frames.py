"""Order-insensitive comparison of two result tables with a float tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _order(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else str(x))
                 for x in row)


def mismatch(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6) -> str | None:
    """None when both tables hold the same rows (any order), else the first difference."""
    if [c.lower() for c in got.columns] != [c.lower() for c in want.columns]:
        return f"columns {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return f"{len(got)} rows vs {len(want)}"
    g = sorted((tuple(_plain(v) for v in r) for r in got.itertuples(index=False)), key=_order)
    w = sorted((tuple(_plain(v) for v in r) for r in want.itertuples(index=False)), key=_order)
    for i, (a, b) in enumerate(zip(g, w)):
        for col, x, y in zip(got.columns, a, b):
            if x is None and y is None:
                continue
            if isinstance(x, (int, float)) and isinstance(y, (int, float)):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return f"row {i} column {col}: {x} vs {y}"
            elif x != y:
                return f"row {i} column {col}: {x!r} vs {y!r}"
    return None
