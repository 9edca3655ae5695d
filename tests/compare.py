"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("metric_defs", "assets", "feed_readings", "news_pages", "article_html",
          "trials", "forecasts", "study_results")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s.dtype):
            out[c] = s.map(lambda v: None if pd.isna(v) else pd.Timestamp(v).isoformat())
        elif s.dtype == object:
            out[c] = s.map(_plain)
    return out


class Nested(str):
    """A nested array as a sortable string (6 significant digits) holding its flat values."""

    values: list


def _flat(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        out = []
        for x in v:
            out.extend(_flat(x))
        return out
    if isinstance(v, dict):
        return _flat([x for _, x in sorted(v.items())])
    return [v]


def _plain(v, nested: bool = False):
    if isinstance(v, (list, tuple, np.ndarray)) and not nested:
        text = Nested(str([_plain(x, True) for x in v]))
        text.values = _flat(v)
        return text
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_plain(x, True) for x in v])
    if nested and isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(f"{float(v):.6g}")
    if nested and isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dict):
        return str(sorted((k, _plain(x)) for k, x in v.items()))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, keys: list[str] | None = None,
                 rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Assert equal as bags of rows, with float tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = _normalise(got), _normalise(want)
    order = keys or list(g.columns)
    g = g.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    w = w.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in g.columns:
        a, b = g[c], w[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b) \
                and not pd.api.types.is_bool_dtype(a):
            av = a.astype("float64").to_numpy()
            bv = b.astype("float64").to_numpy()
            both_nan = np.isnan(av) & np.isnan(bv)
            close = np.isclose(av, bv, rtol=rtol, atol=atol) | both_nan
            assert close.all(), f"column {c}: first mismatch at {np.argmin(close)}: " \
                                f"{av[~close][:3]} vs {bv[~close][:3]}"
        else:
            left = a.astype(object).where(a.notna(), None).tolist()
            right = b.astype(object).where(b.notna(), None).tolist()
            left = [(x.item() if hasattr(x, "item") else x) for x in left]
            right = [(x.item() if hasattr(x, "item") else x) for x in right]
            bad = [i for i, (x, y) in enumerate(zip(left, right)) if not _same(x, y)]
            assert not bad, f"column {c}: {len(bad)} mismatches, first {left[bad[0]]!r} vs {right[bad[0]]!r}"


def _same(x, y, rtol: float = 1e-7, atol: float = 1e-9) -> bool:
    if isinstance(x, Nested) and isinstance(y, Nested):
        a, b = x.values, y.values
        if len(a) != len(b):
            return False
        for p, q in zip(a, b):
            if isinstance(p, (float, np.floating)) or isinstance(q, (float, np.floating)):
                if p is None or q is None:
                    if not (p is None and q is None):
                        return False
                elif not (math.isclose(float(p), float(q), rel_tol=rtol, abs_tol=atol)
                          or (math.isnan(float(p)) and math.isnan(float(q)))):
                    return False
            elif p != q:
                return False
        return True
    return x == y


def spark_matches_sql(df, sql: str, location: str, keys: list[str] | None = None,
                      rtol: float = 1e-9, atol: float = 1e-9) -> int:
    got = df.toPandas()
    want = duck(location).execute(sql).df()
    want = want[list(got.columns)] if set(got.columns) == set(want.columns) else want
    frames_equal(got, want, keys, rtol, atol)
    return len(got)
