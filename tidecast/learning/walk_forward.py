"""Monthly forecasts by linear models that saw only earlier months.

A model for a month needs nothing but sums over the windows before it: their
count, values, products and targets. These sums are carried from month to month,
so no window is fitted twice, and a later row cannot reach an earlier forecast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

PENALTY = 0.1  # on standardised coefficients


def solve(n: int, x: np.ndarray, xx: np.ndarray, y: float, xy: np.ndarray) -> tuple[np.ndarray, float]:
    """Coefficients and intercept of a ridge regression on standardised columns, from the sums over ``n`` rows."""
    mean = x / n
    spread = xx / n - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread), 0))
    # a column that never moved, up to rounding, says nothing
    used = scale > 1e-9 * (1 + np.sqrt(np.diag(xx) / n))
    coefficients = np.zeros(len(x))
    if used.any():
        unit = scale[used]
        left = spread[np.ix_(used, used)] / np.outer(unit, unit) + PENALTY * np.eye(len(unit))
        coefficients[used] = np.linalg.solve(left, (xy / n - mean * y / n)[used] / unit) / unit
    return coefficients, y / n - float(mean @ coefficients)


def monthly_forecasts(features: np.ndarray, last_price: np.ndarray, target: np.ndarray, month: np.ndarray) -> np.ndarray:
    """A forecast for each window from the windows of earlier months; NaN where there are none.

    Windows come in order of ``month``. What is forecast is the change from the
    window's last price.
    """
    flat = features.reshape(len(features), -1)
    flat = flat - flat[0]  # the first window as origin keeps the sums of squares small
    change, out = target - last_price, np.full(len(target), np.nan)
    n, x, xx, y, xy = 0, np.zeros(flat.shape[1]), np.zeros((flat.shape[1],) * 2), 0.0, np.zeros(flat.shape[1])
    cuts = [0, *np.flatnonzero(np.diff(month)) + 1, len(month)]
    for start, end in zip(cuts, cuts[1:]):
        rows, changes = flat[start:end], change[start:end]
        if n:
            coefficients, intercept = solve(n, x, xx, y, xy)
            out[start:end] = last_price[start:end] + rows @ coefficients + intercept
        n, x, xx, y, xy = n + len(rows), x + rows.sum(axis=0), xx + rows.T @ rows, y + changes.sum(), xy + rows.T @ changes
    return out


def forecast_asset(windows: pd.DataFrame) -> pd.DataFrame:
    """Forecasts of one asset's windows, whose rows end with the sentiment level and the price, with and without the level."""
    windows = windows.sort_values("target_date")
    days = pd.to_datetime(windows["target_date"])
    values = np.nan_to_num(np.array([[list(row) for row in w] for w in windows["features"]], dtype=float))
    last_price, target = values[:, -1, -1], windows["target"].to_numpy(dtype=float)
    arms = []
    for sentiment, features in ((True, values[:, :, :-1]), (False, values[:, :, :-2])):
        predicted = monthly_forecasts(features, last_price, target, (12 * days.dt.year + days.dt.month).to_numpy())
        arms.append(pd.DataFrame({"asset_id": windows["asset_id"], "target_date": windows["target_date"], "sentiment": sentiment,
                                  "actual": target, "last_price": last_price, "predicted": predicted}))
    return pd.concat(arms)
