"""Numeric column helpers that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest denominator of a percentage error, as Keras' MAPE uses.
MAPE_EPSILON = 1e-7


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null; everything else passes through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den``, or ``default`` when ``den`` is zero or null (ANSI-safe)."""
    ratio = F.try_divide(num, den)
    return ratio if default is None else F.coalesce(ratio, F.lit(default))


def abs_pct_error(actual: Column | str, predicted: Column | str) -> Column:
    """100 * |actual - predicted| / max(|actual|, 1e-7); null if either is null."""
    a = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    return F.lit(100.0) * F.abs(a - p) / F.greatest(F.abs(a), F.lit(MAPE_EPSILON))


def log_cosh(err: Column) -> Column:
    """log(cosh(e)) written so that large errors stay finite."""
    ae = F.abs(err)
    return ae + F.log1p(F.exp(F.lit(-2.0) * ae)) - F.lit(0.6931471805599453)
