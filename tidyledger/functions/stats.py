"""Aggregate statistics that never raise on constant input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(y: Column | str, x: Column | str) -> Column:
    """Pearson correlation, null when either side is constant.

    ``corr`` raises a division by zero under ANSI mode on a constant column; the
    regression sums give the same value and ``try_divide`` turns 0/0 into null.
    """
    y, x = _c(y), _c(x)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def safe_slope(y: Column | str, x: Column | str) -> Column:
    """Least-squares slope of ``y`` on ``x``; null when ``x`` is constant."""
    y, x = _c(y), _c(x)
    return F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x))


def safe_intercept(y: Column | str, x: Column | str) -> Column:
    """Least-squares intercept of ``y`` on ``x``; null when ``x`` is constant."""
    y, x = _c(y), _c(x)
    return F.regr_avgy(y, x) - safe_slope(y, x) * F.regr_avgx(y, x)


def quantiles(c: Column | str, probs: list[float], accuracy: int | None = None) -> Column:
    """Quantiles of ``c`` as an array.

    Exact with linear interpolation by default.  Exact quantiles keep one counter per
    distinct value of the group; pass ``accuracy`` (rank error about 1/accuracy of the
    count) for columns whose distinct values do not fit in a task.
    """
    col = _c(c).cast("double")
    arr = F.array(*[F.lit(float(p)) for p in probs])
    if accuracy is None:
        return F.percentile(col, arr)
    return F.percentile_approx(col, arr, accuracy)


def median(c: Column | str, accuracy: int | None = None) -> Column:
    col = _c(c).cast("double")
    if accuracy is None:
        return F.median(col)
    return F.percentile_approx(col, 0.5, accuracy)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
