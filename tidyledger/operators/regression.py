"""Multiple linear regression from summed cross-products.

All means, variances and covariances come from one aggregate, so the rows are read once and combined on the map
side; what reaches the driver is one row whose size depends on the number of factors alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Factors count as dependent when an eigenvalue of their correlations is below this.
DEPENDENT = 1e-9
SCHEMA = "factor string, coefficient double, effect double, n bigint, r2 double"


def least_squares(df: DataFrame, target: str, factors: list[str]) -> DataFrame:
    """Fit ``target`` on ``factors`` with an intercept, over the rows without a null among them.

    One row per factor: its coefficient, that times its standard deviation (``effect``), the rows used and the
    explained share of variance.  A constant factor is left out and has null values.  Without a unique solution all values
    are null; the explained share is also null when the target is constant.
    """
    names = [target, *factors]
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in names]).dropna()
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = rows.agg(F.count(F.lit(1)).alias("n"), *[(F.min(c) < F.max(c)).alias(f"varies_{i}") for i, c in enumerate(names)],
                    *[F.covar_pop(names[i], names[j]).alias(f"cov_{i}_{j}") for i, j in pairs]).first()
    n, used = sums["n"], [i for i in range(1, len(names)) if sums[f"varies_{i}"]]
    coefficients, effects, explained = [None] * len(names), [None] * len(names), None
    cov = np.zeros((len(names), len(names)))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = sums[f"cov_{i}_{j}"] or 0.0
    scale = np.sqrt(np.diag(cov)[used])
    shared = cov[np.ix_(used, used)] / np.outer(scale, scale)
    if not used or np.linalg.eigvalsh(shared)[0] > DEPENDENT:
        per_deviation = np.linalg.solve(shared, cov[used, 0] / scale) if used else np.zeros(0)
        for i, effect, deviation in zip(used, per_deviation, scale, strict=True):
            coefficients[i] = float(effect / deviation)
            effects[i] = float(effect * np.sqrt(n / (n - 1)))
        if sums["varies_0"]:
            explained = float(per_deviation @ (cov[used, 0] / scale) / cov[0, 0])
    out = [(name, coefficients[i], effects[i], n, explained) for i, name in enumerate(names) if i]
    return df.sparkSession.createDataFrame(out, SCHEMA)
