"""Ordinary least squares through two distributed aggregate passes.

The fit aggregates the centred Gram matrix ``X'X`` and ``X'y`` in Spark
aggregates that are partial on the map side, so the shuffle carries one small
row per map task whatever the data size. The
p x p system (p is about 20) is then solved with an SVD-based minimum-norm
solver, so nearly or exactly collinear inputs (indicator columns that sum to
one, an index next to its own one-hot vector) still give the unique
least-squares fitted values. Prediction is a plain column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    coefficients: tuple[float, ...]
    n: int

    def predict(self, inputs: Sequence[Column]) -> Column:
        total = F.lit(self.intercept)
        for c, x in zip(self.coefficients, inputs):
            total = total + F.lit(c) * x.cast("double")
        return total


def least_squares(df: DataFrame, inputs: Sequence[Column], label: Column) -> LinearFit:
    """Least-squares fit of ``label`` on ``inputs`` with an intercept.

    Two aggregate passes: means first, then the centred cross products, so
    that inputs with a large offset (the year) keep their precision.
    """
    xs = [x.cast("double") for x in inputs]
    y = label.cast("double")
    p = len(xs)
    means = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("y"),
        *[F.avg(x).alias(f"x_{i}") for i, x in enumerate(xs)],
    ).first()
    n = int(means["n"])
    if n == 0:
        raise ValueError("least squares needs at least one row")
    mx = np.array([means[f"x_{i}"] for i in range(p)], dtype=float)
    my = float(means["y"])
    cx = [x - F.lit(float(m)) for x, m in zip(xs, mx)]
    cy = y - F.lit(my)
    aggs = []
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(cx[i] * cx[j]).alias(f"g_{i}_{j}"))
        aggs.append(F.sum(cx[i] * cy).alias(f"b_{i}"))
    row = df.agg(*aggs).first()
    gram = np.zeros((p, p))
    rhs = np.zeros(p)
    for i in range(p):
        rhs[i] = row[f"b_{i}"]
        for j in range(i, p):
            gram[i, j] = gram[j, i] = row[f"g_{i}_{j}"]
    # Scale to unit diagonal so the rank decision is not swamped by units;
    # constant inputs (zero variance) get coefficient 0.
    diag = np.diag(gram)
    scale = np.sqrt(np.where(diag > 0, diag, 1.0))
    beta_scaled, *_ = np.linalg.lstsq(gram / np.outer(scale, scale), rhs / scale, rcond=1e-14)
    beta = beta_scaled / scale
    intercept = my - float(beta @ mx)
    return LinearFit(intercept, tuple(float(b) for b in beta), n)
