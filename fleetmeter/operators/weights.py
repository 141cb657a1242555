"""Fitting the window weights of the usage score.

The fit needs only sufficient statistics: the 4x4 matrix of feature
products, the feature-label products, the squared labels and the row count.
Spark computes them in one aggregation over all machines; the driver then
solves a 4-variable least-squares problem on the simplex exactly, by checking
the optimality conditions on every support set.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sufficient_statistics(df: DataFrame, features: list[str], label: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(label) * F.col(label)).alias("yy")]
    for i, a in enumerate(features):
        aggs.append(F.sum(F.col(a) * F.col(label)).alias(f"xy_{i}"))
        for j, b in enumerate(features):
            if j >= i:
                aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}"))
    return df.agg(*aggs)


def simplex_least_squares(A: np.ndarray, b: np.ndarray, yy: float, n: int) -> tuple[np.ndarray, float]:
    """Minimise (w'Aw - 2b'w + yy)/n over w >= 0, sum(w) = 1."""
    k = len(b)
    best_w, best_f = None, np.inf
    for size in range(1, k + 1):
        for support in combinations(range(k), size):
            s = list(support)
            kkt = np.zeros((size + 1, size + 1))
            kkt[:size, :size] = A[np.ix_(s, s)]
            kkt[:size, size] = 1.0
            kkt[size, :size] = 1.0
            rhs = np.concatenate([b[s], [1.0]])
            sol = np.linalg.lstsq(kkt, rhs, rcond=None)[0]
            ws = sol[:size]
            if np.any(ws < -1e-12):
                continue
            w = np.zeros(k)
            w[s] = np.clip(ws, 0.0, None)
            w = w / w.sum()
            f = (w @ A @ w - 2 * b @ w + yy) / n
            if f < best_f:
                best_w, best_f = w, f
    return best_w, float(best_f)


def fit_weights(training: DataFrame, features: list[str], label: str) -> tuple[np.ndarray, float, int]:
    row = sufficient_statistics(training, features, label).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("no training rows")
    k = len(features)
    A = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            A[i, j] = A[j, i] = row[f"xx_{i}_{j}"]
    b = np.array([row[f"xy_{i}"] for i in range(k)])
    w, mse = simplex_least_squares(A, b, float(row["yy"]), n)
    return w, mse, n
