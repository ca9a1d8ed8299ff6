"""Least squares over tables of any size, from one aggregate of cross products.

The coefficients depend on the observations only through sums of products, so
the observations are read once, summed map-side, and never leave the executors.
What reaches the driver is one row of sums per group.  The sums are whole
numbers and are centred exactly, so that a factor with a large mean and a small
spread loses no digits.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


class Estimate(NamedTuple):
    factor: str
    coefficient: float | None
    standard_error: float | None


def cross_products(observations: DataFrame, columns: Sequence[str], group: str) -> DataFrame:
    """Per group: ``n``, the sum of each column, and the sum of each product of two.

    Columns hold whole numbers without NULLs; ``s_i`` belongs to the i-th column
    and ``p_i_j`` to the i-th and j-th, i not above j.
    """
    exact = lambda c: F.sum(c.cast("decimal(38,0)"))
    value = [F.col(c).cast("bigint") for c in columns]
    pairs = combinations_with_replacement(range(len(columns)), 2)
    return observations.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        *[exact(v).alias(f"s_{i}") for i, v in enumerate(value)],
        *[exact(value[i] * value[j]).alias(f"p_{i}_{j}") for i, j in pairs],
    )


def _centred(sums: list[Row], columns: int, flags: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Observations, means, and centred cross products of the columns and of a 0/1 factor for each of the last ``flags`` groups."""
    n = sum(r["n"] for r in sums)
    size = columns + flags
    total = [sum(int(r[f"s_{i}"]) for r in sums) for i in range(columns)]
    product = [[0] * size for _ in range(size)]
    for i, j in combinations_with_replacement(range(columns), 2):
        product[i][j] = product[j][i] = sum(int(r[f"p_{i}_{j}"]) for r in sums)
    for k, r in enumerate(sums[len(sums) - flags :], columns):
        total.append(r["n"])
        product[k][k] = r["n"]
        for i in range(columns):
            product[i][k] = product[k][i] = int(r[f"s_{i}"])
    spread = np.array([[(n * product[i][j] - total[i] * total[j]) / n for j in range(size)] for i in range(size)], float)
    return n, np.array([t / n for t in total]), spread


def least_squares(observations: DataFrame, outcome: str, factors: Sequence[str], group: str) -> list[Estimate]:
    """Ordinary least squares of ``outcome`` on an intercept, ``factors`` and one 0/1 factor per ``group`` but the first.

    Groups are text without NULLs, in binary order, and must be few: each is a
    factor.  Standard errors assume equal error variance; they are None without
    degrees of freedom, and so is everything without observations.  Factors that
    others determine share their effect in the smallest way.
    """
    sums = sorted(cross_products(observations, [outcome, *factors], group).collect(), key=lambda r: r[group])
    names = ["intercept", *factors, *[f"{group}: {r[group]}" for r in sums[1:]]]
    if not sums:
        return [Estimate(name, None, None) for name in names]
    n, mean, spread = _centred(sums, 1 + len(factors), len(sums) - 1)
    scale = np.sqrt(np.diag(spread)[1:])
    scale[scale == 0] = 1
    inverse = np.linalg.pinv(spread[1:, 1:] / np.outer(scale, scale), rcond=1e-12, hermitian=True) / np.outer(scale, scale)
    slope = inverse @ spread[1:, 0]
    free = n - len(names)
    error = [None] * len(names)
    if free > 0:
        variance = max(0.0, spread[0, 0] - slope @ spread[1:, 0]) / free
        at = mean[1:]
        error = np.sqrt(variance * np.array([1 / n + at @ inverse @ at, *np.diag(inverse)])).tolist()
    return [Estimate(*row) for row in zip(names, [float(mean[0] - slope @ mean[1:]), *slope.tolist()], error)]
