"""Mini-batch k-means (Sculley, 2010) with distributed assignment and per-cluster sums.

Per batch: assign each row to its nearest centroid, sum rows per cluster in one aggregation, then move each
centroid to the weighted mean ``(w * c + sum x) / (w + m)`` and add ``m`` to its weight ``w``. Only k centroids and
k sums ever reach the driver. Ties in distance go to the lower cluster id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.operators.vectors import array_sum, as_list, squared_distance, with_params


@dataclass
class KMeansState:
    centroids: list[list[float]] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    batches: int = 0
    small_drift_run: int = 0
    stopped: bool = False


def nearest(x: Column, centroids: list[list[float]]) -> Column:
    """Index of the nearest centroid (squared Euclidean; ties to the lower index); centroids are columns c0, c1, ..."""
    best_d, best_i = None, None
    for i in range(len(centroids)):
        d = squared_distance(x, F.col(f"c{i}"))
        if best_d is None:
            best_d, best_i = d, F.lit(i)
        else:
            closer = d < best_d
            best_i = F.when(closer, F.lit(i)).otherwise(best_i)
            best_d = F.when(closer, d).otherwise(best_d)
    return best_i


def with_centroids(df: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """``df`` with the centroids as columns c0, c1, ... from a one-row broadcast table."""
    schema = ", ".join(f"c{i} array<double>" for i in range(len(centroids)))
    return with_params(df, {f"c{i}": [float(v) for v in c] for i, c in enumerate(centroids)}, schema)


def seed_centroids(batch: DataFrame, k: int, order: list[str]) -> list[list[float]]:
    """First centroid: the first row by ``order``; each next one: the row farthest from those chosen."""
    first = batch.orderBy(*order).select("x").first()
    centroids = [list(first["x"])]
    while len(centroids) < k:
        dist = None
        for i in range(len(centroids)):
            d = squared_distance(F.col("x"), F.col(f"c{i}"))
            dist = d if dist is None else F.least(dist, d)
        far = with_centroids(batch, centroids).orderBy(F.desc(dist), *order).select("x").first()
        centroids.append(list(far["x"]))
    return centroids


def update(state: KMeansState, batch: DataFrame, k: int = 2, order: list[str] | None = None) -> list[float]:
    """One mini-batch step; returns how far each centroid moved (Euclidean)."""
    if not state.centroids:
        state.centroids = seed_centroids(batch, k, order or [])
        state.weights = [0.0] * k
    rows = (with_centroids(batch, state.centroids).withColumn("cluster", nearest(F.col("x"), state.centroids))
            .groupBy("cluster").agg(F.count(F.lit(1)).alias("m"), array_sum(F.col("x")).alias("s")).collect())
    sums = {r["cluster"]: (r["m"], as_list(r["s"])) for r in rows}
    drifts = []
    for i, c in enumerate(state.centroids):
        m, s = sums.get(i, (0, None))
        if not m:
            drifts.append(0.0)
            continue
        w = state.weights[i]
        new = [(w * ci + si) / (w + m) for ci, si in zip(c, s)]
        drifts.append(math.sqrt(sum((a - b) ** 2 for a, b in zip(c, new))))
        state.centroids[i] = new
        state.weights[i] = w + m
    state.batches += 1
    return drifts


def assign(state: KMeansState, df: DataFrame) -> DataFrame:
    """``df`` with the index of the nearest centroid."""
    assigned = with_centroids(df, state.centroids).withColumn("cluster", nearest(F.col("x"), state.centroids))
    return assigned.drop(*[f"c{i}" for i in range(len(state.centroids))])
