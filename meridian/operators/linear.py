"""Linear models trained incrementally with distributed gradient steps.

Each training batch runs a few full-batch (sub)gradient steps from the stored weights. A step is one aggregation
over the batch: every row adds its gradient term to an element-wise sum, and only the sum (one value per feature)
reaches the driver, where the weights are updated. Steps are scaled by ``1 + mean squared norm`` of the batch's
rows, which keeps them stable on unnormalised TF-IDF values.

* classifier: hinge loss with an L2 penalty and an intercept, labels -1/+1, spam when the margin is above 0;
* regressor: squared loss on the 0/1 label with an L2 penalty and an intercept, spam when the output is above 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.operators.vectors import array_sum, as_list, dot, scaled, with_params


@dataclass
class LinearState:
    """Weights, intercept and counters of a linear model."""

    kind: str
    size: int
    alpha: float
    weights: list[float] = field(default_factory=list)
    intercept: float = 0.0
    steps: int = 0

    def __post_init__(self):
        if not self.weights:
            self.weights = [0.0] * self.size


HINGE = "classifier"
SQUARED = "regressor"


def _residual(state: LinearState, margin, label):
    if state.kind == HINGE:
        y = F.when(label == 1.0, F.lit(1.0)).otherwise(F.lit(-1.0))
        # Subgradient of max(0, 1 - y m) with respect to m.
        return F.when(y * margin < 1.0, -y).otherwise(F.lit(0.0))
    return margin - label


def _param_schema(states: list[LinearState]) -> str:
    return ", ".join(f"w{i} array<double>, b{i} double" for i in range(len(states)))


def _params(states: list[LinearState]) -> dict:
    out = {}
    for i, st in enumerate(states):
        out[f"w{i}"] = [float(v) for v in st.weights]
        out[f"b{i}"] = float(st.intercept)
    return out


def batch_stats(df: DataFrame, keys: list[str]) -> dict:
    """Per batch: (rows, mean squared row norm), the inputs of the step sizes, for all batches in one pass."""
    rows = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                 F.avg(F.aggregate("x", F.lit(0.0), lambda acc, v: acc + v * v)).alias("sq")).collect()
    return {tuple(r[k] for k in keys): (r["n"], float(r["sq"] or 0.0)) for r in rows}


def gradient_sums(states: list[LinearState], batch: DataFrame) -> DataFrame:
    """One row: per model, the sums over the batch of residual times features (``g0``...) and of residuals (``r0``...).

    Margins and residuals are columns of their own: inside the sums, each would be worked out again for every feature.
    """
    models = range(len(states))
    rows = with_params(batch, _params(states), _param_schema(states)).select(
        "x", "label", *[(dot(F.col("x"), F.col(f"w{i}")) + F.col(f"b{i}")).alias(f"m{i}") for i in models])
    rows = rows.select("x", *[_residual(states[i], F.col(f"m{i}"), F.col("label")).alias(f"r{i}") for i in models])
    return rows.agg(*[a for i in models for a in (array_sum(scaled(F.col("x"), F.col(f"r{i}"))).alias(f"g{i}"),
                                                  F.sum(f"r{i}").alias(f"r{i}"))])


def train_batch(states: list[LinearState], batch: DataFrame, epochs: int = 5,
                stats: tuple[int, float] | None = None) -> list[LinearState]:
    """Updates every state in place from a batch with columns ``x`` (array<double>) and ``label``.

    All models take their step from the same aggregation pass, one pass per epoch; the current weights reach the
    executors as a one-row broadcast table. ``stats`` is the batch's (rows, mean squared norm) when known.
    """
    if stats is None:
        stats = next(iter(batch_stats(batch.withColumn("_all", F.lit(0)), ["_all"]).values()), (0, 0.0))
    n, sq = stats
    if not n:
        return states
    lipschitz = 1.0 + sq
    for _ in range(epochs):
        row = gradient_sums(states, batch).first()
        for i, state in enumerate(states):
            grad = as_list(row[f"g{i}"]) or [0.0] * state.size
            state.steps += 1
            if state.kind == SQUARED:
                eta = 1.0 / (lipschitz + state.alpha)
            else:
                eta = 1.0 / (math.sqrt(lipschitz) * math.sqrt(state.steps))
            state.weights = [w - eta * (g / n + state.alpha * w) for w, g in zip(state.weights, grad)]
            state.intercept -= eta * (float(row[f"r{i}"] or 0.0) / n)
    return states


def predict(state: LinearState, df: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Adds ``score`` (w.x + b) and ``predicted`` (1.0 when the score is above ``threshold``).

    The classifier's margin and the regressor's output are both compared with 0 by default.
    """
    scored = with_params(df, _params([state]), _param_schema([state]))
    scored = scored.withColumn("score", dot(F.col("x"), F.col("w0")) + F.col("b0")).drop("w0", "b0")
    return scored.withColumn("predicted", F.when(F.col("score") > threshold, F.lit(1.0)).otherwise(F.lit(0.0)))
