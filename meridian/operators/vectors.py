"""Dense feature arrays from long-form features, and sums of arrays across rows."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dense_features(docs: DataFrame, features: DataFrame, keys: list[str], feature: str, value: str,
                   size: int) -> DataFrame:
    """``docs`` with an array ``x`` of ``size`` values (feature i at position i, 0 where absent)."""
    packed = features.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(feature, value))).alias("_m"))
    x = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                    lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0)))
    return docs.join(packed, keys, "left").withColumn("x", x.cast("array<double>")).drop("_m")


def dot(x: Column, weights: Column) -> Column:
    """x . weights for two array columns."""
    return F.aggregate(F.zip_with(x, weights, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def squared_distance(x: Column, centre: Column) -> Column:
    """Squared Euclidean distance between two array columns."""
    return F.aggregate(F.zip_with(x, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)


def with_params(df: DataFrame, params: dict[str, object], schema: str) -> DataFrame:
    """``df`` with model parameters (model-sized values such as weight arrays) as constant columns.

    Each parameter is one literal of its declared type; generated code refers to such literals rather than
    spelling out their values, so every step of an iterative fit reuses the same compiled code.
    """
    types = dict(part.strip().split(" ", 1) for part in schema.split(","))
    return df.select("*", *[F.lit(v).cast(types[k]).alias(k) for k, v in params.items()])


def scaled(x: Column, factor: Column) -> Column:
    return F.transform(x, lambda v: v * factor)


def array_sum(values: Column) -> Column:
    """Aggregate: element-wise sum of equal-length double arrays across rows (as an ML vector)."""
    return Summarizer.sum(array_to_vector(values))


def as_list(vector) -> list[float]:
    return [float(v) for v in vector.toArray()] if vector is not None else []
