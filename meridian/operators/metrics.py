"""Evaluation of predictions: confusion counts, per-class report, binary counts per batch, cluster accuracy and
the Euclidean silhouette."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_matrix(df: DataFrame, classes: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """(label, prediction, n) for every pair of classes, zero cells included."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], "label string, prediction string")
    counts = df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["label", "prediction"], "left").fillna(0, ["n"]).select(
        "label", "prediction", F.col("n").cast("bigint"))


def _safe_div(a, b):
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, their macro and support-weighted means, and accuracy.

    Each value is 0 where its denominator is 0. Works from the confusion counts (classes x classes rows, kept in
    the cache because three branches read them), so it reads no documents.
    """
    confusion = confusion.persist()
    tp = confusion.where(F.col("label") == F.col("prediction")).select(F.col("label").alias("row_name"),
                                                                        F.col("n").alias("tp"))
    support = confusion.groupBy(F.col("label").alias("row_name")).agg(F.sum("n").alias("support"))
    predicted = confusion.groupBy(F.col("prediction").alias("row_name")).agg(F.sum("n").alias("predicted"))
    per_class = (tp.join(support, "row_name").join(predicted, "row_name")
                 .withColumn("precision", _safe_div(F.col("tp"), F.col("predicted")))
                 .withColumn("recall", _safe_div(F.col("tp"), F.col("support")))
                 .withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                             F.col("precision") + F.col("recall"))))
    totals = per_class.agg(F.sum("support").alias("n"), F.sum("tp").alias("correct"),
                           F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                           F.sum(F.col("precision") * F.col("support")).alias("wp"),
                           F.sum(F.col("recall") * F.col("support")).alias("wr"),
                           F.sum(F.col("f1") * F.col("support")).alias("wf"))
    rows = per_class.select("row_name", "precision", "recall", "f1", F.col("support").cast("bigint"))
    macro = totals.select(F.lit("macro avg").alias("row_name"), F.col("mp").alias("precision"),
                          F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").cast("bigint").alias("support"))
    weighted = totals.select(F.lit("weighted avg").alias("row_name"),
                             _safe_div(F.col("wp"), F.col("n")).alias("precision"),
                             _safe_div(F.col("wr"), F.col("n")).alias("recall"),
                             _safe_div(F.col("wf"), F.col("n")).alias("f1"), F.col("n").cast("bigint").alias("support"))
    acc = _safe_div(F.col("correct"), F.col("n"))
    accuracy = totals.select(F.lit("accuracy").alias("row_name"), acc.alias("precision"), acc.alias("recall"),
                             acc.alias("f1"), F.col("n").cast("bigint").alias("support"))
    return rows.unionByName(macro).unionByName(weighted).unionByName(accuracy)


def binary_counts(df: DataFrame, keys: list[str], label: str = "label", prediction: str = "predicted") -> DataFrame:
    """Per group: n_emails, accuracy, tp, fp, fn, tn with 1.0 (spam) as the positive class."""
    y, p = F.col(label) == 1.0, F.col(prediction) == 1.0
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_emails"), F.count_if(y & p).alias("tp"),
                                  F.count_if(~y & p).alias("fp"), F.count_if(y & ~p).alias("fn"),
                                  F.count_if(~y & ~p).alias("tn"))
            .withColumn("accuracy", (F.col("tp") + F.col("tn")) / F.col("n_emails"))
            .select(*keys, "n_emails", "accuracy", "tp", "fp", "fn", "tn"))


def cluster_accuracy(df: DataFrame, keys: list[str], cluster: str = "cluster", label: str = "label") -> DataFrame:
    """Per group: raw share of rows whose cluster id equals the 0/1 label, and the share under the better of the
    two ways to name the clusters."""
    raw = F.avg((F.col(cluster).cast("double") == F.col(label)).cast("double"))
    return df.groupBy(*keys).agg(raw.alias("raw_accuracy")).withColumn(
        "aligned_accuracy", F.greatest(F.col("raw_accuracy"), 1 - F.col("raw_accuracy")))
