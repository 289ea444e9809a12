"""Naive Bayes as additive statistics.

A naive Bayes state is a sum over emails (per-class feature sums or presence counts, and class counts), so it is
built with one aggregation and grows batch by batch by adding the next batch's sums; the order of batches does not
matter. Models are tiny (classes x features) tables; scoring joins them to long-form features.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.joins import bounded_broadcast

CLASSES = ("ham", "spam")

# A model has one row per class and feature; this many rows may be shipped to every task when scoring.
MAX_MODEL_ROWS = 1_000_000


def class_name(label):
    """'spam' for label 1.0, else 'ham'."""
    return F.when(label == F.lit(1.0), F.lit("spam")).otherwise(F.lit("ham"))


def _classes(spark) -> DataFrame:
    return spark.createDataFrame([(c,) for c in CLASSES], "class string")


def class_counts(docs: DataFrame) -> DataFrame:
    """(class, class_count) for both classes, zero when a class has no document."""
    counts = docs.groupBy("class").agg(F.count(F.lit(1)).alias("class_count"))
    return _classes(docs.sparkSession).join(counts, "class", "left").fillna(0, ["class_count"])


def multinomial_sums(features: DataFrame, feature: str) -> DataFrame:
    """(class, feature, feature_sum) from long-form features (class, feature, x)."""
    return features.groupBy("class", feature).agg(F.sum("x").alias("feature_sum"))


def bernoulli_counts(features: DataFrame, feature: str) -> DataFrame:
    """(class, feature, n_present): documents of the class whose value is above zero."""
    return features.where(F.col("x") > 0).groupBy("class", feature).agg(F.count(F.lit(1)).alias("n_present"))


def _grid(counts: DataFrame, feature_ids: DataFrame) -> DataFrame:
    """Every class and feature, with the class count and the class's log prior (null for an empty class).

    The feature ids (as many as the model has features) are gathered and exploded onto each class row.
    """
    column = feature_ids.columns[0]
    ids = [r[0] for r in feature_ids.orderBy(column).collect()]
    n_all = F.sum("class_count").over(_all())
    priors = counts.withColumn("log_prior", F.when(F.col("class_count") > 0, F.log(F.col("class_count") / n_all)))
    id_type = feature_ids.schema[column].dataType.simpleString()
    return priors.withColumn(column, F.explode(F.lit(ids).cast(f"array<{id_type}>")))


def multinomial_model(sums: DataFrame, counts: DataFrame, feature_ids: DataFrame, feature: str,
                      alpha: float = 1e-4, n_features: int | None = None) -> DataFrame:
    """(class, feature, feature_sum, log_theta, class_count, log_prior) for every class and feature.

    theta = (S + alpha) / (sum of S over features + d * alpha), d the number of features (``n_features`` where the
    model has room for more than ``feature_ids`` lists); prior = share of documents.
    """
    d = n_features or feature_ids.count()
    grid = _grid(counts, feature_ids).join(sums, ["class", feature], "left").fillna(0.0, ["feature_sum"])
    total = F.sum("feature_sum").over(_per_class())
    return grid.select(
        "class", feature, "feature_sum",
        F.log((F.col("feature_sum") + alpha) / (total + d * alpha)).alias("log_theta"),
        "class_count", "log_prior")


def bernoulli_model(present: DataFrame, counts: DataFrame, feature_ids: DataFrame, feature: str,
                    alpha: float = 1e-5) -> DataFrame:
    """(class, feature, n_present, log_p, log_not_p, class_count, log_prior); p = (N + alpha)/(n_c + 2 alpha)."""
    grid = _grid(counts, feature_ids).join(present, ["class", feature], "left").fillna(0, ["n_present"])
    p = (F.col("n_present") + alpha) / (F.col("class_count") + 2 * alpha)
    not_p = (F.col("class_count") - F.col("n_present") + alpha) / (F.col("class_count") + 2 * alpha)
    return grid.select(
        "class", feature, F.col("n_present").cast("bigint"), F.log(p).alias("log_p"), F.log(not_p).alias("log_not_p"),
        "class_count", "log_prior")


def _per_class():
    return Window.partitionBy("class")


def _all():
    # Used over the per-class counts only: one row per class.
    return Window.partitionBy()


def multinomial_scores(model: DataFrame, docs: DataFrame, features: DataFrame, keys: list[str],
                       feature: str) -> DataFrame:
    """Per document: score_ham and score_spam = log prior + sum of x * log theta; prediction, ties to ham."""
    m = bounded_broadcast(model.select("class", feature, "log_theta"), MAX_MODEL_ROWS)
    sums = (features.select(*keys, feature, "x").join(m, feature, "inner")
            .groupBy(*keys).agg(
                F.sum(F.when(F.col("class") == "ham", F.col("x") * F.col("log_theta"))).alias("_h"),
                F.sum(F.when(F.col("class") == "spam", F.col("x") * F.col("log_theta"))).alias("_s")))
    return _with_priors(model, docs, sums, keys)


def bernoulli_scores(model: DataFrame, docs: DataFrame, features: DataFrame, keys: list[str],
                     feature: str) -> DataFrame:
    """Per document: log prior + sum over present features of log p + sum over absent ones of log(1 - p)."""
    m = bounded_broadcast(model.select("class", feature, (F.col("log_p") - F.col("log_not_p")).alias("delta")),
                          MAX_MODEL_ROWS)
    absent = {r["class"]: r["absent"] for r in
              model.groupBy("class").agg(F.sum("log_not_p").alias("absent")).collect()}
    sums = (features.where(F.col("x") > 0).select(*keys, feature).join(m, feature, "inner")
            .groupBy(*keys).agg(F.sum(F.when(F.col("class") == "ham", F.col("delta"))).alias("_h"),
                                F.sum(F.when(F.col("class") == "spam", F.col("delta"))).alias("_s")))
    sums = docs.select(*keys).join(sums, keys, "left").select(
        *keys, (F.coalesce(F.col("_h"), F.lit(0.0)) + F.lit(absent.get("ham"))).alias("_h"),
        (F.coalesce(F.col("_s"), F.lit(0.0)) + F.lit(absent.get("spam"))).alias("_s"))
    return _with_priors(model, docs, sums, keys)


def _with_priors(model: DataFrame, docs: DataFrame, sums: DataFrame, keys: list[str]) -> DataFrame:
    """Adds the class log priors (two numbers, read from the model) and picks the class.

    A class that training never saw has a score of minus infinity."""
    priors = {r["class"]: r["log_prior"] for r in model.select("class", "log_prior").distinct().collect()}
    ham, spam = (F.lit(float("-inf") if priors.get(c) is None else priors[c]) for c in ("ham", "spam"))
    scored = docs.join(sums, keys, "left").select(
        *docs.columns,
        (ham + F.coalesce(F.col("_h"), F.lit(0.0))).alias("score_ham"),
        (spam + F.coalesce(F.col("_s"), F.lit(0.0))).alias("score_spam"))
    return scored.withColumn("prediction", F.when(F.col("score_spam") > F.col("score_ham"), F.lit("spam"))
                             .otherwise(F.lit("ham")))


def totals_before(rows: DataFrame, keys: list[str], order: str, values: list[str], block: int = 1000) -> DataFrame:
    """``rows`` with each of ``values`` replaced by its sum over the rows of the same ``keys`` with a smaller ``order``.

    ``rows`` has each (keys, order) once. Sums are first taken over blocks of ``block`` order numbers, then within a block, so
    no task sorts all rows of a key.
    """
    rows = rows.withColumn("_block", F.floor(F.col(order) / block))
    earlier = lambda parts, by: Window.partitionBy(*parts).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, "_block").agg(*(F.sum(v).alias(f"_{v}") for v in values))
    sums = sums.select(*keys, "_block", *(F.sum(f"_{v}").over(earlier(keys or [F.lit(0)], "_block")).alias(f"_{v}") for v in values))
    within = rows.withColumns({v: F.sum(v).over(earlier([*keys, "_block"], order)) for v in values})
    return within.join(sums, [*keys, "_block"]).withColumns(
        {v: F.coalesce(v, F.lit(0)) + F.coalesce(f"_{v}", F.lit(0)) for v in values}).drop("_block", *(f"_{v}" for v in values))


def learning_curve(emails: DataFrame, features: DataFrame, n_features: int, alpha: float = 1e-4) -> DataFrame:
    """(line_id, emails_before, n_emails, n_correct, accuracy_so_far): each line's emails predicted by a multinomial model of
    all earlier lines.

    ``emails`` has (line_id, row_no, class), ``features`` (line_id, row_no, feature, x). The model before a line is a running
    total over lines in order of their ids, so when and in what portions the lines arrived makes no difference. The first
    line has no row.
    """
    spam, ham = F.col("class") == "spam", F.col("class") == "ham"
    x = features.join(emails.select("line_id", "row_no", "class"), ["line_id", "row_no"])
    by_class = [F.sum(F.when(c, F.col("x")).otherwise(0.0)).alias(name) for name, c in (("spam", spam), ("ham", ham))]
    words = totals_before(x.groupBy("line_id", "feature").agg(*by_class), ["feature"], "line_id", ["spam", "ham"])
    mass = x.groupBy("line_id").agg(*by_class)
    lines = emails.groupBy("line_id").agg(F.count_if(spam).alias("n_spam"), F.count_if(ham).alias("n_ham"))
    lines = totals_before(lines.join(mass, "line_id", "left").fillna(0.0, ["spam", "ham"]), [], "line_id", ["n_spam", "n_ham", "spam", "ham"])
    lines = lines.withColumnsRenamed({"spam": "all_spam", "ham": "all_ham"})
    evidence = (x.join(words, ["line_id", "feature"]).groupBy("line_id", "row_no").agg(
        F.sum(F.col("x") * (F.log(F.col("spam") + alpha) - F.log(F.col("ham") + alpha))).alias("words"), F.sum("x").alias("weight")))
    room = n_features * alpha
    lead = (F.log("n_spam") - F.log("n_ham") + F.coalesce("words", F.lit(0.0))
            - F.coalesce("weight", F.lit(0.0)) * (F.log(F.col("all_spam") + room) - F.log(F.col("all_ham") + room)))
    says_spam = (F.col("n_spam") > 0) & ((F.col("n_ham") == 0) | (lead >= 1e-9))
    judged = (emails.join(evidence, ["line_id", "row_no"], "left").join(lines, "line_id").where("n_spam + n_ham > 0")
              .groupBy("line_id", (F.col("n_spam") + F.col("n_ham")).alias("emails_before"))
              .agg(F.count(F.lit(1)).alias("n_emails"), F.count_if(says_spam == spam).alias("n_correct")))
    before = totals_before(judged.select("line_id", F.col("n_emails").alias("n"), F.col("n_correct").alias("c")), [], "line_id", ["n", "c"])
    return judged.join(before, "line_id").select(
        "line_id", "emails_before", "n_emails", "n_correct", ((F.col("c") + F.col("n_correct")) / (F.col("n") + F.col("n_emails"))).alias("accuracy_so_far"))


def cross_validate(docs: DataFrame, counts: DataFrame, key: str, alphas: list[float], folds: int, n_features: int) -> DataFrame:
    """(alpha, n_emails, n_correct, accuracy, best) of a multinomial model on TF-IDF for each smoothing ``alpha``.

    ``docs`` has (key, class, fold), ``counts`` (key, bucket, tf). Term counts, document frequencies and class counts are
    summed once per fold; a training set is the total minus one fold. Those sums (folds x features) make all models, and one
    pass over the documents scores them all. Ties go to ham, and of equally good alphas the smallest is best.
    """
    spam = F.col("class") == "spam"
    sizes = np.zeros((folds, 2))
    for fold, n_ham, n_spam in docs.groupBy("fold").agg(F.count_if(~spam), F.count_if(spam)).collect():
        sizes[fold] = n_ham, n_spam
    x = counts.join(docs, key)
    sums = np.zeros((folds, n_features, 3))
    for fold, bucket, *values in x.groupBy("fold", "bucket").agg(
            F.sum(F.when(spam, 0.0).otherwise(F.col("tf"))), F.sum(F.when(spam, F.col("tf")).otherwise(0.0)), F.count(F.lit(1))).collect():
        sums[fold, bucket] = values
    sizes, sums = sizes.sum(0) - sizes, sums.sum(0) - sums
    idf = np.log((sizes.sum(1)[:, None] + 1) / (sums[:, :, 2] + 1))
    mass = sums[:, :, :2] * idf[:, :, None]
    # How far each occurrence of a bucket leads towards spam, by fold, bucket and alpha.
    theta = [np.log((mass + a) / (mass.sum(1, keepdims=True) + n_features * a)) for a in alphas]
    lead = np.stack([(t[:, :, 1] - t[:, :, 0]) * idf for t in theta], axis=2)
    prior = [float("-inf") if not n_spam else float("inf") if not n_ham else float(np.log(n_spam / n_ham)) for n_ham, n_spam in sizes]
    spark = docs.sparkSession
    model = spark.createDataFrame([(f, b, lead[f, b].tolist()) for f in range(folds) for b in range(n_features)], "fold int, bucket int, lead array<double>")
    names = [f"lead_{i}" for i in range(len(alphas))]
    scores = x.join(F.broadcast(model), ["fold", "bucket"]).groupBy(key).agg(
        *(F.sum(F.col("tf") * F.get("lead", F.lit(i))).alias(name) for i, name in enumerate(names)))
    start = F.get(F.lit(prior).cast("array<double>"), F.col("fold"))
    right = [F.count_if((start + F.coalesce(name, F.lit(0.0)) >= 1e-9) == spam) for name in names]
    n, *correct = docs.join(scores, key, "left").agg(F.count(F.lit(1)), *right).first()
    best = max(range(len(alphas)), key=lambda i: (correct[i], -alphas[i]))
    return spark.createDataFrame([(a, n, c, c / n if n else None, i == best) for i, (a, c) in enumerate(zip(alphas, correct))],
                                 "alpha double, n_emails bigint, n_correct bigint, accuracy double, best boolean")
