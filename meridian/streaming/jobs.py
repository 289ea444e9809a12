"""Streaming jobs on the email feed: train and score the classifiers, train and score the clustering.

Every job reads the feed with :func:`meridian.streaming.feed.run_feed`, from Parquet files or, with ``text=True``, from plain
text lines (files or a socket) that all belong to the feed the job reads. It handles each non-empty micro-batch in
``foreachBatch``. Trainers resume their models from the newest stored version below the batch id
and store a new version under it, so a restarted query neither loses nor repeats training. Scorers write their
metrics to a new attempt folder per batch id; readers take the newest complete attempt, so a replayed batch
replaces its rows rather than duplicating them.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.attempts import attempt_folder
from meridian.operators import mail as M
from meridian.operators import naive_bayes as NB
from meridian.streaming import learners as L
from meridian.streaming import store
from meridian.streaming.feed import EMAIL_COLUMNS, read_batches, run_feed


def _emails(lines: DataFrame, feed: str) -> DataFrame:
    entries = M.decode_envelopes(lines.where(F.col("feed") == feed).select("line_id", "feed", "envelope"))
    return M.complete_emails(entries).select(*EMAIL_COLUMNS)


def _quarantine(lines: DataFrame, folder: str, batch_id: int) -> None:
    bad = lines.where(M.envelope_entries(F.col("envelope")).isNull()).select("line_id", "feed", "envelope")
    bad.write.parquet(attempt_folder(folder, batch_id))


def run_classifier_training(spark: SparkSession, source: str, root: str, features: str = "tfidf",
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            groups: int = L.TRAINING_GROUPS, text: bool = False):
    """Trains the four classifiers on the training lines of the feed; models live in ``root/models``, those of each kind
    of features (``tfidf`` or ``cv``) apart, with their own progress through the feed."""
    models = f"{root}/models"

    def handle(lines: DataFrame, batch_id: int) -> None:
        _quarantine(lines, f"{root}/quarantine", batch_id)
        emails = _emails(lines, "train")
        if emails.isEmpty():
            return
        states = L.load_classifiers(spark, models, features, below=batch_id)
        states = L.train_classifiers(spark, emails, states, features, groups=groups)
        L.save_classifiers(spark, models, batch_id, states)

    return run_feed(spark, source, f"{root}/_checkpoint_train_{features}", handle, max_files_per_trigger, available_now,
                    text_feed="train" if text else None)


def run_classifier_scoring(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True, features: str = "tfidf", text: bool = False):
    """Scores the stored classifiers on every test line; metrics per batch in ``root/metrics``.

    Text lines that are no JSON object go to ``root/quarantine_test``; those of a Parquet feed are set aside in training."""
    states = L.load_classifiers(spark, f"{root}/models", features)

    def handle(lines: DataFrame, batch_id: int) -> None:
        if text:
            _quarantine(lines, f"{root}/quarantine_test", batch_id)
        emails = _emails(lines, "test")
        if emails.isEmpty():
            return
        L.score_classifiers(spark, emails, states).write.parquet(attempt_folder(f"{root}/metrics", batch_id))

    return run_feed(spark, source, f"{root}/_checkpoint_score", handle, max_files_per_trigger, available_now,
                    text_feed="test" if text else None)


def run_text_feeds(spark: SparkSession, train_source: str, test_source: str, root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Trains the classifiers on one stream of plain text lines, then scores them on another.

    One row per model: emails trained and scored, confusion counts with spam as the positive class, and the accuracy, null
    if nothing was scored. Calling it again with the same ``root`` goes on after the last finished micro-batch.
    """
    run_classifier_training(spark, train_source, root, max_files_per_trigger=max_files_per_trigger, text=True)
    run_classifier_scoring(spark, test_source, root, max_files_per_trigger=max_files_per_trigger, text=True)
    trained = L.classifier_summary(spark, L.load_classifiers(spark, f"{root}/models", "tfidf")).select("model", "emails_trained")
    counts = {name: F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("n_emails", "tp", "fp", "fn", "tn")}
    scored = trained.join(read_batches(spark, f"{root}/metrics", L.METRICS_SCHEMA), "model", "left").groupBy(
        "model", "emails_trained").agg(*counts.values())
    return scored.withColumnRenamed("n_emails", "emails_scored").withColumn(
        "accuracy", F.try_divide(F.col("tp") + F.col("tn"), F.col("emails_scored")))


def run_kmeans_training(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True, processing_time: str = "5 seconds", tol: float = 0.01,
                        patience: int = 3, groups: int = L.CLUSTER_GROUPS, text: bool = False):
    """Trains the two centroids until the small-drift rule holds; the first batch after that stops the query."""
    stop = threading.Event()

    def handle(lines: DataFrame, batch_id: int) -> None:
        state = store.load(spark, f"{root}/models", "kmeans", below=batch_id)
        if state and state["stopped"]:
            stop.set()
            return
        emails = _emails(lines, "train")
        if emails.isEmpty():
            return
        state, log = L.train_kmeans(spark, emails, state, tol=tol, patience=patience, groups=groups)
        store.save(spark, f"{root}/models", "kmeans", batch_id, state)
        spark.createDataFrame(log, L.DRIFT_SCHEMA).write.parquet(attempt_folder(f"{root}/drift", batch_id))

    query = run_feed(spark, source, f"{root}/_checkpoint_kmeans", handle, max_files_per_trigger, available_now,
                     processing_time, "train" if text else None)
    if not available_now:
        while query.isActive and not stop.wait(1.0):
            pass
        query.stop()
    return query


def run_kmeans_scoring(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True, text: bool = False):
    """Assigns test emails to the stored centroids; per-line accuracy and silhouette in ``root/kmeans_metrics``."""
    state = store.load(spark, f"{root}/models", "kmeans")

    def handle(lines: DataFrame, batch_id: int) -> None:
        emails = _emails(lines, "test")
        if emails.isEmpty() or not state:
            return
        L.score_kmeans(spark, emails, state).write.parquet(attempt_folder(f"{root}/kmeans_metrics", batch_id))

    return run_feed(spark, source, f"{root}/_checkpoint_kmeans_score", handle, max_files_per_trigger, available_now,
                    text_feed="test" if text else None)


def run_spam_counts(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                    available_now: bool = True):
    """Counts the emails and spam of every feed line, with its send time, into ``root/counts``."""
    def handle(lines: DataFrame, batch_id: int) -> None:
        emails = M.complete_emails(M.decode_envelopes(lines.select("line_id", "sent_at", "envelope")))
        (emails.groupBy("line_id", "sent_at").agg(F.count(F.lit(1)).alias("n_emails"), F.count_if(F.col("label") == 1.0).alias("n_spam"))
         .write.parquet(attempt_folder(f"{root}/counts", batch_id)))

    return run_feed(spark, source, f"{root}/_checkpoint_counts", handle, max_files_per_trigger, available_now)


def spam_share(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    """(window_start, n_lines, n_emails, n_spam, spam_share) of all lines that :func:`run_spam_counts` has counted so far.

    Windows are added up when they are read, from counts kept per line. A line that arrives late, however late, therefore
    still counts in the window of its send time, and the stream needs no watermark.
    """
    counts = read_batches(spark, f"{root}/counts", "line_id bigint, sent_at timestamp_ntz, n_emails bigint, n_spam bigint")
    return counts.groupBy(F.window("sent_at", f"{minutes} minutes")["start"].alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("n_emails").alias("n_emails"), F.sum("n_spam").alias("n_spam")).withColumn(
        "spam_share", F.col("n_spam") / F.col("n_emails"))


def run_feature_log(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                    available_now: bool = True):
    """Writes the class and the TF-IDF features of every training email into ``root/classes`` and ``root/features``."""
    def handle(lines: DataFrame, batch_id: int) -> None:
        emails = _emails(lines, "train").persist()
        try:
            emails.select("line_id", "row_no", NB.class_name(F.col("label")).alias("class")).write.parquet(
                attempt_folder(f"{root}/classes", batch_id))
            L.featurize(emails, "tfidf", None)[0].write.parquet(attempt_folder(f"{root}/features", batch_id))
        finally:
            emails.unpersist()

    return run_feed(spark, source, f"{root}/_checkpoint_features", handle, max_files_per_trigger, available_now)


def learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """How well a classifier of all earlier lines predicts each line that :func:`run_feature_log` has written so far."""
    emails = read_batches(spark, f"{root}/classes", "line_id bigint, row_no bigint, class string")
    features = read_batches(spark, f"{root}/features", "line_id bigint, row_no bigint, feature int, x double")
    return NB.learning_curve(emails, features, L.NUM_BUCKETS)
