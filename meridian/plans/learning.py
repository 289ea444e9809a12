"""Incremental learning jobs on the email feed: streaming trainers and scorers and their batch replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import kmeans as KM
from meridian.plans.mail import decoded_feed
from meridian.session import new_run_dir
from meridian.sources.tables import table_path
from meridian.streaming import jobs as J
from meridian.streaming import learners as L
from meridian.streaming import store
from meridian.streaming.feed import read_batches

KMEANS_METRICS_SCHEMA = "line_id bigint, n_emails bigint, raw_accuracy double, aligned_accuracy double, silhouette double"


def _feed_path(data_dir: str) -> str:
    return table_path(data_dir, "mail_stream")


def _train_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_feed(spark, data_dir).where(F.col("feed") == "train")


def _linear_rows(spark: SparkSession, states: dict, name: str) -> DataFrame:
    st = states[name]
    rows = [(name, i, float(w), st["steps"]) for i, w in enumerate(st["weights"] or [])]
    rows.append((name, None, float(st["intercept"]), st["steps"]))
    return spark.createDataFrame(rows, "model string, feature int, weight double, steps bigint")


def sgd_classifier_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights (one row per hash bucket, the intercept with a null feature) of the hinge-loss classifier."""
    states = L.train_classifiers(spark, _train_emails(spark, data_dir), L.new_classifiers("tfidf"))
    return _linear_rows(spark, states, "linear_classifier")


def sgd_regressor_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the squared-loss regressor on the 0/1 spam label."""
    states = L.train_classifiers(spark, _train_emails(spark, data_dir), L.new_classifiers("tfidf"))
    return _linear_rows(spark, states, "linear_regressor")


def minibatch_kmeans_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two centroids trained batch by batch over the whole training feed (no early stop)."""
    state, _ = L.train_kmeans(spark, _train_emails(spark, data_dir), None, patience=10 ** 9)
    return L.kmeans_frame(spark, state)


def centroid_drift_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training batch and centroid: the distance moved and the run of consecutive small-drift batches."""
    _, log = L.train_kmeans(spark, _train_emails(spark, data_dir), None)
    return spark.createDataFrame(log, L.DRIFT_SCHEMA)


def stream_train_classifiers(spark: SparkSession, data_dir: str, features: str = "tfidf") -> DataFrame:
    """Runs the streaming trainer over the feed; one row per stored model with its training counts."""
    root = new_run_dir(spark, "stream_train_classifiers")
    J.run_classifier_training(spark, _feed_path(data_dir), root, features)
    return L.classifier_summary(spark, L.load_classifiers(spark, f"{root}/models", features))


def stream_score_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on the training feed, then scores every test line with the four stored models."""
    root = new_run_dir(spark, "stream_score_classifiers")
    J.run_classifier_training(spark, _feed_path(data_dir), root)
    J.run_classifier_scoring(spark, _feed_path(data_dir), root)
    return read_batches(spark, f"{root}/metrics", L.METRICS_SCHEMA)


def stream_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests each training line on the classifier of all earlier lines, over the feed read as a stream."""
    root = new_run_dir(spark, "stream_learning_curve")
    J.run_feature_log(spark, _feed_path(data_dir), root)
    return J.learning_curve(spark, root)


def spam_share_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails and spam share per five minutes of send time, over the feed read as a stream."""
    root = new_run_dir(spark, "spam_share_by_window")
    J.run_spam_counts(spark, _feed_path(data_dir), root)
    return J.spam_share(spark, root)


def stream_train_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the streaming clustering trainer with its stop rule; the final centroids."""
    root = new_run_dir(spark, "stream_train_kmeans")
    J.run_kmeans_training(spark, _feed_path(data_dir), root)
    return L.kmeans_frame(spark, store.load(spark, f"{root}/models", "kmeans"))


def stream_score_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains the centroids on the stream, then scores every test line: accuracy and silhouette."""
    root = new_run_dir(spark, "stream_score_kmeans")
    J.run_kmeans_training(spark, _feed_path(data_dir), root)
    J.run_kmeans_scoring(spark, _feed_path(data_dir), root)
    return read_batches(spark, f"{root}/kmeans_metrics", KMEANS_METRICS_SCHEMA)


def sampled_cluster_silhouette(spark: SparkSession, data_dir: str, sample_size: int = 200) -> DataFrame:
    """Silhouette of the test emails under the trained centroids, estimated from a sample of rows."""
    state, _ = L.train_kmeans(spark, _train_emails(spark, data_dir), None)
    test = decoded_feed(spark, data_dir).where(F.col("feed") == "test")
    assigned = KM.assign(L._kmeans_state(state), L.kmeans_features(test))
    return L.sampled_silhouette(assigned, sample_size)
