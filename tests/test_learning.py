import json
import math
import os

import pytest
from pyspark.sql import functions as F

from meridian.operators import kmeans as KM
from meridian.plans import learning as P
from meridian.plans import mail as MP
from meridian.streaming import jobs as J
from meridian.streaming import learners as L
from meridian.streaming import store
from meridian.streaming.feed import read_batches


def _rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in (r[c] for c in cols)) for r in df.collect())


def test_stream_naive_bayes_equals_batch_state(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    J.run_classifier_training(spark, f"{data_dir}/mail_stream.parquet", scratch)
    states = L.load_classifiers(spark, f"{scratch}/models", "tfidf")
    multi = L.nb_model_frame(spark, states["multinomial_nb"], "multinomial", 1e-4).withColumnRenamed("feature", "bucket")
    cols = ["class", "bucket", "feature_sum", "log_theta", "class_count", "log_prior"]
    assert _rows(multi, cols) == _rows(MP.multinomial_nb_incremental(spark, data_dir), cols)
    bern = L.nb_model_frame(spark, states["bernoulli_nb"], "bernoulli", 1e-5).withColumnRenamed("feature", "bucket")
    cols = ["class", "bucket", "n_present", "log_p", "log_not_p", "class_count", "log_prior"]
    assert _rows(bern, cols) == _rows(MP.bernoulli_nb_incremental(spark, data_dir), cols)


def test_restarted_stream_ends_in_the_same_state(spark, data_root, scratch):
    feed = spark.read.parquet(f"{data_root}/sf0.01/mail_stream.parquet")
    source = f"{scratch}/source"
    # The feed cut into three files that arrive one after another.
    for i, (lo, hi) in enumerate([(0, 12), (12, 24), (24, 10 ** 9)]):
        feed.where((F.col("line_id") >= lo) & (F.col("line_id") < hi)).coalesce(1).write.parquet(f"{source}/part{i}")
        J.run_classifier_training(spark, f"{source}/part*", f"{scratch}/stepwise", max_files_per_trigger=1)
    J.run_classifier_training(spark, f"{source}/part*", f"{scratch}/stepwise", max_files_per_trigger=1)
    J.run_classifier_training(spark, f"{data_root}/sf0.01/mail_stream.parquet", f"{scratch}/once")
    a = L.load_classifiers(spark, f"{scratch}/stepwise/models", "tfidf")
    b = L.load_classifiers(spark, f"{scratch}/once/models", "tfidf")
    for name in ("multinomial_nb", "bernoulli_nb"):
        assert a[name]["class_count"] == b[name]["class_count"]
        assert a[name]["batches_trained"] == b[name]["batches_trained"]
        for x, y in zip(a[name]["sums"], b[name]["sums"]):
            assert x == pytest.approx(y, rel=1e-9, abs=1e-9)


def test_text_feeds_count_equal_lines_and_resume(spark, scratch):
    """Made-up feeds: three files that arrive one after another, with a line that occurs three times and broken lines."""
    def line(*emails):
        return json.dumps({str(i): {"s": "hi", "m": text, "c": kind} for i, (text, kind) in enumerate(emails)})

    twice = line(("win cash now", "spam"), ("lunch at noon", "ham"))
    files = [[twice, twice, "{"], [line(("cheap cash prize", "spam"), ("see you at noon", "ham")), "", "{}"], [twice]]
    for feed in ("train", "test"):
        os.makedirs(f"{scratch}/{feed}")
    for i, lines in enumerate([*files, None]):
        if lines:
            for feed in ("train", "test"):
                with open(f"{scratch}/{feed}/{i}.txt", "w") as file:
                    file.write("\n".join(lines) + "\n")
        rows = {r.model: r for r in J.run_text_feeds(spark, f"{scratch}/train", f"{scratch}/test", f"{scratch}/run").collect()}
    assert set(rows) == set(L.CLASSIFIERS)
    for r in rows.values():
        assert (r.emails_trained, r.emails_scored, r.tp + r.fp + r.fn + r.tn) == (8, 8, 8)
        assert r.accuracy == (r.tp + r.tn) / 8
    once = L.load_classifiers(spark, f"{scratch}/run/models", "tfidf")["multinomial_nb"]
    J.run_classifier_training(spark, f"{scratch}/train", f"{scratch}/other", text=True)
    other = L.load_classifiers(spark, f"{scratch}/other/models", "tfidf")["multinomial_nb"]
    assert once["class_count"] == other["class_count"] == [4, 4] and once["batches_trained"] == other["batches_trained"] == 4
    assert [pytest.approx(row) for row in once["sums"]] == other["sums"]
    bad = [r.envelope for feed in ("quarantine", "quarantine_test") for r in read_batches(spark, f"{scratch}/run/{feed}", "envelope string").collect()]
    assert sorted(bad) == ["", "", "{", "{"]


def test_replayed_batch_does_not_train_twice(spark, scratch):
    store.save(spark, scratch, "m", 3, {"k": 1})
    store.save(spark, scratch, "m", 5, {"k": 2})
    assert store.load(spark, scratch, "m", below=5) == {"k": 1}
    assert store.load(spark, scratch, "m") == {"k": 2}


def test_linear_models_learn_separable_data(spark):
    from meridian.operators import linear as LIN
    rows = [(float(i % 2), [3.0 if i % 2 else 0.0, 0.0 if i % 2 else 3.0, 1.0]) for i in range(200)]
    df = spark.createDataFrame(rows, "label double, x array<double>")
    clf = LIN.LinearState(LIN.HINGE, 3, 1e-4)
    reg = LIN.LinearState(LIN.SQUARED, 3, 1e-5)
    LIN.train_batch([clf, reg], df, epochs=30)
    acc = LIN.predict(clf, df).agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert acc == 1.0
    scores = {r.label: r.s for r in LIN.predict(reg, df).groupBy("label").agg(F.avg("score").alias("s")).collect()}
    assert scores[1.0] > scores[0.0]


def test_gradient_works_out_each_margin_once_per_row(spark):
    from meridian.operators import linear as LIN
    df = spark.createDataFrame([(1.0, [1.0, 2.0]), (0.0, [3.0, 0.0])], "label double, x array<double>")
    states = [LIN.LinearState(LIN.HINGE, 2, 1e-4, [0.5, 0.5]), LIN.LinearState(LIN.SQUARED, 2, 1e-5, [1.0, 1.0])]
    sums = LIN.gradient_sums(states, df)
    assert [list(v.toArray()) if hasattr(v, "toArray") else v for v in sums.first()] == [[3.0, 0.0], 1.0, [11.0, 4.0], 5.0]
    assert sums._jdf.queryExecution().optimizedPlan().toString().lower().count("zip_with(") == 2


def test_kmeans_update_is_a_weighted_mean(spark):
    pts = spark.createDataFrame([(1, 0, [0.0, 0.0]), (1, 1, [10.0, 0.0]), (1, 2, [0.0, 1.0]), (1, 3, [10.0, 1.0])],
                                "line_id bigint, row_no bigint, x array<double>")
    st = KM.KMeansState()
    KM.update(st, pts, k=2, order=["line_id", "row_no"])
    assert sorted(st.centroids) == [[0.0, 0.5], [10.0, 0.5]]
    assert st.weights == [2.0, 2.0]
    drift = KM.update(st, pts.where("row_no < 2"), k=2)
    assert sorted(st.centroids) == [[0.0, 1 / 3], [10.0, 1 / 3]]
    assert drift == pytest.approx([1 / 6, 1 / 6])


def _silhouette(points, labels):
    total = 0.0
    for i, (p, c) in enumerate(zip(points, labels)):
        same = [math.dist(p, q) for j, (q, d) in enumerate(zip(points, labels)) if d == c and j != i]
        if not same:
            continue
        a = sum(same) / len(same)
        b = min(sum(math.dist(p, q) for q, d in zip(points, labels) if d == o) /
                sum(1 for d in labels if d == o) for o in set(labels) if o != c)
        total += (b - a) / max(a, b)
    return total / len(points)


def test_silhouettes_match_brute_force(spark):
    pts = [[0.0, 0.0], [0.0, 1.0], [1.0, 0.0], [5.0, 5.0], [6.0, 5.0], [9.0, 9.0]]
    labels = [0, 0, 0, 1, 1, 1]
    want = _silhouette(pts, labels)
    df = spark.createDataFrame([(7, i, p, c) for i, (p, c) in enumerate(zip(pts, labels))],
                               "line_id bigint, row_no bigint, x array<double>, cluster int")
    per_line = L.line_silhouette(df).first()["silhouette"]
    assert per_line == pytest.approx(want, abs=1e-12)
    sampled = L.sampled_silhouette(df, sample_size=100).first()
    assert sampled["silhouette"] == pytest.approx(want, abs=1e-12)
    assert sampled["n_sampled"] == 6
    one = df.withColumn("cluster", F.lit(0))
    assert L.line_silhouette(one).first()["silhouette"] is None


def test_kmeans_stream_stops_after_small_drift(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    J.run_kmeans_training(spark, f"{data_dir}/mail_stream.parquet", scratch, tol=10.0, patience=3, groups=8)
    state = store.load(spark, f"{scratch}/models", "kmeans")
    assert state["stopped"] and state["batches"] == 4
    from meridian.streaming.feed import read_batches
    log = read_batches(spark, f"{scratch}/drift", L.DRIFT_SCHEMA).orderBy("batch", "cluster").collect()
    assert [r.small_drift_run for r in log if r.cluster == 0] == [0, 1, 2, 3]


def test_scoring_queries_run(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    metrics = P.stream_score_classifiers(spark, data_dir).collect()
    assert {r.model for r in metrics} == set(L.CLASSIFIERS)
    assert all(r.tp + r.fp + r.fn + r.tn == r.n_emails for r in metrics)
    km = P.stream_score_kmeans(spark, data_dir).collect()
    assert all(0.5 <= r.aligned_accuracy <= 1.0 for r in km)


def test_newest_attempt_of_a_batch_replaces_the_older(spark, scratch):
    from meridian.attempts import attempt_folder
    from meridian.streaming.feed import read_batches
    schema = "line_id bigint, v string"
    spark.createDataFrame([(1, "first try")], schema).write.parquet(attempt_folder(f"{scratch}/out", 7))
    spark.createDataFrame([(1, "second try")], schema).write.parquet(attempt_folder(f"{scratch}/out", 7))
    spark.createDataFrame([(2, "other batch")], schema).write.parquet(attempt_folder(f"{scratch}/out", 8))
    rows = sorted(tuple(r) for r in read_batches(spark, f"{scratch}/out", schema).collect())
    assert rows == [(1, "second try"), (2, "other batch")]


def test_models_of_each_kind_of_features_are_kept_apart(spark, data_root, scratch):
    feed = f"{data_root}/sf0.001/mail_stream.parquet"
    for features in ("tfidf", "cv"):
        J.run_classifier_training(spark, feed, scratch, features)
    sizes = {f: len(L.load_classifiers(spark, f"{scratch}/models", f)["multinomial_nb"]["sums"][0]) for f in ("tfidf", "cv")}
    assert sizes == {"tfidf": 100, "cv": 3}


def test_repeated_queries_leave_no_cache(spark, data_root):
    from meridian.plans import accidents, climate
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    climate.city_above_mean_counts_all_countries(spark, f"{data_root}/sf0.001").count()
    accidents.accidents_per_state_city(spark, f"{data_root}/sf0.001").count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_classification_report_by_hand(spark):
    from meridian.operators import metrics as E
    # Nobody is predicted b, and no row is labelled c.
    pairs = [("a", "a")] * 3 + [("a", "c")] + [("b", "a")] * 2
    confusion = E.confusion_matrix(spark.createDataFrame(pairs, "label string, prediction string"), ["a", "b", "c"])
    assert {(r.label, r.prediction): r.n for r in confusion.collect()} == {
        ("a", "a"): 3, ("a", "b"): 0, ("a", "c"): 1, ("b", "a"): 2, ("b", "b"): 0, ("b", "c"): 0,
        ("c", "a"): 0, ("c", "b"): 0, ("c", "c"): 0}
    got = {r.row_name: tuple(r)[1:] for r in E.classification_report(confusion).collect()}
    want = {"a": (3 / 5, 3 / 4, 2 / 3, 4), "b": (0, 0, 0, 2), "c": (0, 0, 0, 0), "macro avg": (1 / 5, 1 / 4, 2 / 9, 6),
            "weighted avg": (2 / 5, 1 / 2, 4 / 9, 6), "accuracy": (1 / 2, 1 / 2, 1 / 2, 6)}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_cluster_accuracy_and_binary_counts_by_hand(spark):
    from meridian.operators import metrics as E
    rows = [(1, 1, 0.0), (1, 1, 0.0), (1, 0, 1.0), (1, 1, 1.0), (2, 0, 0.0)]
    df = spark.createDataFrame(rows, "line_id bigint, cluster int, label double")
    got = {r.line_id: (r.raw_accuracy, r.aligned_accuracy) for r in E.cluster_accuracy(df, ["line_id"]).collect()}
    assert got == {1: (0.25, 0.75), 2: (1.0, 1.0)}
    counts = E.binary_counts(df.withColumn("predicted", F.col("cluster").cast("double")), ["line_id"])
    assert {tuple(r) for r in counts.collect()} == {(1, 4, 0.25, 1, 2, 1, 0), (2, 1, 1.0, 0, 0, 0, 1)}


def test_clustering_steps_do_not_grow_with_the_feed(spark):
    emails = spark.range(400).selectExpr("id as line_id", "0L as row_no", "concat('word', id % 7, ' other') as message",
                                         "cast(id % 2 as double) as label")
    state, log = L.train_kmeans(spark, emails, None, patience=10 ** 9)
    assert state["batches"] == L.CLUSTER_GROUPS
    assert [row[0] for row in log if row[1] == 0] == list(range(L.CLUSTER_GROUPS))


def test_linear_models_pass_five_times_over_each_training_group(spark):
    emails = spark.range(40).selectExpr("id as line_id", "0L as row_no", "concat('word', id % 7, ' other') as message",
                                        "cast(id % 2 as double) as label")
    states = L.train_classifiers(spark, emails, L.new_classifiers("tfidf"))
    assert {states[name]["steps"] for name in ("linear_classifier", "linear_regressor")} == {5 * L.TRAINING_GROUPS}
