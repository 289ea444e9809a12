"""Per-batch learning on the email feed, shared by the streaming jobs and their batch replays.

The naive Bayes states are sums, so they end up the same however the feed is cut into micro-batches. The linear models
take their gradient steps on ``TRAINING_GROUPS`` equal ranges of line ids within each micro-batch, in order: the number of
steps does not grow with a micro-batch, and another cut of the feed gives other, similar weights. Clustering takes its
steps in the same way, on ``CLUSTER_GROUPS`` ranges.

Models kept per batch, each resumed from its stored state:

* ``multinomial_nb`` and ``bernoulli_nb``: additive class x feature sums and class counts;
* ``linear_classifier`` (hinge, L2 1e-4) and ``linear_regressor`` (squared loss, L2 1e-5): gradient steps;
* ``kmeans``: two centroids on 5-bucket TF-IDF with the small-drift stop rule.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.operators import kmeans as KM
from meridian.operators import linear as LIN
from meridian.operators import metrics as E
from meridian.operators import naive_bayes as NB
from meridian.operators import text_features as TF
from meridian.operators.vectors import dense_features
from meridian.plans.mail import COUNTED_WORDS, line_count_vectors, line_tfidf, tokens_of
from meridian.streaming import store

CLASSIFIERS = ("multinomial_nb", "bernoulli_nb", "linear_classifier", "linear_regressor")
METRICS_SCHEMA = ("line_id bigint, model string, n_emails bigint, accuracy double, tp bigint, fp bigint, fn bigint, "
                  "tn bigint")
NUM_BUCKETS = 100
KMEANS_BUCKETS = 5
# Ranges of line ids that the linear models step through within one micro-batch.
TRAINING_GROUPS = 4
# Ranges for clustering: more, as its stop rule needs several steps in a row.
CLUSTER_GROUPS = 8


def line_group(low: int | None, high: int | None, groups: int) -> Column:
    """Which of ``groups`` equal ranges between the smallest and the largest line id a row belongs to, from 0."""
    return F.floor((F.col("line_id") - F.lit(low)) * groups / F.lit((high or 0) - (low or 0) + 1))


def _new_classifier_state(model: str, features: str) -> dict:
    return {"model": model, "features": features, "batches_trained": 0, "emails_trained": 0, "spam_trained": 0,
            "class_count": [0, 0], "sums": None, "weights": None, "intercept": 0.0, "steps": 0, "vocab": None}


def featurize(emails: DataFrame, features: str, vocab: list[str] | None) -> tuple[DataFrame, int, list | None]:
    """Long-form features (line_id, row_no, feature, x) of decoded emails, the feature count and the vocabulary.

    ``tfidf``: 100 hash buckets weighted per line. ``cv``: counts of a three-word vocabulary, frozen on the first
    line (by id) that yields one; emails before that line have no features.
    """
    if features == "tfidf":
        w = line_tfidf(emails, NUM_BUCKETS).select("line_id", "row_no", F.col("bucket").alias("feature"),
                                                   F.col("weight").alias("x"))
        return w, NUM_BUCKETS, None
    first = None
    if not vocab:
        cv = line_count_vectors(emails)
        first = cv.agg(F.min("line_id")).first()[0]
        if first is not None:
            vocab = [r["term"] for r in cv.where(F.col("line_id") == first).select("term", "term_index")
                     .distinct().orderBy("term_index").collect()]
    if not vocab:
        empty = emails.sparkSession.createDataFrame([], "line_id bigint, row_no bigint, feature int, x double")
        return empty, COUNTED_WORDS, vocab
    terms = emails.sparkSession.createDataFrame([(t, i) for i, t in enumerate(vocab)], "term string, feature int")
    counts = TF.term_counts(tokens_of(emails.select("line_id", "row_no", "message")), ["line_id", "row_no"], "words")
    if first is not None:
        counts = counts.where(F.col("line_id") >= first)
    x = counts.join(F.broadcast(terms), "term", "inner").select("line_id", "row_no", "feature",
                                                                F.col("count").alias("x"))
    return x, COUNTED_WORDS, vocab


def train_classifiers(spark: SparkSession, emails: DataFrame, states: dict, features: str = "tfidf",
                      groups: int = TRAINING_GROUPS, epochs: int = 5) -> dict:
    """Updates the four classifier states with training emails (line_id, row_no, message, label)."""
    emails = emails.withColumn("class", NB.class_name(F.col("label")))
    emails = emails.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vocab = states["multinomial_nb"].get("vocab")
        x, size, vocab = featurize(emails, features, vocab)
        x = x.join(emails.select("line_id", "row_no", "class"), ["line_id", "row_no"])
        x = x.persist(StorageLevel.MEMORY_AND_DISK)
        per_class = {r["class"]: (r["n"], r["spam"]) for r in emails.groupBy("class").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1.0).alias("spam")).collect()}
        n_lines, low, high = emails.agg(F.countDistinct("line_id"), F.min("line_id"), F.max("line_id")).first()
        n_emails = sum(v[0] for v in per_class.values())
        n_spam = sum(v[1] for v in per_class.values())
        sums = {(r["class"], r["feature"]): (r["s"], r["p"]) for r in x.groupBy("class", "feature").agg(
            F.sum("x").alias("s"), F.count_if(F.col("x") > 0).alias("p")).collect()}
        for name in CLASSIFIERS:
            st = states[name]
            st["vocab"] = vocab
            st["batches_trained"] += n_lines
            st["emails_trained"] += n_emails
            st["spam_trained"] += n_spam
            st["class_count"] = [st["class_count"][i] + per_class.get(c, (0, 0))[0]
                                 for i, c in enumerate(NB.CLASSES)]
        for name, idx in (("multinomial_nb", 0), ("bernoulli_nb", 1)):
            st = states[name]
            old = st["sums"] or [[0.0] * size for _ in NB.CLASSES]
            st["sums"] = [[old[ci][f] + float(sums.get((c, f), (0.0, 0))[idx]) for f in range(size)]
                          for ci, c in enumerate(NB.CLASSES)]
        group = line_group(low, high, groups).alias("group")
        dense = dense_features(emails.select("line_id", "row_no", "label", group), x, ["line_id", "row_no"],
                               "feature", "x", size).persist(StorageLevel.MEMORY_AND_DISK)
        linear = {name: LIN.LinearState(kind, size, alpha, states[name]["weights"] or [], states[name]["intercept"],
                                        states[name]["steps"])
                  for name, kind, alpha in (("linear_classifier", LIN.HINGE, 1e-4),
                                            ("linear_regressor", LIN.SQUARED, 1e-5))}
        for (number,), stats in sorted(LIN.batch_stats(dense, ["group"]).items()):
            LIN.train_batch(list(linear.values()), dense.where(F.col("group") == number), epochs=epochs, stats=stats)
        for name, lin in linear.items():
            states[name].update(weights=lin.weights, intercept=lin.intercept, steps=lin.steps)
        dense.unpersist()
        x.unpersist()
        return states
    finally:
        emails.unpersist()


def new_classifiers(features: str) -> dict:
    return {name: _new_classifier_state(name, features) for name in CLASSIFIERS}


def load_classifiers(spark: SparkSession, root: str, features: str, below: int | None = None) -> dict:
    """The newest stored states of one kind of features; new states where none are stored."""
    return {name: store.load(spark, f"{root}/{features}", name, below) or new
            for name, new in new_classifiers(features).items()}


def save_classifiers(spark: SparkSession, root: str, version: int, states: dict) -> None:
    for name, st in states.items():
        store.save(spark, f"{root}/{st['features']}", name, version, st)


def classifier_summary(spark: SparkSession, states: dict) -> DataFrame:
    rows = [(n, s["features"], s["batches_trained"], s["emails_trained"], s["spam_trained"]) for n, s in states.items()]
    return spark.createDataFrame(rows, "model string, features string, batches_trained bigint, "
                                       "emails_trained bigint, spam_trained bigint")


def nb_model_frame(spark: SparkSession, state: dict, kind: str, alpha: float) -> DataFrame:
    """A stored naive Bayes state as the model table used for scoring."""
    size = len(state["sums"][0]) if state["sums"] else 0
    counts = spark.createDataFrame(list(zip(NB.CLASSES, state["class_count"])), "class string, class_count bigint")
    rows = [(c, f, float(state["sums"][ci][f])) for ci, c in enumerate(NB.CLASSES) for f in range(size)]
    ids = spark.createDataFrame([(f,) for f in range(size)], "feature int")
    if kind == "multinomial":
        sums = spark.createDataFrame(rows, "class string, feature int, feature_sum double")
        return NB.multinomial_model(sums, counts, ids, "feature", alpha)
    present = spark.createDataFrame([(c, f, int(v)) for c, f, v in rows], "class string, feature int, n_present bigint")
    return NB.bernoulli_model(present, counts, ids, "feature", alpha)


def score_classifiers(spark: SparkSession, emails: DataFrame, states: dict) -> DataFrame:
    """Per line and model: n_emails, accuracy and confusion counts; every line featurised on its own."""
    features = states["multinomial_nb"]["features"]
    x, size, _ = featurize(emails, features, states["multinomial_nb"].get("vocab"))
    docs = emails.select("line_id", "row_no", "label")
    results = []
    if states["multinomial_nb"]["sums"] is not None:
        for name, kind, alpha, scorer in (("multinomial_nb", "multinomial", 1e-4, NB.multinomial_scores),
                                          ("bernoulli_nb", "bernoulli", 1e-5, NB.bernoulli_scores)):
            model = nb_model_frame(spark, states[name], kind, alpha)
            scored = scorer(model, docs, x, ["line_id", "row_no"], "feature")
            results.append(scored.select("line_id", "label", F.lit(name).alias("model"),
                                         F.when(F.col("prediction") == "spam", 1.0).otherwise(0.0).alias("predicted")))
    dense = dense_features(docs, x, ["line_id", "row_no"], "feature", "x", size)
    for name, kind, alpha in (("linear_classifier", LIN.HINGE, 1e-4), ("linear_regressor", LIN.SQUARED, 1e-5)):
        st = states[name]
        lin = LIN.LinearState(kind, size, alpha, st["weights"] or [], st["intercept"], st["steps"])
        results.append(LIN.predict(lin, dense).select("line_id", "label", F.lit(name).alias("model"), "predicted"))
    scored = results[0]
    for r in results[1:]:
        scored = scored.unionByName(r)
    return E.binary_counts(scored, ["line_id", "model"])


# ---------------------------------------------------------------- k-means


def kmeans_features(emails: DataFrame) -> DataFrame:
    """(line_id, row_no, label, x): 5-bucket TF-IDF refitted per line, smoothed and scaled to unit length.

    With five buckets almost every email fills every bucket, so the plain per-line weight ln((n+1)/(df+1)) is 0
    nearly everywhere. The smoothed weight tf * (ln((n+1)/(df+1)) + 1), scaled to unit length, keeps the term
    distribution of each email, which is what the clustering compares.
    """
    w = line_tfidf(emails, KMEANS_BUCKETS)
    w = w.withColumn("weight", F.col("tf") * (F.col("weight") / F.col("tf") + 1.0))
    w = w.withColumn("weight", F.col("weight") / F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(
        Window.partitionBy("line_id", "row_no"))))
    return dense_features(emails.select("line_id", "row_no", "label"), w, ["line_id", "row_no"], "bucket", "weight",
                          KMEANS_BUCKETS)


def _kmeans_state(d: dict | None) -> KM.KMeansState:
    if not d:
        return KM.KMeansState()
    return KM.KMeansState(d["centroids"], d["weights"], d["batches"], d["small_drift_run"], d["stopped"])


def train_kmeans(spark: SparkSession, emails: DataFrame, state: dict | None, k: int = 2, tol: float = 0.01,
                 patience: int = 3, groups: int = CLUSTER_GROUPS) -> tuple[dict, list[tuple]]:
    """Mini-batch k-means over ``groups`` ranges of the training emails' line ids in order; returns the state and drift
    rows, whose ``batch`` counts the steps since training began.

    Stops after ``patience`` consecutive batches in which every centroid moved less than ``tol``; the first batch
    has no earlier centroids and so no drift. Once stopped, later batches are not trained on.
    """
    st = _kmeans_state(state)
    feats = kmeans_features(emails).persist(StorageLevel.MEMORY_AND_DISK)
    log = []
    try:
        group = line_group(*feats.agg(F.min("line_id"), F.max("line_id")).first(), groups)
        for g in sorted(r[0] for r in feats.select(group).distinct().collect()):
            if st.stopped:
                break
            first, b = not st.centroids, st.batches
            drifts = KM.update(st, feats.where(group == g), k=k, order=["line_id", "row_no"])
            if first:
                log.extend((b, i, None, 0) for i in range(k))
                continue
            st.small_drift_run = st.small_drift_run + 1 if all(d < tol for d in drifts) else 0
            log.extend((b, i, float(d), st.small_drift_run) for i, d in enumerate(drifts))
            if st.small_drift_run >= patience:
                st.stopped = True
    finally:
        feats.unpersist()
    return {"centroids": st.centroids, "weights": st.weights, "batches": st.batches,
            "small_drift_run": st.small_drift_run, "stopped": st.stopped}, log


DRIFT_SCHEMA = "batch bigint, cluster int, drift double, small_drift_run int"


def kmeans_frame(spark: SparkSession, state: dict) -> DataFrame:
    rows = [(i, [float(v) for v in c], float(w), state["batches"], state["stopped"])
            for i, (c, w) in enumerate(zip(state["centroids"], state["weights"]))]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>, weight double, batches_trained bigint, "
                                       "stopped boolean")


def line_silhouette(assigned: DataFrame, k: int = 2) -> DataFrame:
    """Per line, the mean Euclidean silhouette of its emails, computed within the line (null with one cluster).

    A line's emails arrived as one record, so gathering them back into one array is bounded by that record.
    """
    pts = assigned.groupBy("line_id").agg(F.collect_list(F.struct("x", "cluster")).alias("p"))

    def dist(a, b):
        return F.sqrt(F.aggregate(F.zip_with(a, b, lambda u, v: (u - v) * (u - v)), F.lit(0.0), lambda s, v: s + v))

    def score(p):
        same_n = F.size(F.filter(F.col("p"), lambda q: q["cluster"] == p["cluster"]))
        per_cluster = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda c: F.struct(
            c.alias("c"),
            F.aggregate(F.col("p"), F.lit(0.0), lambda s, q: s + F.when(q["cluster"] == c, dist(p["x"], q["x"]))
                        .otherwise(F.lit(0.0))).alias("sum"),
            F.size(F.filter(F.col("p"), lambda q: q["cluster"] == c)).alias("n")))
        a = F.aggregate(F.filter(per_cluster, lambda e: e["c"] == p["cluster"]), F.lit(0.0),
                        lambda s, e: s + e["sum"]) / (same_n - 1)
        others = F.filter(per_cluster, lambda e: (e["c"] != p["cluster"]) & (e["n"] > 0))
        b = F.array_min(F.transform(others, lambda e: e["sum"] / e["n"]))
        # Coincident points give a = b = 0, whose score is 0.
        return F.when(same_n <= 1, F.lit(0.0)).otherwise(F.coalesce(F.try_divide(b - a, F.greatest(a, b)),
                                                                     F.lit(0.0)))

    n_clusters = F.size(F.array_distinct(F.transform("p", lambda q: q["cluster"])))
    sil = F.aggregate(F.transform("p", score), F.lit(0.0), lambda s, v: s + F.coalesce(v, F.lit(0.0))) / F.size("p")
    return pts.select("line_id", F.when(n_clusters > 1, sil).alias("silhouette"))


def score_kmeans(spark: SparkSession, emails: DataFrame, state: dict) -> DataFrame:
    """Per test line: n_emails, raw and label-aligned accuracy of the cluster ids, and the silhouette."""
    assigned = KM.assign(_kmeans_state(state), kmeans_features(emails)).persist(StorageLevel.MEMORY_AND_DISK)
    acc = E.cluster_accuracy(assigned, ["line_id"])
    n = assigned.groupBy("line_id").agg(F.count(F.lit(1)).alias("n_emails"))
    return n.join(acc, "line_id").join(line_silhouette(assigned), "line_id", "left")


def sampled_silhouette(assigned: DataFrame, sample_size: int = 200, seed: int = 7) -> DataFrame:
    """Silhouette estimated on a deterministic sample of rows scored against every row.

    The sample (at most ``sample_size`` rows, chosen by a hash of the row key) is inlined into the plan; every row
    adds its distances to the sampled rows into per-cluster sums, so no pairs of rows are ever produced. One row:
    the estimate, the sample size and the number of rows.
    """
    keyed = assigned.withColumn("_h", F.xxhash64(F.lit(seed), "line_id", "row_no"))
    sample = keyed.orderBy("_h").limit(sample_size).select("x", "cluster").collect()
    total = assigned.count()
    spark = assigned.sparkSession
    schema = "silhouette double, n_sampled bigint, n_emails bigint"
    clusters = sorted({r["cluster"] for r in sample})
    if len(sample) == 0 or len(clusters) < 2:
        return spark.createDataFrame([(None, len(sample), total)], schema)
    pts = [[float(v) for v in r["x"]] for r in sample]
    dists = F.array(*[F.sqrt(F.aggregate(F.zip_with(F.col("x"), F.array(*[F.lit(v) for v in p]),
                                                    lambda u, v: (u - v) * (u - v)), F.lit(0.0), lambda s, v: s + v))
                      for p in pts])
    from meridian.operators.vectors import array_sum, as_list
    sums = {r["cluster"]: (r["n"], as_list(r["s"])) for r in assigned.select("cluster", dists.alias("d")).groupBy(
        "cluster").agg(F.count(F.lit(1)).alias("n"), array_sum(F.col("d")).alias("s")).collect()}
    scores = []
    for j, r in enumerate(sample):
        own = r["cluster"]
        n_own, s_own = sums[own]
        if n_own <= 1:
            scores.append(0.0)
            continue
        a = s_own[j] / (n_own - 1)
        b = min(s[j] / n for c, (n, s) in sums.items() if c != own and n > 0)
        scores.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return spark.createDataFrame([(sum(scores) / len(scores), len(sample), total)], schema)
