"""Results that depend on the order of lines, not on how they arrive, and models from sums per fold; recomputed one by one."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from meridian.plans import learning as P
from meridian.plans import mail as MP
from meridian.streaming import jobs as J


def classify(docs, weights, sums, counts, alpha):
    """Whether each document is predicted spam; ``weights`` gives (bucket, weight) by document, ``sums`` [ham, spam] by bucket."""
    totals = [sum(s[c] for s in sums.values()) for c in (0, 1)]
    for doc in docs:
        scores = [math.log(counts[c] / sum(counts)) + sum(x * math.log((sums.get(b, (0, 0))[c] + alpha) / (totals[c] + 100 * alpha)) for b, x in weights[doc])
                  if counts[c] else -math.inf for c in (0, 1)]
        yield doc, scores[1] > scores[0] and scores[1] - scores[0] >= 1e-9


def feed_in_parts(spark, feed, folder, parts):
    """The feed as several files, some lines sent again later."""
    for i in range(parts):
        feed.where((F.col("line_id") % parts == i) | (F.col("line_id") == 3)).coalesce(1).write.parquet(f"{folder}/part{i}")
    return f"{folder}/part*"


@pytest.fixture(scope="module")
def emails(spark, data_root):
    return MP.decoded_feed(spark, f"{data_root}/sf0.01").collect()


def test_learning_curve(spark, data_root, scratch, emails):
    folder = f"{data_root}/sf0.01"
    weights = defaultdict(list)
    for r in MP.batch_tfidf_features(spark, folder).collect():
        weights[r.line_id, r.row_no].append((r.bucket, r.weight))
    lines = defaultdict(dict)
    for r in emails:
        if r.feed == "train":
            lines[r.line_id][r.line_id, r.row_no] = r.label == 1
    want, sums, counts, right, seen = [], defaultdict(lambda: [0.0, 0.0]), [0, 0], 0, 0
    for line_id in sorted(lines):
        if sum(counts):
            correct = sum(spam == lines[line_id][doc] for doc, spam in classify(lines[line_id], weights, sums, counts, 1e-4))
            right, seen = right + correct, seen + len(lines[line_id])
            want.append((line_id, sum(counts), len(lines[line_id]), correct, pytest.approx(right / seen)))
        for doc, spam in lines[line_id].items():
            counts[spam] += 1
            for bucket, x in weights[doc]:
                sums[bucket][spam] += x
    assert sorted(tuple(r) for r in P.stream_learning_curve(spark, folder).collect()) == want
    source = feed_in_parts(spark, spark.read.parquet(f"{folder}/mail_stream.parquet"), f"{scratch}/feed", 3)
    for _ in range(2):  # the second run finds nothing new
        J.run_feature_log(spark, source, f"{scratch}/run", max_files_per_trigger=1)
    assert sorted(tuple(r) for r in J.learning_curve(spark, f"{scratch}/run").collect()) == want


def test_spam_share(spark, data_root, scratch, emails):
    feed = spark.read.parquet(f"{data_root}/sf0.01/mail_stream.parquet")
    sent = {r.line_id: r.sent_at for r in feed.collect()}
    want = defaultdict(lambda: [set(), 0, 0])
    for r in emails:
        at = sent[r.line_id]
        window = want[at - timedelta(minutes=at.minute % 5, seconds=at.second, microseconds=at.microsecond)]
        window[0].add(r.line_id)
        window[1] += 1
        window[2] += r.label == 1
    want = sorted((start, len(ids), n, spam, spam / n) for start, (ids, n, spam) in want.items())
    source = feed_in_parts(spark, feed, f"{scratch}/feed", 2)
    J.run_spam_counts(spark, source, f"{scratch}/run", max_files_per_trigger=1)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert sorted(tuple(r) for r in P.spam_share_by_window(spark, f"{data_root}/sf0.01").collect()) == want
        assert sorted(tuple(r) for r in J.spam_share(spark, f"{scratch}/run").collect()) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cross_validation(spark, data_root):
    folder = f"{data_root}/sf0.01"
    label = {r.message_id: r.spam_ham == "spam" for r in MP.clean_email_corpus(spark, folder).collect()}
    tf = defaultdict(list)
    for r in MP.hashed_term_frequencies(spark, folder).collect():
        tf[r.message_id].append((r.bucket, r.tf))
    want = Counter()
    for fold in range(5):
        train, test = [i for i in label if i % 5 != fold], [i for i in label if i % 5 == fold]
        df = Counter(b for i in train for b, _ in tf[i])
        weights = {i: [(b, n * math.log((len(train) + 1) / (df[b] + 1))) for b, n in tf[i]] for i in label}
        sums = defaultdict(lambda: [0.0, 0.0])
        for i in train:
            for b, x in weights[i]:
                sums[b][label[i]] += x
        counts = [sum(not label[i] for i in train), sum(label[i] for i in train)]
        for alpha in (1e-4, 1e-2, 1.0, 100.0):
            want[alpha] += sum(spam == label[i] for i, spam in classify(test, weights, sums, counts, alpha))
    best = max(want, key=lambda alpha: (want[alpha], -alpha))
    got = {r.alpha: tuple(r)[1:] for r in MP.tune_spam_classifier(spark, folder).collect()}
    assert got == {a: (len(label), n, pytest.approx(n / len(label)), a == best) for a, n in want.items()}
