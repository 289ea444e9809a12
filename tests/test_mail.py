import math

import pytest
from pyspark.sql import functions as F

from meridian.functions.text import ENGLISH_STOP_WORDS, remove_stop_words, whitespace_tokens
from meridian.operators import mail as M
from meridian.operators import naive_bayes
from meridian.operators import text_features as TF
from meridian.plans import mail as P
from meridian.plans import mail_sql as S
from tests.oracle import assert_same

CASES = [
    (P.email_null_counts, S.EMAIL_NULL_COUNTS),
    (P.clean_email_corpus, S.CLEAN_EMAIL_CORPUS),
    (P.email_train_test_split, S.EMAIL_TRAIN_TEST_SPLIT),
    (P.message_tokens, S.MESSAGE_TOKENS),
    (P.subject_words, S.SUBJECT_WORDS),
    (P.vocabulary_tfidf, S.VOCABULARY_TFIDF),
    (P.decode_email_stream, S.DECODE_EMAIL_STREAM),
    (P.email_batch_summary, S.EMAIL_BATCH_SUMMARY),
    (P.count_vector_features, S.COUNT_VECTOR_FEATURES),
    (P.multinomial_nb_count_vectors, S.MULTINOMIAL_NB_COUNT_VECTORS),
    (P.spam_telltale_words, S.SPAM_TELLTALE_WORDS),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_check_sql(spark, data_root, sf, query, sql):
    data_dir = f"{data_root}/{sf}"
    assert_same(query(spark, data_dir), data_dir, sql)


def test_stop_words_are_sparks(spark):
    from pyspark.ml.feature import StopWordsRemover
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_tokens_of_a_message(spark):
    df = spark.createDataFrame([("The  Cat\r\nsat, on ",), ("   ",), ("",), (" A",)], "m string")
    got = df.select(whitespace_tokens(F.col("m")).alias("w")).select("w", remove_stop_words(F.col("w")).alias("f"))
    rows = [(r.w, r.f) for r in got.collect()]
    assert rows[0] == (["the", "", "cat", "", "sat,", "on"], ["", "cat", "", "sat,"])
    assert rows[1] == ([], []) and rows[2] == ([], [])
    assert rows[3] == (["", "a"], [""])


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, for checking bucket numbers."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    rounded = len(data) & ~3
    for i in range(0, rounded, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    k = 0
    tail = data[rounded:]
    if len(tail) == 3:
        k ^= tail[2] << 16
    if len(tail) >= 2:
        k ^= tail[1] << 8
    if len(tail) >= 1:
        k ^= tail[0]
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_bucket_spot_values(spark):
    words = ["", "a", "cat", "free", "money", "über"]
    assert [murmur3_32(w.encode()) % 100 for w in words] == [72, 67, 51, 73, 3, 54]
    df = spark.createDataFrame([(i, [w]) for i, w in enumerate(words)], "id bigint, t array<string>")
    got = {r.id: r.bucket for r in TF.hashed_term_counts(df, ["id"], "t", 100).collect()}
    assert got == {0: 72, 1: 67, 2: 51, 3: 73, 4: 3, 5: 54}


def test_hashed_counts_match_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    tokens = {r.message_id: r.filtered for r in P.message_tokens(spark, data_dir).collect()}
    want = {}
    for mid, toks in tokens.items():
        for t in toks:
            key = (mid, murmur3_32(t.encode("utf-8")) % 100)
            want[key] = want.get(key, 0) + 1
    got = {(r.message_id, r.bucket): r.tf for r in P.hashed_term_frequencies(spark, data_dir).collect()}
    assert got == want


def test_split_share_and_stability(spark, data_root):
    a = {r.message_id: r.part for r in P.email_train_test_split(spark, f"{data_root}/sf0.01").collect()}
    share = sum(p == "test" for p in a.values()) / len(a)
    assert abs(share - 0.3) <= max(0.02, 4 * (0.21 / len(a)) ** 0.5)
    b = {r.message_id: r.part for r in
         M.split_train_test(P.clean_email_corpus(spark, f"{data_root}/sf0.01").repartition(7)).collect()}
    assert a == b


def test_line_tfidf_example(spark):
    # Three made-up emails in one line: "cat" in two of them weighs ln(4/3).
    emails = spark.createDataFrame([(1, 0, "cat dog"), (1, 1, "cat"), (1, 2, "dog dog bird")],
                                   "line_id bigint, row_no bigint, message string")
    w = P.line_tfidf(emails)
    from tests.test_mail import murmur3_32 as h
    cat = h(b"cat") % 100
    got = {r.row_no: r.weight for r in w.where(F.col("bucket") == cat).collect()}
    assert got == pytest.approx({0: 0.287682, 1: 0.287682}, abs=1e-6)


def test_envelope_decoding(spark):
    # Made-up feed lines: two envelopes reuse row numbers, one is cut off, one is empty.
    lines = spark.createDataFrame([
        (1, "train", '{"0": {"s": "Offer", "m": "FREE money", "c": "spam"}, "1": {"s": "Notes", "m": "x", "c": "Spam"}}'),
        (2, "train", '{"0": {"a": "Hi", "b": null, "c": "ham"}, "1": {"x": "Yo", "y": "Body", "z": "ham"}}'),
        (3, "test", '{"0": {"s": '), (4, "test", "{}"), (1, "train", '{"0": {"s": "Offer", "m": "FREE money", "c": "spam"}, "1": {"s": "Notes", "m": "x", "c": "Spam"}}'),
    ], "line_id bigint, feed string, envelope string")
    from meridian.streaming.feed import decode_feed, feed_summary
    emails = sorted((r.line_id, r.row_no, r.message, r.label) for r in decode_feed(lines).collect())
    assert emails == [(1, 0, "free money", 1.0), (1, 1, "x", 0.0), (2, 1, "body", 0.0)]
    summary = {r.line_id: (r.valid_json, r.n_entries, r.n_emails, r.n_dropped, r.n_spam)
               for r in feed_summary(lines).collect()}
    assert summary == {1: (True, 2, 2, 0, 1), 2: (True, 2, 1, 1, 0), 3: (False, 0, 0, 0, 0), 4: (True, 0, 0, 0, 0)}


def test_svm_quality_and_report(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    pred = P.svm_spam_classifier(spark, data_dir).collect()
    split = {r.message_id: r.part for r in P.email_train_test_split(spark, data_dir).collect()}
    assert {r.message_id for r in pred} == {m for m, p in split.items() if p == "test"}
    assert sum(r.label == r.prediction for r in pred) / len(pred) >= 0.9
    confusion, report = P.svm_evaluation(spark, data_dir)
    assert sum(r.n for r in confusion.collect()) == len(pred)
    acc = {r.row_name: r for r in report.collect()}["accuracy"]
    assert acc.precision == pytest.approx(sum(r.label == r.prediction for r in pred) / len(pred))


def test_svm_features_equal_vocabulary_tfidf(spark, data_root):
    from meridian.operators.svm import fit_tfidf
    data_dir = f"{data_root}/sf0.001"
    rows = P._clean_with_parts(spark, data_dir)
    model = fit_tfidf(rows.where(F.col("part") == "train"))
    vectors, vocab = model.transform(rows), model.stages[1].vocabulary
    got = {}
    for r in vectors.select("message_id", "features").collect():
        for i, v in zip(r.features.indices, r.features.values):
            got[(r.message_id, vocab[i])] = v
    want = {(r.message_id, r.term): r.weight for r in P.vocabulary_tfidf(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_naive_bayes_batch_matches_numpy(spark, data_root):
    import numpy as np
    data_dir = f"{data_root}/sf0.001"
    rows = {r.message_id: r for r in P._clean_with_parts(spark, data_dir).collect()}
    tokens = {r.message_id: r.filtered for r in P.message_tokens(spark, data_dir).collect()}
    ids = sorted(rows)
    tf = np.zeros((len(ids), 100))
    for i, m in enumerate(ids):
        for t in tokens[m]:
            tf[i, murmur3_32(t.encode("utf-8")) % 100] += 1
    train = np.array([rows[m].part == "train" for m in ids])
    spam = np.array([rows[m].spam_ham == "spam" for m in ids])
    n = train.sum()
    df = (tf[train] > 0).sum(axis=0)
    x = tf * np.log((n + 1) / (df + 1))
    scores = {}
    for c, mask in (("ham", ~spam), ("spam", spam)):
        s = x[train & mask].sum(axis=0)
        theta = (s + 1e-4) / (s.sum() + 100 * 1e-4)
        scores[c] = np.log((train & mask).sum() / n) + x @ np.log(theta)
    got = {r.message_id: r for r in P.nb_spam_classifier_batch(spark, data_dir).collect()}
    for i, m in enumerate(ids):
        if not train[i]:
            assert got[m].score_spam == pytest.approx(scores["spam"][i], rel=1e-9)
            assert got[m].score_ham == pytest.approx(scores["ham"][i], rel=1e-9)
            assert got[m].prediction == ("spam" if scores["spam"][i] > scores["ham"][i] else "ham")
    assert len(got) == int((~train).sum())


def test_decoding_stream_restart_neither_loses_nor_repeats(spark, data_root, scratch):
    from meridian.streaming.feed import EMAIL_SCHEMA, decode_feed, read_batches
    feed = spark.read.parquet(f"{data_root}/sf0.01/mail_stream.parquet")
    source = f"{scratch}/source"
    # The feed arrives in two files with a restart between them, then a line is sent again in a third file.
    parts = [feed.where(F.col("line_id") < 15), feed.where(F.col("line_id") >= 15),
             feed.where(F.col("line_id") == 3)]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{source}/part{i}")
        P.run_feed_decoding(spark, f"{source}/part*", f"{scratch}/out", max_files_per_trigger=1)
    got = read_batches(spark, f"{scratch}/out/emails", EMAIL_SCHEMA)
    cols = ["line_id", "row_no", "subject", "message", "class", "label"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == \
        sorted(tuple(r) for r in decode_feed(feed).select(*cols).collect())


def test_clean_corpus_job_reports_nulls_first(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    clean = P.run_clean_corpus_job(spark, f"{data_dir}/mail_corpus.parquet", f"{scratch}/out")
    nulls = {r.column_name: r.n_null for r in spark.read.parquet(f"{scratch}/out/null_counts").collect()}
    assert nulls == {r.column_name: r.n_null for r in P.email_null_counts(spark, data_dir).collect()}
    assert clean.count() == P.clean_email_corpus(spark, data_dir).count()
    assert {r.part for r in clean.select("part").distinct().collect()} <= {"train", "test"}


def test_split_share_of_ids_with_a_common_factor(spark):
    ids = spark.range(2000).select((F.col("id") * 2 ** 33).alias("message_id"))
    assert 0.26 < M.split_train_test(ids).where("part = 'test'").count() / 2000 < 0.34


def test_split_of_extreme_ids(spark):
    ids = spark.createDataFrame([(9223372036854775807,), (-9223372036854775808,), (0,), (-5,)], "message_id bigint")
    parts = [r.part for r in M.split_train_test(ids).collect()]
    assert set(parts) <= {"train", "test"} and len(parts) == 4


def test_svm_job_writes_its_outputs(spark, data_root, scratch):
    pred = P.run_svm_job(spark, f"{data_root}/sf0.001", f"{scratch}/out")
    confusion = spark.read.parquet(f"{scratch}/out/confusion").collect()
    assert sum(r.n for r in confusion) == pred.count()
    report = {r.row_name for r in spark.read.parquet(f"{scratch}/out/report").collect()}
    assert {"macro avg", "weighted avg", "accuracy"} <= report


def test_only_a_single_json_object_is_an_envelope(spark):
    # Lines made up for the test.
    good = ['{"0": {"a": "x"}}', "{}", ' {"0": {}} ']
    bad = ['{"0": {}} x', '{"0": {}}{"1": {}}', "{'0': {}}", '{"0": {}}, {"1": {}}', "", "[]", "null", '{"0"', None]
    lines = spark.createDataFrame([(x,) for x in good + bad], "envelope string")
    found = [r[0] for r in lines.select(M.envelope_entries(F.col("envelope")).isNotNull()).collect()]
    assert found == [True] * len(good) + [False] * len(bad)


def test_unicode_white_space_is_a_blank_subject(spark):
    rows = [(i, s, "m", "ham") for i, s in enumerate(["", "a", "   \n", "　", "\n"])]
    corpus = spark.createDataFrame(rows, "message_id long, subject string, message string, spam_ham string")
    assert sorted(r.message_id for r in M.clean_corpus(corpus).collect()) == [0, 1]


def test_a_class_without_training_emails_never_wins(spark):
    model = spark.createDataFrame([("spam", 1, -2.0, 0.0)], "class string, feature int, log_theta double, log_prior double")
    docs = spark.createDataFrame([(1,)], "doc long")
    words = spark.createDataFrame([(1, 1, 3.0)], "doc long, feature int, x double")
    scored = naive_bayes.multinomial_scores(model, docs, words, ["doc"], "feature").first()
    assert scored.prediction == "spam" and scored.score_ham == float("-inf")


def test_lines_before_the_vocabulary_count_as_empty(spark, scratch):
    # Feed lines made up for the test: only the second has words that two of its emails share.
    lines = [(1, "train", '{"0": {"s": "x", "m": "apple", "c": "ham"}}'),
             (2, "train", '{"0": {"s": "x", "m": "apple", "c": "ham"}, "1": {"s": "x", "m": "apple", "c": "spam"}}')]
    feed = spark.createDataFrame(lines, "line_id long, feed string, envelope string")
    feed.withColumn("sent_at", F.lit("2024-01-01").cast("timestamp_ntz")).write.parquet(f"{scratch}/mail_stream.parquet")
    rows = {r["class"]: r for r in P.multinomial_nb_count_vectors(spark, scratch).collect()}
    assert (rows["ham"].feature_sum, rows["ham"].class_count, rows["spam"].feature_sum) == (1.0, 2, 1.0)
    assert rows["ham"].log_theta == pytest.approx(math.log((1 + 1e-4) / (1 + 3e-4)))
