"""Email jobs over the labelled table ``mail_corpus`` and the feed ``mail_stream``.

Batch jobs clean and split the table, build token, hashed and vocabulary features, and train naive Bayes and a
linear support-vector classifier. Feed jobs decode the envelopes as a stream and build the per-line features and
the naive Bayes states the streaming trainers keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.text import remove_stop_words, space_pieces, whitespace_tokens, word_tokens
from meridian.operators import mail as M
from meridian.operators import metrics as E
from meridian.operators import naive_bayes as NB
from meridian.operators import text_features as TF
from meridian.session import new_run_dir, stored
from meridian.sources.mail_files import read_emails_csv
from meridian.sources.tables import read_table, table_path
from meridian.streaming import feed as FEED

NUM_BUCKETS = 100
# Words in the vocabulary of the count vectors.
COUNTED_WORDS = 3


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_corpus", M.CORPUS_COLUMNS)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_stream", ["line_id", "feed", "sent_at", "envelope"])


def email_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the email table."""
    return M.null_counts(_corpus(spark, data_dir), M.CORPUS_COLUMNS)


def clean_email_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails with every value present and a subject that is not white space only."""
    return M.clean_corpus(_corpus(spark, data_dir))


def run_clean_corpus_job(spark: SparkSession, corpus_path: str, out_dir: str) -> DataFrame:
    """Writes the null count of every column, then the cleaned emails with their train/test part."""
    corpus = spark.read.parquet(corpus_path).select(*M.CORPUS_COLUMNS)
    M.null_counts(corpus, M.CORPUS_COLUMNS).write.parquet(f"{out_dir}/null_counts")
    clean = M.clean_corpus(corpus).withColumn("part", M.split_part(F.col("message_id")))
    clean.write.parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")


def email_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 70/30 split of the clean emails by message id (seed 2)."""
    return M.split_train_test(clean_email_corpus(spark, data_dir))


def tokens_of(df: DataFrame, text: str = "message") -> DataFrame:
    words = whitespace_tokens(F.col(text))
    return df.where(F.col(text).isNotNull()).withColumn("words", words).withColumn(
        "filtered", remove_stop_words(F.col("words")))


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space tokens of every email body, with and without stop words."""
    return tokens_of(_corpus(spark, data_dir)).select("message_id", "words", "filtered")


def subject_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects cut at single spaces."""
    corpus = _corpus(spark, data_dir)
    return corpus.where(F.col("subject").isNotNull()).select("message_id",
                                                             space_pieces(F.col("subject")).alias("sub_words"))


def hashed_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each email's filtered tokens in 100 hash buckets."""
    return TF.hashed_term_counts(message_tokens(spark, data_dir), ["message_id"], "filtered", NUM_BUCKETS)


def _clean_with_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_email_corpus(spark, data_dir)
    return clean.withColumn("part", M.split_part(F.col("message_id")))


def vocabulary_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalised TF-IDF of the clean emails over the training vocabulary."""
    rows = _clean_with_parts(spark, data_dir)
    tokens = rows.select("message_id", "part", word_tokens(F.col("message")).alias("words"))
    return TF.vocabulary_tfidf(tokens, F.col("part") == "train")


def _batch_nb_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _clean_with_parts(spark, data_dir).withColumn(
        "class", F.when(F.col("spam_ham") == "spam", F.lit("spam")).otherwise(F.lit("ham")))
    tf = TF.hashed_term_counts(tokens_of(rows), ["message_id"], "filtered", NUM_BUCKETS)
    parts = rows.select("message_id", "part", "class")
    tf = tf.join(parts, "message_id", "inner")
    train = parts.where(F.col("part") == "train")
    n = train.count()
    df = (tf.where(F.col("part") == "train").groupBy("bucket").agg(F.count(F.lit(1)).alias("df")))
    x = tf.join(F.broadcast(df), "bucket", "left").select(
        "message_id", "part", "class", "bucket",
        (F.col("tf") * F.log(F.lit(n + 1.0) / (F.coalesce(F.col("df"), F.lit(0)) + 1))).alias("x"))
    buckets = spark.range(NUM_BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    model = NB.multinomial_model(NB.multinomial_sums(x.where(F.col("part") == "train"), "bucket"),
                                 NB.class_counts(train), buckets, "bucket", alpha=1e-4)
    test_docs = rows.where(F.col("part") == "test").select("message_id", F.col("class").alias("label"))
    return NB.multinomial_scores(model, test_docs, x.where(F.col("part") == "test"), ["message_id"], "bucket")


def nb_spam_classifier_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on hashed TF-IDF, trained on the training emails, scoring the held-out ones."""
    return _batch_nb_predictions(spark, data_dir).select("message_id", "label", "prediction", "score_spam",
                                                         "score_ham")


def nb_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the batch naive Bayes predictions."""
    return E.confusion_matrix(nb_spam_classifier_batch(spark, data_dir), list(NB.CLASSES))


def nb_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, their means and the accuracy of the batch naive Bayes."""
    return E.classification_report(nb_confusion_matrix(spark, data_dir))


def tune_spam_classifier(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """How often the batch naive Bayes is right for four smoothings, by cross-validation over all clean emails."""
    rows = clean_email_corpus(spark, data_dir).withColumn("class", NB.class_name(M.spam_label(F.col("spam_ham"))))
    docs = rows.select("message_id", "class", F.pmod("message_id", F.lit(folds)).cast("int").alias("fold"))
    counts = stored(TF.hashed_term_counts(tokens_of(rows), ["message_id"], "filtered", NUM_BUCKETS), "term-counts")
    return NB.cross_validate(docs, counts, "message_id", [1e-4, 1e-2, 1.0, 100.0], folds, NUM_BUCKETS)


def spam_telltale_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, the clean emails of each class that hold it and how clearly it separates spam from ham."""
    rows = clean_email_corpus(spark, data_dir).select(word_tokens(F.col("message")).alias("words"), "spam_ham")
    return TF.telltale_words(rows, "words", F.col("spam_ham") == "spam")


def svm_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the SVM on the held-out emails, for every pair of classes that occur."""
    predictions = stored(svm_spam_classifier(spark, data_dir), "svm-predictions")
    classes = predictions.select("label").union(predictions.select("prediction")).distinct().collect()
    return E.confusion_matrix(predictions, sorted(row[0] for row in classes))


def _svm_predictions(rows: DataFrame) -> DataFrame:
    from meridian.operators.svm import train_and_predict
    found = train_and_predict(rows.where(F.col("part") == "train"), rows.where(F.col("part") == "test"))
    return found.select("message_id", F.col("spam_ham").alias("label"), "prediction")


def svm_spam_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM on vocabulary TF-IDF, trained on the training emails, predicting the held-out emails."""
    return _svm_predictions(_clean_with_parts(spark, data_dir))


def svm_evaluation(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The SVM's confusion matrix (zero cells included) and its classification report with accuracy."""
    confusion = svm_confusion_matrix(spark, data_dir)
    return confusion, E.classification_report(confusion)


def run_svm_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Trains and scores the SVM and writes predictions, confusion matrix and report."""
    E.classification_report(_evaluate_svm(_clean_with_parts(spark, data_dir), out_dir)).write.parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/predictions")


def run_csv_spam_job(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """The SVM job on an email CSV: writes missing values per column, predictions and the confusion matrix to ``out_dir`` and
    returns the evaluation report on the held-out emails.

    An email's content alone decides whether it is held out, so repeated emails stay on one side.
    """
    emails = stored(read_emails_csv(spark, csv_path), "emails")
    M.null_counts(emails, ["subject", "message", "spam_ham"]).write.parquet(f"{out_dir}/null_counts")
    rows = M.clean_corpus(emails).withColumn("part", M.split_part(F.col("message_id")))
    confusion = _evaluate_svm(rows, out_dir)
    return E.classification_report(confusion)


def _evaluate_svm(rows: DataFrame, out_dir: str) -> DataFrame:
    """Trains and predicts, writes the predictions and the confusion matrix and returns the latter."""
    spark = rows.sparkSession
    _svm_predictions(rows).write.parquet(f"{out_dir}/predictions")
    saved = spark.read.parquet(f"{out_dir}/predictions")
    classes = saved.select("label").union(saved.select("prediction")).distinct().collect()
    E.confusion_matrix(saved, sorted(row[0] for row in classes)).write.parquet(f"{out_dir}/confusion")
    return spark.read.parquet(f"{out_dir}/confusion")


# ---------------------------------------------------------------- the email feed


def decoded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails of the feed decoded in batch form (the same rows as the stream's result)."""
    return FEED.decode_feed(_feed(spark, data_dir))


def run_feed_decoding(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None):
    """Decodes the feed as a stream into ``out_dir`` (emails, quarantine, summary); resumable."""
    return FEED.run_feed(spark, source, f"{out_dir}/_checkpoint", FEED.decoded_batch_writer(out_dir),
                         max_files_per_trigger=max_files_per_trigger)


def decode_email_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed read as a stream, decoded into one labelled row per email."""
    out = new_run_dir(spark, "decode_email_stream")
    run_feed_decoding(spark, table_path(data_dir, "mail_stream"), out)
    return FEED.read_batches(spark, f"{out}/emails", FEED.EMAIL_SCHEMA)


def email_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed line: valid JSON, entries, emails kept, dropped and spam."""
    out = new_run_dir(spark, "email_batch_summary")
    run_feed_decoding(spark, table_path(data_dir, "mail_stream"), out)
    return FEED.read_batches(spark, f"{out}/summary", FEED.SUMMARY_SCHEMA)


def line_tfidf(emails: DataFrame, num_features: int = NUM_BUCKETS) -> DataFrame:
    """(line_id, row_no, bucket, tf, weight): hashed TF-IDF refitted on every line."""
    tokens = tokens_of(emails.select("line_id", "row_no", "message"))
    tf = TF.hashed_term_counts(tokens, ["line_id", "row_no"], "filtered", num_features)
    return TF.idf_weights(tf, emails.select("line_id", "row_no"), ["line_id"], "bucket")


def batch_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line TF-IDF weights of the decoded emails, both feeds."""
    return line_tfidf(decoded_feed(spark, data_dir)).select("line_id", "row_no", "bucket", "weight")


def line_count_vectors(emails: DataFrame, k: int = COUNTED_WORDS, min_df: int = 2) -> DataFrame:
    """(line_id, row_no, term, term_index, count) over each line's own top-``k`` vocabulary."""
    tokens = tokens_of(emails.select("line_id", "row_no", "message"))
    counts = TF.term_counts(tokens, ["line_id", "row_no"], "words")
    vocab = TF.top_terms(counts, ["line_id"], ["row_no"], k=k, min_df=min_df)
    return counts.join(vocab, ["line_id", "term"], "inner").select("line_id", "row_no", "term", "term_index",
                                                                   "count")


def count_vector_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line counts of the line's three most frequent words found in at least two of its emails."""
    return line_count_vectors(decoded_feed(spark, data_dir))


def _train_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training emails, decoded once and written: every step of a model reads them again."""
    emails = decoded_feed(spark, data_dir).where(F.col("feed") == "train")
    return stored(emails.withColumn("class", NB.class_name(F.col("label"))).drop("subject"), "train-emails")


def _bucket_ids(spark: SparkSession) -> DataFrame:
    return spark.range(NUM_BUCKETS).select(F.col("id").cast("int").alias("bucket"))


def multinomial_nb_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes state over the whole training feed on per-line TF-IDF."""
    emails = _train_emails(spark, data_dir)
    x = line_tfidf(emails).join(emails.select("line_id", "row_no", "class"), ["line_id", "row_no"]).withColumnRenamed(
        "weight", "x")
    model = NB.multinomial_model(NB.multinomial_sums(x, "bucket"), NB.class_counts(emails), _bucket_ids(spark),
                                 "bucket", alpha=1e-4)
    return model


def bernoulli_nb_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bernoulli naive Bayes state over the whole training feed (a feature is present when its weight is > 0)."""
    emails = _train_emails(spark, data_dir)
    x = line_tfidf(emails).join(emails.select("line_id", "row_no", "class"), ["line_id", "row_no"]).withColumnRenamed(
        "weight", "x")
    return NB.bernoulli_model(NB.bernoulli_counts(x, "bucket"), NB.class_counts(emails), _bucket_ids(spark),
                              "bucket", alpha=1e-5)


def frozen_vocabulary(train_emails: DataFrame, k: int = COUNTED_WORDS) -> DataFrame:
    """(line_id, term, term_index) of the first training line (by line_id) whose count vocabulary is not empty."""
    vocab = TF.top_terms(TF.term_counts(tokens_of(train_emails.select("line_id", "row_no", "message")),
                                        ["line_id", "row_no"], "words"), ["line_id"], ["row_no"], k=k)
    first = vocab.agg(F.min("line_id").alias("line_id"))
    return vocab.join(first, "line_id", "inner").select("line_id", "term", "term_index")


def multinomial_nb_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes over the training feed with three-word count vectors.

    The vocabulary is that of the first line that yields one; emails of earlier lines count as documents without words.
    """
    emails = _train_emails(spark, data_dir)
    frozen = stored(frozen_vocabulary(emails), "frozen-vocabulary")
    vocab = F.broadcast(frozen.withColumnRenamed("line_id", "first_line"))
    counts = TF.term_counts(tokens_of(emails.select("line_id", "row_no", "message")), ["line_id", "row_no"], "words")
    x = (counts.join(vocab, "term", "inner").where("line_id >= first_line").join(emails.select("line_id", "row_no", "class"), ["line_id", "row_no"])
         .select("class", "term_index", F.col("count").alias("x")))
    model = NB.multinomial_model(NB.multinomial_sums(x, "term_index"), NB.class_counts(emails),
                                 frozen.select("term_index"), "term_index", alpha=1e-4, n_features=COUNTED_WORDS)
    return model.join(vocab, "term_index", "inner").select("class", "term_index", "term", "feature_sum", "log_theta",
                                                           "class_count", "log_prior")
