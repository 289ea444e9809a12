"""Text features in long form: one row per (document, feature) with a value.

Long form keeps every step a plain join or aggregation, so features of any vocabulary size stay distributed and
only per-feature aggregates (never documents) are ever small enough to broadcast.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.joins import bounded_broadcast

# Terms of a vocabulary small enough to ship to every task when weighting documents.
MAX_BROADCAST_TERMS = 2_000_000


def hashed_term_counts(df: DataFrame, keys: list[str], tokens_col: str, num_features: int) -> DataFrame:
    """(keys..., bucket, tf): how many tokens of each document fall in each hash bucket.

    Buckets are Spark ML's ``HashingTF`` buckets: the non-negative remainder of the 32-bit MurmurHash3 (seed 42)
    of the token's UTF-8 bytes. Only non-empty buckets are returned.
    """
    hasher = HashingTF(inputCol=tokens_col, outputCol="_tf", numFeatures=num_features)
    return (df.select(*keys, tokens_col)
            .transform(lambda d: hasher.transform(d))
            .select(*keys, F.posexplode(vector_to_array(F.col("_tf"))).alias("bucket", "tf"))
            .where(F.col("tf") > 0)
            .select(*keys, F.col("bucket").cast("int"), F.col("tf").cast("double")))


def idf_weights(features: DataFrame, docs: DataFrame, group_keys: list[str], feature: str,
                value: str = "tf") -> DataFrame:
    """``value * ln((n+1)/(df+1))`` per document and feature; n documents and df holders counted per group.

    ``docs`` has one row per document (documents without features count in n). ``group_keys`` empty means one
    group over all documents. This is Spark ML's ``IDF`` formula, fitted on each group on its own.
    """
    df = features.groupBy(*group_keys, feature).agg(F.count(F.lit(1)).alias("_df"))
    if group_keys:
        n = docs.groupBy(*group_keys).agg(F.count(F.lit(1)).alias("_n"))
        stats = df.join(n, group_keys, "inner")
    else:
        stats = df.withColumn("_n", F.lit(docs.count()))
    stats = stats.select(*group_keys, feature, F.log((F.col("_n") + 1) / (F.col("_df") + 1)).alias("_idf"))
    return (features.join(stats, [*group_keys, feature], "inner")
            .withColumn("weight", F.col(value) * F.col("_idf")).drop("_idf"))


def term_counts(df: DataFrame, keys: list[str], tokens_col: str) -> DataFrame:
    """(keys..., term, count) for every token of every document."""
    return (df.select(*keys, F.explode(tokens_col).alias("term"))
            .groupBy(*keys, "term").agg(F.count(F.lit(1)).cast("double").alias("count")))


def top_terms(counts: DataFrame, group_keys: list[str], doc_keys: list[str], k: int = 3,
              min_df: int = 2) -> DataFrame:
    """Per group, up to ``k`` terms found in at least ``min_df`` documents, by total count, ties to the smaller term.

    Returns (group_keys..., term, term_index).
    """
    totals = counts.groupBy(*group_keys, "term").agg(F.sum("count").alias("_total"),
                                                     F.count(F.lit(1)).alias("_docs"))
    ranked = Window.partitionBy(*group_keys).orderBy(F.desc("_total"), F.asc("term"))
    return (totals.where(F.col("_docs") >= min_df)
            .withColumn("term_index", (F.row_number().over(ranked) - 1).cast("int"))
            .where(F.col("term_index") < k).select(*group_keys, "term", "term_index"))


def vocabulary_tfidf(tokens: DataFrame, is_train, key: str = "message_id") -> DataFrame:
    """L2-normalised TF-IDF of every document over the vocabulary of the training documents.

    ``tokens`` has ``key`` (one row per document) and ``words``; ``is_train`` is a condition on its columns that
    marks training documents. With n training documents and df(t) of them holding term t,
    idf(t) = ln((1+n)/(1+df(t))) + 1; weight = count * idf, scaled to unit length per document.
    """
    tokens = tokens.withColumn("_train", is_train)
    n = tokens.where("_train").count()
    counts = (tokens.select(key, "_train", F.explode("words").alias("term"))
              .groupBy(key, "_train", "term").agg(F.count(F.lit(1)).cast("double").alias("count")))
    idf = (counts.where("_train").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
           .select("term", (F.log(F.lit(n + 1.0) / (F.col("df") + 1)) + 1).alias("idf")))
    raw = counts.join(bounded_broadcast(idf, MAX_BROADCAST_TERMS), "term", "inner").select(
        key, "term", (F.col("count") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("raw") / norm).alias("weight"))


def telltale_words(docs: DataFrame, words: str, is_spam) -> DataFrame:
    """(word, n_spam, n_ham, leans_to, chi2): how many documents of each class hold a word, the class in which a larger share
    does, and how clearly the word separates them (chi-square of the two-by-two table).

    ``leans_to`` is null if the shares are equal or a class is empty, ``chi2`` if a row or column of the table is empty.
    """
    docs = docs.select(F.array_distinct(words).alias("_words"), is_spam.alias("_spam"))
    spam, ham = (F.lit(n) for n in docs.agg(F.count_if("_spam"), F.count_if(~F.col("_spam"))).first())
    counts = docs.select(F.explode("_words").alias("word"), "_spam").groupBy("word").agg(
        F.count_if("_spam").alias("n_spam"), F.count_if(~F.col("_spam")).alias("n_ham"))
    a, b = F.col("n_spam").cast("double"), F.col("n_ham").cast("double")
    lead = F.when((spam > 0) & (ham > 0), a * ham - b * spam)
    margins = (a + b) * (spam + ham - a - b) * spam * ham
    return counts.select("word", "n_spam", "n_ham", F.when(lead > 0, "spam").when(lead < 0, "ham").alias("leans_to"),
                         F.try_divide((spam + ham) * lead * lead, margins).alias("chi2"))
