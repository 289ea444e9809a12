"""Linear support-vector text classification with Spark ML.

Features are the vocabulary TF-IDF of :func:`meridian.operators.text_features.vocabulary_tfidf` built from ML
stages, so that they come as sparse vectors: word tokens, counts over the training vocabulary, IDF fitted on the
training rows plus one, and unit length. Classes are the label texts of the training rows as given; one linear SVM
per class against the rest (a single model would accept only two classes). The penalty ``1/n`` matches a
soft-margin SVM with C = 1 on n training rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, OneVsRest
from pyspark.ml.feature import (CountVectorizer, ElementwiseProduct, IDF, IndexToString, Normalizer,
                                RegexTokenizer, StringIndexer)
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.text import WORD_TOKEN

# Training rows that the model is fitted on at most (about; rows are chosen by hash). This bounds the vocabulary and the
# weights, which Spark ML keeps on the driver.
FIT_ROWS = 100_000


def fit_tfidf(train: DataFrame, text: str = "message") -> PipelineModel:
    """The steps from ``text`` to sparse, unit-length TF-IDF vectors ``features``, fitted on ``train``.

    The second step holds the vocabulary, which is every term of ``train``.
    """
    tokens = RegexTokenizer(inputCol=text, outputCol="_words", pattern=WORD_TOKEN, gaps=False, toLowercase=True)
    words = tokens.transform(train).select("_words")
    n_terms = words.select(F.explode("_words")).distinct().count()
    counts = CountVectorizer(inputCol="_words", outputCol="_tf", minDF=1.0, vocabSize=max(n_terms, 1)).fit(words)
    idf = IDF(inputCol="_tf", outputCol="_unused", minDocFreq=0).fit(counts.transform(words))
    smooth = ElementwiseProduct(inputCol="_tf", outputCol="_tfidf",
                                scalingVec=DenseVector([v + 1.0 for v in idf.idf.toArray()]))
    norm = Normalizer(inputCol="_tfidf", outputCol="features", p=2.0)
    return PipelineModel([tokens, counts, smooth, norm])


def bounded_rows(rows: DataFrame, about: int) -> DataFrame:
    """All ``rows``, or ``about`` so many chosen by a hash of their values where there are more."""
    n = rows.count()
    return rows if n <= about else rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(n)) < about)


def train_and_predict(train: DataFrame, test: DataFrame, label: str = "spam_ham", max_iter: int = 100,
                      fit_rows: int = FIT_ROWS) -> DataFrame:
    """Fits one-vs-rest linear SVMs on at most about ``fit_rows`` rows of ``train`` and returns every row of ``test``
    with ``prediction`` (a training class)."""
    train = bounded_rows(train, fit_rows)
    vectors = fit_tfidf(train)
    train_x = vectors.transform(train)
    indexer = StringIndexer(inputCol=label, outputCol="_label").fit(train)
    svm = LinearSVC(featuresCol="features", labelCol="_label", regParam=1.0 / max(train.count(), 1),
                    standardization=False, maxIter=max_iter)
    model = OneVsRest(classifier=svm, featuresCol="features", labelCol="_label",
                      predictionCol="_prediction", parallelism=min(len(indexer.labels), 4)).fit(indexer.transform(train_x))
    back = IndexToString(inputCol="_prediction", outputCol="prediction", labels=indexer.labels)
    return back.transform(model.transform(vectors.transform(test))).select(*test.columns, "prediction")
