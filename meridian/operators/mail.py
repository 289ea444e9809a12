"""Emails: cleaning the labelled table, splitting it, and decoding the JSON envelopes of the email feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.parsing import WHITE_SPACE

CORPUS_COLUMNS = ["message_id", "subject", "message", "spam_ham", "sent_date"]


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column with its number of nulls, from a single aggregation pass."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in columns])
    return row.select(F.inline(pairs))


def clean_corpus(corpus: DataFrame, blank_col: str = "subject") -> DataFrame:
    """Rows with subject, message and label present and a ``blank_col`` that is not white space only.

    An empty ``blank_col`` stays; one made only of Unicode white space is dropped.
    """
    blank = F.col(blank_col).rlike(r"(?U)^[\s\x1c-\x1f]+\z")
    return (corpus.where(F.col("subject").isNotNull() & F.col("message").isNotNull()
                         & F.col("spam_ham").isNotNull() & ~blank)
            .select("message_id", "subject", "message", "spam_ham"))


def split_part(key, seed: int = 2, test_size: float = 0.3):
    """'test' or 'train' from the key and the seed alone.

    The first 32 bits of the MD5 digest of ``key:seed`` are read as a fraction of 1; fractions below ``test_size`` go
    to test. No other row and no partitioning affects a row's part, whatever pattern the keys follow.
    """
    digest = F.md5(F.concat_ws(":", key.cast("string"), F.lit(str(seed))).cast("binary"))
    fraction = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(2.0 ** 32)
    return F.when(fraction < test_size, F.lit("test")).otherwise(F.lit("train"))


def split_train_test(clean: DataFrame, key: str = "message_id", seed: int = 2, test_size: float = 0.3) -> DataFrame:
    """(key, part) for every row; reproducible across reruns and partitionings."""
    return clean.select(key, split_part(F.col(key).cast("bigint"), seed, test_size).alias("part"))


def spam_label(cls):
    """1.0 when the class is exactly ``spam``, else 0.0."""
    return F.when(cls == F.lit("spam"), F.lit(1.0)).otherwise(F.lit(0.0))


def envelope_entries(envelope):
    """The entries of a line that is exactly one JSON object; null for any other line.

    The line is read as the only element of an array, because parsing stops silently after the first object otherwise.
    """
    objects = F.from_json(F.concat(F.lit("["), envelope, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(objects) == 1, F.get(objects, 0))


def decode_envelopes(lines: DataFrame) -> DataFrame:
    """One row per entry of each line's JSON envelope, before dropping incomplete emails.

    Columns: the line columns, ``valid_json`` (the line is a JSON object), ``row_no`` (the entry key as an integer,
    null for lines without entries), ``subject``, ``message`` (lower-cased) and ``class`` taken as the first, second
    and third values of the entry in document order whatever their keys, and ``label``.
    """
    parsed = lines.withColumn("_map", envelope_entries(F.col("envelope")))
    entries = parsed.select(
        *lines.columns, F.col("_map").isNotNull().alias("valid_json"),
        F.size(F.coalesce(F.col("_map"), F.create_map().cast("map<string,string>"))).cast("bigint").alias("n_entries"),
        F.explode_outer(F.map_entries("_map")).alias("_e"))
    values = F.map_values(F.from_json(F.col("_e.value"), "map<string,string>"))
    return entries.select(
        *lines.columns, "valid_json", "n_entries",
        F.col("_e.key").try_cast("bigint").alias("row_no"),
        F.get(values, 0).alias("subject"), F.lower(F.get(values, 1)).alias("message"),
        F.get(values, 2).alias("class"))


def complete_emails(entries: DataFrame) -> DataFrame:
    """Entries with a row number, subject, message and class, labelled."""
    return (entries.where(F.col("row_no").isNotNull() & F.col("subject").isNotNull()
                          & F.col("message").isNotNull() & F.col("class").isNotNull())
            .withColumn("label", spam_label(F.col("class"))))


def batch_summary(entries: DataFrame) -> DataFrame:
    """Per line: whether it is a JSON object, its entries, the emails kept, dropped, and labelled spam."""
    kept = (F.col("row_no").isNotNull() & F.col("subject").isNotNull() & F.col("message").isNotNull()
            & F.col("class").isNotNull())
    return (entries.groupBy("line_id", "feed")
            .agg(F.bool_and("valid_json").alias("valid_json"), F.max("n_entries").alias("n_entries"),
                 F.count_if(kept).alias("n_emails"),
                 F.count_if(kept & (F.col("class") == "spam")).alias("n_spam"))
            .select("line_id", "feed", "valid_json", "n_entries", "n_emails",
                    (F.col("n_entries") - F.col("n_emails")).alias("n_dropped"), "n_spam"))
