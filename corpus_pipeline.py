"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import packing, repeats, simhash, toxicity
from meridian.llm.queries import toxicity_model, vocabulary
from meridian.llm.tables import stored, texts


def _wrapped(docs: DataFrame) -> DataFrame:
    """The texts, each with its whole row in ``document``, where no operator's result can clash with the row's columns."""
    return docs.select("text", F.struct(*docs.columns).alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents less likely toxic than not, by a model learned from the folder's labels."""
    scored = toxicity.with_score(_wrapped(docs), toxicity_model(texts(docs), spark, folder))
    return scored.where("toxicity < 0.5").select("document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints of 3-word shingles that differ in at most 3 bits.

    Rows are told apart by a 64-bit hash of their texts, not by doc_id, which may be null or used twice. Of equal texts the smallest doc_id
    stays. They are brought together before the shuffle, so a text with very many copies costs no more than others."""
    keyed = _wrapped(docs).withColumn("text", F.coalesce("text", F.lit(""))).withColumn("key", F.xxhash64("text"))
    groups = simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    last = F.lit((1 << 63) - 1)
    first = keyed.groupBy("key").agg(
        F.min_by("document", F.coalesce(F.col("document.doc_id").cast("long"), last)).alias("document"))
    return first.join(kept, "key", "left_semi").select("document.*")


def without_split_characters(data: Column) -> Column:
    """The text of some bytes without those that are no whole character. A real replacement character stays: it is written in
    another way while the broken ones are removed."""
    marked = F.replace(F.replace(data.cast("string"), F.lit("\x1a"), F.lit("\x1a0")), F.lit("\ufffd"), F.lit("\x1a1"))
    whole = F.replace(F.make_valid_utf8(marked), F.lit("\ufffd"), F.lit(""))
    return F.replace(F.replace(whole, F.lit("\x1a1"), F.lit("\ufffd")), F.lit("\x1a0"), F.lit("\x1a"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the 250-byte strings that occur again; those with nothing left go. Few passages of more than
    50 words are shorter than that. A character that a cut splits is dropped."""
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    others = F.struct(*(name for name in docs.columns if name not in changed))  # so that no text is shuffled twice
    found = repeats.without_repeats(docs.select("text", others.alias("document")), length=250, reaches=(192, 16, 1))
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(without_split_characters(F.col("kept")))
    return found.withColumn("text", text).where("n_removed = 0 or text <> ''").select(
        *(changed.get(name, F.col("document")[name]).alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, cut and dealt into sequences of 1024."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents. Each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"corpus-stage-{number}")
    return docs
