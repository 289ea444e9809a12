"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import filter_audit, packing, repeats, simhash, token_files, toxicity, url_filter, vectors, warc, word_bpe
from meridian.llm.tables import read_texts, stored
from meridian.session import new_run_dir

#: (host, path, verdict) rules of the page filter.
PAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints (3-word shingles) are linked by at most 3 differing bits."""
    found = simhash.near_duplicates(read_texts(spark, folder), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = packing.pack(read_texts(spark, folder), vocabulary("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's word-BPE ids and of the text decoded from them."""
    found = word_bpe.encode_and_decode(read_texts(spark, folder), vocabulary("word_bpe_49k.json"))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to token-id files and lists what the files hold."""
    written = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_texts(spark, folder), vocabulary("byte_bpe_50k.json"), 2, written)
    return token_files.read_token_files(spark, written).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of every embedding whose id is divisible by 100."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vectors.nearest(rows, rows.where("vec_id % 100 = 0"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by PAGE_RULES and the aliases of its address."""
    return url_filter.judge(spark.read.parquet(f"{folder}/pages.parquet"), PAGE_RULES)


def held_out() -> Column:
    """The fifth of documents whose labels are kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(docs: DataFrame, spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The model learned from the labels of ``folder`` outside the held-out fifth."""
    return toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = read_texts(spark, folder)
    return toxicity.with_score(docs, toxicity_model(docs, spark, folder)).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        F.when(F.col("toxicity") >= 0.5, 1).otherwise(0).alias("predicted"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur again anywhere."""
    found = repeats.without_repeats(read_texts(spark, folder), length=400)
    return found.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in all 120 orders of applying them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return filter_audit.audit_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives and lists the captures that the archives hold."""
    written = new_run_dir(spark, "web-archives")
    warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), written)
    found = warc.captures(stored(warc.read_records(spark, written).drop("payload"), "archive-records"))
    about = F.get("metadata", F.lit(0))["fields"]
    return found.select(about["page-id"].cast("long").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
                        about["refers-to-page-id"].cast("long").alias("refers_to"))
