"""Reading link-graph side files: embeddings as one JSON object, and ranks as ``node,rank`` text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A page id with the start of its list up to the record's end, and a page id without a list.
LISTED = r'"([0-9]+)"\s*:\s*(\[[^\[]*)$'
NULL_VALUE = r'"([0-9]+)"\s*:\s*null'


def read_embeddings_json(spark: SparkSession, path: str) -> DataFrame:
    """(node, embedding) from files that each hold one JSON object mapping a page id to its list of numbers.

    Records end at a list's closing bracket, so one large file is read by many tasks. Page ids are quoted digits; a
    page whose value is null gets a null embedding.
    """
    pieces = spark.read.text(path, lineSep="]")
    lists = pieces.select(F.regexp_extract("value", LISTED, 1).alias("node"),
                          F.from_json(F.concat(F.regexp_extract("value", LISTED, 2), F.lit("]")),
                                      "array<double>").alias("embedding")).where("node <> ''")
    nulls = pieces.select(F.explode(F.regexp_extract_all("value", F.lit(NULL_VALUE), 1)).alias("node"),
                          F.lit(None).cast("array<double>").alias("embedding"))
    return lists.unionByName(nulls).select(F.col("node").try_cast("bigint").alias("node"), "embedding")


def parse_rank_lines(lines: DataFrame) -> DataFrame:
    """(node, rank) from ``node,rank`` lines; a line that does not parse is skipped."""
    parts = F.split(F.col("line"), ",", 2)
    parsed = lines.select(F.get(parts, 0).try_cast("bigint").alias("node"),
                          F.get(parts, 1).try_cast("double").alias("rank"))
    return parsed.where(F.col("node").isNotNull() & F.col("rank").isNotNull())


def repeated_rank_nodes(ranks: DataFrame) -> DataFrame:
    """Pages that appear on more than one rank line; a rank file with any of them is rejected by the rank job."""
    return ranks.groupBy("node").agg(F.count(F.lit(1)).alias("n_lines")).where(F.col("n_lines") > 1)
