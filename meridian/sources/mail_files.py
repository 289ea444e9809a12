"""Reading the labelled email table from a CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_emails_csv(spark: SparkSession, path: str, columns: tuple[str, str, str] = ("subject", "message",
                                                                                    "spam_ham")) -> DataFrame:
    """(message_id, subject, message, spam_ham) from a header CSV whose first three columns are subject, body, label.

    Bodies span lines, so records are read in multi-line mode (one task per file). Columns are taken by position,
    whatever the header calls them; ``message_id`` is a hash of the record's
    three values, so it is the same in every read and repeated records share it.
    """
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("inferSchema", False).csv(path))
    first = df.columns[:3]
    df = df.select(*[F.col(f"`{c}`").alias(name) for c, name in zip(first, columns)])
    # A hash skips nulls, so which values are null is hashed too.
    return df.select(F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).alias("message_id"), *columns)
