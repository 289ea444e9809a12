"""Reading the corpus tables and keeping intermediate results where every executor can reach them."""

from __future__ import annotations

import ctypes
import sys
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.session import new_run_dir


def read_texts(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, text) of every document; a null text counts as empty."""
    return texts(spark.read.parquet(f"{folder}/documents.parquet"))


def texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of a document table, whatever other columns it has; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared run folder and read back: later steps neither recompute it nor depend on
    executors that may be lost."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def returning_memory(task):
    """``task``, a function from batches to batches, that gives freed memory back to the system when it ends. Spark keeps idle
    Python workers for later tasks, and each would otherwise hold on to the space of its last batch of texts."""
    @wraps(task)
    def run(batches):
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux":
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
            if trim:
                trim(0)

    return run


def text_runs(frame, chars: int = 1 << 22):
    """A pandas frame with a ``text`` column in runs of at most about ``chars`` characters (one row at least)."""
    start = size = 0
    for at, length in enumerate(map(len, frame["text"])):
        if size and size + length > chars:
            yield frame.iloc[start:at]
            start, size = at, 0
        size += length
    if start < len(frame):
        yield frame.iloc[start:]
