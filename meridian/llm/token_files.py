"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code, in ascending document order.

A file is a Parquet part whose rows are blocks of whole documents. A block ranks the ids it uses by how often they
occur in it, and writes each token's rank in one to four bytes: ``data`` holds those bytes, ``control`` two bits per
token for their number, four tokens to a byte. Decoding looks control bytes up in a table, so it works on whole
arrays. Blocks carry their own ranking, so they are written in one pass and read independently.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.byte_tokens import encode
from meridian.llm.tables import text_runs, texts

BLOCK_SCHEMA = ("shard int, block int, start long, doc_ids array<long>, lengths array<long>, ranked binary, "
                "control binary, data binary")
#: For every control byte, the byte counts of its four tokens.
WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data) bytes of an array of numbers below 2^32."""
    ranks = ranks.astype("<u4")
    width = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < width[:, None]]
    codes = np.append(width - 1, np.zeros(-len(width) % 4, np.uint8)).reshape(-1, 4)
    return (codes << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack_ranks`` wrote."""
    width = WIDTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    ranks = np.zeros((count, 4), np.uint8)
    ranks[np.arange(4) < width[:, None]] = np.frombuffer(data, np.uint8)
    return ranks.view("<u4").ravel()


def make_block(documents: list[np.ndarray]) -> tuple[bytes, bytes, bytes]:
    """(ranked ids, control, data) of some documents' tokens; equally frequent ids rank by id."""
    ids = np.concatenate(documents)
    used, where, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(used), np.uint32)
    rank[order] = np.arange(len(used))
    return used[order].astype("<u4").tobytes(), *pack_ranks(rank[where])


def read_block(ranked: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The token ids of a block."""
    return np.frombuffer(ranked, "<u4")[unpack_ranks(control, data, count)]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str, block_tokens: int = 1 << 20) -> None:
    """Writes every document's tokens, each followed by ``end_id``, to a new folder in ascending doc_id order.

    Documents are dealt into ranges of ids, one file each, so files in ``shard`` order continue each other. A null or
    empty text is ``end_id`` alone, repeated rows are all written, and rows without doc_id come first.
    """
    columns = [field.split()[0] for field in BLOCK_SCHEMA.split(", ")]

    def partition(frames):
        shard, block, start, size = TaskContext.get().partitionId(), 0, 0, 0
        names, lengths, ids = [], [], []

        def flush():
            return pd.DataFrame([(shard, block, start, names, lengths, *make_block(ids))], columns=columns)

        for frame in frames:
            for run in text_runs(frame):
                for doc_id, text in zip(run["doc_id"].astype(object), run["text"]):
                    ids.append(np.append(encode(tokenizer, text), np.uint32(end_id)))
                    lengths.append(len(ids[-1]))
                    names.append(None if pd.isna(doc_id) else int(doc_id))
                    size += len(ids[-1])
                    if size >= block_tokens:
                        yield flush()
                        start, block, size = start + size, block + 1, 0
                        names, lengths, ids = [], [], []
        if ids:
            yield flush()

    (texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(partition, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files: ``start`` counts the tokens of all documents before it."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    sizes = blocks.groupBy("shard").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")).alias("tokens"))
    before = sizes.select("shard", (F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")).alias("before"))

    def decode(frames):
        for frame in frames:
            for row in frame.itertuples():
                ends = np.cumsum(row.lengths)
                ids = read_block(row.ranked, row.control, row.data, int(ends[-1])).astype("<u4")
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, "Int64"), "start": row.before + row.start + ends - row.lengths,
                                    "ids": [part.tobytes() for part in np.split(ids, ends[:-1])]})

    return blocks.join(before, "shard").mapInPandas(decode, "doc_id long, start long, ids binary")
