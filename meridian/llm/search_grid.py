"""Searches of many queries over many vectors as a grid of tasks, and the best results of each search so far.

Vectors and queries travel in blocks of some thousand rows, each a list of arrays as bytes. A task is one cell of the grid: it
gets a part of the queries first, then its share of the vectors, block by block. What it has found in earlier blocks
tells it what to skip in later ones, and no task holds more than its queries and the block at hand.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "parts array<binary>"
BLOCKS_PER_TASK, TASKS_PER_CORE = 16, 3


class Best:
    """The ``k`` best (score, id) of each of ``searches`` searches: highest scores first, ties to smaller ids. A row that scores
    below ``floor`` of its search can't be among them."""

    def __init__(self, searches: int, k: int):
        self.k, self.floor = k, np.full(searches, -np.inf)
        self.parts, self.waiting = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))], 0

    def add(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        self.parts.append((search, score, ids))
        self.waiting += len(ids)
        if self.waiting >= self.k * len(self.floor):
            self.found()

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(search, score, id) of the best rows."""
        search, score, ids = (np.concatenate(column) for column in zip(*self.parts))
        order = np.lexsort((ids, -score, search))
        search, score, ids = search[order], score[order], ids[order]
        rank = np.arange(len(ids)) - np.searchsorted(search, search)
        last, top = rank == self.k - 1, rank < self.k
        self.floor[search[last]] = score[last]
        self.parts, self.waiting = [(search[top], score[top], ids[top])], 0
        return self.parts[0]


def query_rounds(asked: DataFrame, key: str, rows: int) -> DataFrame:
    """``asked`` with a ``round`` for each row, so that about ``rows`` rows share one, and the rows of a round together."""
    rounds = max(1, -(-asked.count() // rows))
    return asked.withColumn("round", F.expr(f"cast(pmod(xxhash64({key}), {rounds}) as int)")).repartition(rounds, "round")


def search_grid(blocks: DataFrame, asked: DataFrame, start, schema: str) -> DataFrame:
    """What each cell of the grid finds. ``blocks`` holds (parts), ``asked`` (round, parts).

    ``start`` gets the blocks of queries of one round and returns an object whose ``add`` takes one block of vectors and whose
    ``result`` is a frame of ``schema``. Both tables are read several times, so they should be stored.
    """
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    count, rounds = blocks.count(), (asked.agg(F.max("round")).first()[0] or 0) + 1
    shares = max(1, min(count, max(TASKS_PER_CORE * cores, -(-count // BLOCKS_PER_TASK))))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = (F.col("round") * shares + F.col("share")).cast("int").alias("cell")
    queries = asked.withColumn("share", numbers(shares)).select(cell, F.lit(0).alias("turn"), "parts")
    vectors = blocks.withColumn("share", F.expr(f"pmod(xxhash64(parts), {shares})")).withColumn("round", numbers(rounds)).select(
        cell, F.lit(1).alias("turn"), "parts")

    def run(frames):
        at, own, search = None, [], None
        for frame in frames:
            for row in frame.itertuples():
                if row.cell != at:
                    if search:
                        yield search.result()
                    at, own, search = row.cell, [], None
                if row.turn == 0:
                    own.append(row.parts)
                elif own:
                    search = search or start(own)
                    search.add(row.parts)
        if search:
            yield search.result()

    return queries.union(vectors).repartitionById(rounds * shares, "cell").sortWithinPartitions("cell", "turn").mapInPandas(run, schema)
