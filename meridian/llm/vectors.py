"""Exact-scored nearest neighbours by one-bit codes of randomly rotated vectors.

Every vector is taken relative to the mean of all vectors, scaled to unit length and rotated by a fixed random
orthogonal matrix; the signs of the result are its code. From a code and two scalars (the vector's distance from the
mean, and the inner product of the unit vector with its code) the distance to any query is estimated with an error
bound that a random rotation exceeds rarely. Only vectors whose lower bound reaches the k-th smallest distance found so
far are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.search_grid import BLOCK_SCHEMA, Best, query_rounds, search_grid
from meridian.llm.tables import stored

FOUND_SCHEMA = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding: array<double>) of the vectors that take part: an id, only finite components, not all zero,
    and the table's most frequent length."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.expr("forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
        & F.expr("exists(embedding, x -> x <> 0)"))
    size = rows.agg(F.mode(F.size("embedding"), True)).first()[0]
    return rows.where(F.size("embedding") == F.lit(size))


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, mean: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(packed sign bits, distances from the mean, inner products of unit vectors with their codes)."""
    rest = vectors - mean
    norms = np.linalg.norm(rest, axis=1)
    turned = rest / np.where(norms > 0, norms, 1)[:, None] @ turn
    aligned = np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), norms, np.where(norms > 0, aligned, 1)


class Search:
    """The k nearest vectors of a set of queries, other than those with the query's own id, over one block after another."""

    #: Queries compared with a block at a time, and pairs whose exact distance is computed at a time.
    QUERIES, PAIRS = 512, 1 << 16
    #: Share of pairs left by the codes above which a matrix product sorts them out faster than one comparison each.
    MANY = 0.02

    def __init__(self, ids: np.ndarray, queries: np.ndarray, mean: np.ndarray, turn: np.ndarray, k: int, confidence: float):
        self.ids, self.queries, self.size, self.confidence, self.mean = ids, queries, queries.shape[1], confidence, mean
        self.rest = queries - mean
        far = np.linalg.norm(self.rest, axis=1)
        self.far2 = far ** 2
        self.sides = np.column_stack([2 * self.rest @ turn, 2 * far, np.full(len(ids), -1.0)])
        self.best = Best(len(ids), k)

    def add(self, parts: list[bytes]) -> None:
        ids = np.frombuffer(parts[0], np.int64)
        codes, (norms, aligned) = np.frombuffer(parts[1], np.uint8).reshape(len(ids), -1), (np.frombuffer(x) for x in parts[2:4])
        vectors = np.frombuffer(parts[4]).reshape(len(ids), -1)
        signs = np.unpackbits(codes, axis=1, count=self.size) * 2.0 - 1
        slack = self.confidence * np.sqrt(np.maximum(1 / aligned ** 2 - 1, 0) / max(self.size - 1, 1))
        # A row's product with a query's side is the query's squared distance from the mean less the lower bound of the
        # squared distance between the two.
        rows = np.column_stack([signs * (norms / aligned / np.sqrt(self.size))[:, None], norms * slack, norms ** 2])
        # The first rows of all give every query a distance to beat.
        cuts = [0, *([len(ids)] if np.isfinite(self.best.floor).all() else [*range(256, len(ids), 1024), len(ids)])]
        for start, end in zip(cuts, cuts[1:]):
            for at in range(0, len(self.ids), self.QUERIES):
                self._compare(slice(at, at + self.QUERIES), ids[start:end], rows[start:end], vectors[start:end])
            self.best.found()

    def _compare(self, some: slice, ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray) -> None:
        far2 = self.far2[some]
        least = (far2 - self.best.floor[some] ** 2 * (1 + 1e-5) - 1e-9 * far2 - 1e-12)[:, None]
        near = self.sides[some] @ rows.T >= least
        if np.count_nonzero(near) > self.MANY * near.size:
            near &= 2 * self.rest[some] @ (vectors - self.mean).T - rows[:, -1] >= least
        asked, found = np.nonzero(near)
        asked += some.start
        other = ids[found] != self.ids[asked]
        asked, found = asked[other], found[other]
        for at in range(0, len(asked), self.PAIRS):
            one, two = asked[at:at + self.PAIRS], found[at:at + self.PAIRS]
            self.best.add(one, -np.sqrt(((vectors[two] - self.queries[one]) ** 2).sum(1)), ids[two])

    def result(self) -> pd.DataFrame:
        asked, score, ids = self.best.found()
        return pd.DataFrame({"query_id": self.ids[asked], "vec_id": ids, "score": -score})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 4096,
            confidence: float = 4.0) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` nearest vectors by Euclidean distance, ties to smaller ids.

    ``queries`` and ``vectors`` hold (vec_id, embedding). Vectors are coded once, in blocks, and each task compares its share
    of the blocks with many queries at once (see ``search_grid``), so equal or crowded vectors never gather in one task.
    ``confidence`` is the number of standard errors a distance estimate may be off before a neighbour can be missed. Unusable
    vectors (see ``usable``) and candidates with the query's own id are left out. Repeated candidate rows count each; a query id
    that occurs more than once is asked once, with the smallest of its vectors. An empty side gives an empty result.
    """
    rows = usable(vectors)
    mean = np.array([x for _, x in rows.select(F.posexplode("embedding").alias("i", "x")).groupBy("i")
                     .agg(F.avg("x")).orderBy("i").collect()])
    turn = rotation(max(len(mean), 1))

    def code(frames):
        for frame in frames:
            for at in range(0, len(frame), block_rows):
                part = frame.iloc[at:at + block_rows]
                block = np.stack(part["embedding"].to_numpy())
                yield pd.DataFrame({"parts": [[x.tobytes() for x in (part["vec_id"].to_numpy(), *encode(block, mean, turn), block)]]})

    def gather(frames):
        for frame in frames:
            for number, part in frame.groupby("round"):
                yield pd.DataFrame({"round": [number], "parts": [[part["vec_id"].to_numpy().tobytes(),
                                                                  np.stack(part["embedding"].to_numpy()).tobytes()]]})

    def start(asked):
        ids, own = (np.frombuffer(b"".join(column), kind) for column, kind in zip(zip(*asked), (np.int64, np.float64)))
        return Search(ids, own.reshape(len(ids), -1), mean, turn, k, confidence)

    asked = stored(usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "queries")
    asked = query_rounds(asked, "vec_id", 2 * block_rows).mapInPandas(gather, f"round int, {BLOCK_SCHEMA}")
    found = search_grid(stored(rows.mapInPandas(code, BLOCK_SCHEMA), "vector-codes"), stored(asked, "query-blocks"), start, FOUND_SCHEMA)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
