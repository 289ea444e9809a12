"""Hard negatives for training embeddings: rows of another label that are nearly as close to an anchor as its positives.

Vectors are packed into R-trees by sort-tile-recursive order: rows are sorted by the component that varies most and cut
into slabs, each slab is sorted by the next component, and so on; neighbours in that order share a leaf. A box around the
rows below a node gives an interval for every component, and so bounds for the inner product with any anchor. Many searches go
through a tree together: leaves are opened from the highest upper bound on, each for those searches whose wanted scores it can
hold and whose k-th best so far it can reach.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.search_grid import BLOCK_SCHEMA, Best, query_rounds, search_grid
from meridian.llm.tables import stored

LEAF_ROWS, CHILDREN, SORTED_COMPONENTS = 64, 8, 3


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, units) of the rows that take part: an id, a label and a vector of the table's most frequent length with
    finite components only. Components become whole numbers of 1/``scale``, rounded down, so scores are exact."""
    units = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where("vec_id is not null and label is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), units.alias("units"))
    size = rows.agg(F.mode(F.size("units"), True)).first()[0]
    return rows.where(F.size("units") == F.lit(size))


def tile_order(vectors: np.ndarray, leaf: int = LEAF_ROWS) -> np.ndarray:
    """Row numbers in sort-tile-recursive order."""
    components = np.argsort(-vectors.var(0), kind="stable")[:SORTED_COMPONENTS]
    tiles = [np.arange(len(vectors))]
    for done, component in enumerate(components):
        cut = []
        for tile in tiles:
            leaves = -(-len(tile) // leaf)
            slabs = round(leaves ** (1 / (len(components) - done)) + 0.499)
            rows = -(-leaves // slabs) * leaf
            tile = tile[np.argsort(vectors[tile, component], kind="stable")]
            cut += [tile[at:at + rows] for at in range(0, len(tile), rows)]
        tiles = cut
    return np.concatenate(tiles)


class Tree:
    """Boxes over rows in tile order. Level 0 has one box for every LEAF_ROWS rows, each further level one for every CHILDREN
    boxes below, up to a single root."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        starts = np.arange(0, len(ids), LEAF_ROWS)
        self.levels = [(np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), CHILDREN)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def bounds(self, queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For every level, the least and the largest inner product of each query with anything in each box."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in self.levels]

    def search(self, queries: np.ndarray, bounds: list, best: Best, allowed, least: np.ndarray, most: np.ndarray) -> None:
        """Adds to ``best`` the rows that score from ``least`` to ``most`` with a query and for which ``allowed(searches, rows)``
        holds. ``bounds`` are those of ``queries``; ids in ``best`` are row ids."""
        low, high = bounds[-1]
        alive = np.flatnonzero(((high >= np.maximum(least, best.floor)[:, None]) & (low <= most[:, None])).any(1))
        if not len(alive):
            return
        low, high = bounds[0]
        for leaf in np.argsort(-high[alive].max(0), kind="stable"):
            floor = np.maximum(least, best.floor)
            open_ = np.flatnonzero((high[:, leaf] >= floor) & (low[:, leaf] <= most))
            if not len(open_):
                continue
            start = leaf * LEAF_ROWS
            scores = (queries if len(open_) == len(queries) else queries[open_]) @ self.vectors[start:start + LEAF_ROWS].T
            at, row = np.nonzero((scores >= floor[open_, None]) & (scores <= most[open_, None]))
            fit = allowed(open_[at], start + row)
            at, row = at[fit], row[fit]
            best.add(open_[at], scores[at, row], self.ids[start + row])

    def best(self, query: np.ndarray, bounds: list, k: int, allowed: np.ndarray, least: float = -np.inf, most: float = np.inf) -> list[tuple]:
        """(score, id) of the ``k`` allowed rows with the highest scores from ``least`` to ``most``, ties to smaller ids.

        ``bounds`` are this query's own."""
        found = Best(1, k)
        self.search(query[None], [(low[None], high[None]) for low, high in bounds], found, lambda _, rows: allowed[rows],
                    np.array([least]), np.array([most]))
        return list(zip(*found.found()[1:]))


def _packed(rows: DataFrame, block_rows: int) -> DataFrame:
    """Blocks of rows in tile order: ids, labels and vectors."""
    def pack(frames):
        for frame in frames:
            for at in range(0, len(frame), block_rows):
                part = frame.iloc[at:at + block_rows]
                vectors = np.stack(part["units"].to_numpy())
                order = tile_order(vectors)
                yield pd.DataFrame({"parts": [[x[order].tobytes() for x in (part["vec_id"].to_numpy(), part["label"].to_numpy(), vectors)]]})

    return rows.mapInPandas(pack, BLOCK_SCHEMA)


class Search:
    """One search per anchor, or per anchor and positive, over one tree after another."""

    def __init__(self, anchors: np.ndarray, labels: np.ndarray, queries: np.ndarray, k: int, alike: bool, least=-np.inf, most=np.inf):
        self.anchors, self.labels, self.queries, self.alike = anchors, labels, queries, alike
        self.least, self.most = (np.broadcast_to(x, len(anchors)) for x in (least, most))
        self.best = Best(len(anchors), k)

    def add(self, parts: list[bytes]) -> None:
        ids, labels = (np.frombuffer(x, np.int64) for x in parts[:2])
        tree = Tree(ids, labels, np.frombuffer(parts[2]).reshape(len(ids), -1))
        tree.search(self.queries, tree.bounds(self.queries), self.best, lambda asked, rows: (
            (labels[rows] == self.labels[asked]) == self.alike) & (ids[rows] != self.anchors[asked]), self.least, self.most)


class Positives(Search):
    """The best rows of each anchor's own label."""

    def __init__(self, asked: list, k: int):
        super().__init__(*_anchors(asked), k, alike=True)

    def result(self) -> pd.DataFrame:
        at, score, ids = self.best.found()
        return pd.DataFrame({"anchor_id": self.anchors[at], "positive_id": ids, "positive_score": score})


class Negatives(Search):
    """For each positive of each anchor, the best rows of other labels within the wanted share of its score."""

    def __init__(self, asked: list, k: int, least_percent: int, most_percent: int):
        counts, self.positives = (np.frombuffer(b"".join(part[i] for part in asked), np.int64) for i in (3, 4))
        self.scores = np.frombuffer(b"".join(part[5] for part in asked))
        super().__init__(*(np.repeat(x, counts, axis=0) for x in _anchors(asked)), k, alike=False,
                         least=np.ceil(self.scores * least_percent / 100), most=np.floor(self.scores * most_percent / 100))

    def result(self) -> pd.DataFrame:
        at, score, ids = self.best.found()
        return pd.DataFrame({"anchor_id": self.anchors[at], "positive_id": self.positives[at], "positive_score": self.scores[at],
                             "negative_id": ids, "negative_score": score})


def _anchors(asked: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels, vectors = (np.frombuffer(b"".join(part[i] for part in asked), kind) for i, kind in enumerate((np.int64, np.int64, np.float64)))
    return ids, labels, vectors.reshape(len(ids), -1)


def _anchor_blocks(anchors: DataFrame, rows: int) -> DataFrame:
    """(round, parts) of anchors: ids, labels and vectors, and where they have ``positives`` how many, their ids and scores."""
    def pack(frames):
        for frame in frames:
            for number, part in frame.groupby("round"):
                parts = [part["anchor_id"].to_numpy(), part["label"].to_numpy(), np.stack(part["units"].to_numpy())]
                if "positives" in part:
                    pairs = [pair for own in part["positives"] for pair in own]
                    parts += [np.array([len(own) for own in part["positives"]], np.int64),
                              np.array([pair["positive_id"] for pair in pairs], np.int64), np.array([pair["positive_score"] for pair in pairs])]
                yield pd.DataFrame({"round": [number], "parts": [[x.tobytes() for x in parts]]})

    return stored(query_rounds(anchors, "anchor_id", rows).mapInPandas(pack, f"round int, {BLOCK_SCHEMA}"), "anchor-blocks")


def _ranked(rows: DataFrame, keys: list[str], k: int, score: str, tie: str) -> DataFrame:
    order: Column = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), tie))
    return rows.withColumn("rank", order).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
         scale: int = 256, block_rows: int = 4096) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): for each of an anchor's ``positives`` best
    rows of its own label, the ``negatives`` best rows of other labels that score from ``least_percent`` to ``most_percent``
    of the positive.

    ``vectors`` and ``anchors`` hold (vec_id, embedding, label); see :func:`usable` for who takes part. A score is the inner
    product in units of 1/``scale`` squared, exact below 2^53; ties go to the smaller vec_id, and an anchor's own id is never
    found. Repeated candidates count each; of anchors that share an id, the smallest label and vector counts. Anchors without
    positives and positives without negatives have no rows, and neither have empty tables.
    """
    blocks = stored(_packed(usable(vectors, scale), block_rows), "vector-trees")
    asked = stored(usable(anchors, scale).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "units")).alias("own"))
                   .select("anchor_id", "own.*"), "anchors")

    near = search_grid(blocks, _anchor_blocks(asked, 2 * block_rows), lambda own: Positives(own, positives),
                       "anchor_id long, positive_id long, positive_score double")
    pairs = _ranked(near, ["anchor_id"], positives, "positive_score", "positive_id").groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = search_grid(blocks, _anchor_blocks(stored(asked.join(pairs, "anchor_id"), "anchors"), 2 * block_rows),
                        lambda own: Negatives(own, negatives, least_percent, most_percent),
                        "anchor_id long, positive_id long, positive_score double, negative_id long, negative_score double")
    return _ranked(found, ["anchor_id", "positive_id"], negatives, "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", *(F.col(name).cast("long").alias(name) for name in ("positive_score", "negative_score")))
