import math
import random

import numpy as np

from meridian.llm import hard_negatives


def slow(rows, anchor_ids, positives=5, negatives=10):
    rows = [(i, label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows
            if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    found = set()
    for anchor, own, vector in (row for row in rows if row[0] in anchor_ids):
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, label) for i, label, other in rows if i != anchor)
        for p, positive, _ in [row for row in scored if row[2] == own][:positives]:
            fit = [(i, -s) for s, i, label in scored if label != own and 30 * -p <= 100 * -s <= 90 * -p]
            found |= {(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fit[:negatives], 1)}
    return found


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.4) for c in centres[i % 4]], (i + (i % 7 == 0)) % 4) for i in range(900)]
    rows += [(i, [0.5, 0.25, 0.0, 0.0, -0.5, 1.0], i % 3) for i in range(900, 1300)]  # equal vectors, so many ties
    rows += [(1300, None, 1), (1400, [1.0] * 6, None), (1500, [1.0, None] * 3, 1), (1600, [float("nan")] * 6, 1), (1700, [float("inf")] * 6, 1),
             (1800, [0.0] * 6, 2), (1900, [-1e-3] * 6, 2)]
    df = spark.createDataFrame([(*row, "own") for row in rows], "vec_id long, embedding array<double>, label int, rank string")
    anchors = {i for i, _, _ in rows if i % 50 == 0}
    got = [tuple(r) for r in hard_negatives.mine(df, df.where("vec_id % 50 = 0"), block_rows=300).collect()]
    assert len(got) == len(set(got)) and set(got) == slow(rows, anchors)
    again = [tuple(r) for r in hard_negatives.mine(df.repartition(5), df.union(df).where("vec_id % 50 = 0"), block_rows=30).collect()]
    assert sorted(again) == sorted(got)
    assert hard_negatives.mine(df.limit(0), df).count() == hard_negatives.mine(df, df.limit(0)).count() == 0


def test_boxes_are_skipped():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.standard_normal((4096, 3)) * 100)
    order = hard_negatives.tile_order(vectors)
    assert sorted(order) == list(range(4096))
    tree = hard_negatives.Tree(np.arange(4096), np.zeros(4096, int), vectors[order])
    query, opened = np.array([1.0, -2.0, 0.5]), []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            opened.append(at)
            return np.asarray(self)[at]

    tree.vectors = tree.vectors.view(Watched)
    best = tree.best(query, [(low[0], high[0]) for low, high in tree.bounds(query[None])], 10, np.ones(4096, bool), most=150)
    scores = vectors @ query
    assert sorted(score for score, _ in best) == sorted(np.sort(scores[scores <= 150])[-10:])
    assert len(opened) < 40


def test_anchors_are_not_shipped_whole_to_every_task(spark):
    df = spark.createDataFrame([(i, [float(i % 7), 1.0], i % 3) for i in range(200)], "vec_id long, embedding array<double>, label int")
    found = hard_negatives.mine(df, df)
    found.count()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
