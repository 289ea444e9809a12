import numpy as np
import pandas as pd

from meridian.llm.search_grid import Best, query_rounds, search_grid


def test_best_keeps_the_highest_scores_with_ties_to_smaller_ids():
    rng = np.random.default_rng(2)
    search, score, ids = rng.integers(0, 7, 2000), rng.integers(0, 40, 2000).astype(float), rng.permutation(2000)
    best = Best(7, 12)
    for at in range(0, 2000, 50):
        part = slice(at, at + 50)
        fit = score[part] >= best.floor[search[part]]
        best.add(search[part][fit], score[part][fit], ids[part][fit])
    expected = []
    for one in range(7):
        expected += sorted((-s, i) for n, s, i in zip(search, score, ids) if n == one)[:12]
    assert [(-s, i) for _, s, i in zip(*best.found())] == expected


def test_every_query_meets_every_block_once_and_blocks_are_spread(spark):
    blocks = spark.createDataFrame([([bytes([i])],) for i in range(40)], "parts array<binary>").localCheckpoint()
    asked = query_rounds(spark.range(30).withColumnRenamed("id", "query"), "query", 10).selectExpr(
        "round", "array(cast(cast(query as string) as binary)) as parts").localCheckpoint()

    class Pairs:
        def __init__(self, own):
            self.own, self.blocks = [int(parts[0]) for parts in own], []

        def add(self, parts):
            self.blocks.append(parts[0][0])

        def result(self):
            return pd.DataFrame([(q, b, len(self.blocks)) for q in self.own for b in self.blocks], columns=["query", "block", "held"])

    rows = search_grid(blocks, asked, Pairs, "query long, block long, held long").collect()
    assert sorted((r.query, r.block) for r in rows) == [(q, b) for q in range(30) for b in range(40)]
    assert max(r.held for r in rows) <= 16
