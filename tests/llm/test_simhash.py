import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meridian.llm import queries, simhash
from meridian.operators.components import connected_components


def slow_fingerprint(text, n=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
             .translate({i: " " for i in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(values):
    """Smallest position reachable over values within 3 bits."""
    label = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= 3:
                    label[i] = label[j] = min(label[i], label[j])
    return label


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one two", "A b\x0bC d e É f", "x " * 70000, "\x1c a b c"])
def test_fingerprint_follows_the_definition(text):
    assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_links_are_complete_and_exact(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for c in centres for _ in range(12)}
                  | {centres[0] ^ 1 << a ^ 1 << b for a in range(12) for b in range(12)})
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fp long")
    for bucket_rows in (2048, 3):
        found = {r.node: r.component for r in connected_components(simhash.bit_links(frame, 3, bucket_rows)).collect()}
        groups = [found.get(v, v) for v in signed]
        expected = slow_components(values)
        assert len(set(zip(groups, expected))) == len(set(groups)) == len(set(expected))


def test_odd_rows(spark):
    rows = [(3, None, "x"), (1, "", "y"), (7, "a b c d", "z"), (7, "a b c d", "z"), (None, "a b c d", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    found = sorted(((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect()))
    assert found == [(0, 7), (1, 1), (3, 1), (7, 7), (7, 7)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_thresholds_are_the_cheapest_that_suffice():
    costs = [{-1: 0, 0: 5, 1: 50}, {-1: 0, 0: 1, 1: 2}, {-1: 0, 0: 40, 1: 400}]
    assert simhash.allocate(costs, 0) == (7, (0, 1, -1))
    assert simhash.allocate(costs, 1) == (47, (0, 1, 0))


def test_query_matches_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = sorted(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    values = [slow_fingerprint(r.text or "") for r in docs]
    expected = {(r.doc_id, f"{v:016x}", docs[c].doc_id) for r, v, c in zip(docs, values, slow_components(values))}
    assert {tuple(r) for r in queries.simhash_components(spark, folder).collect()} == expected


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 160)] + [(100, 100), (101, 100), (None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 160)}}
