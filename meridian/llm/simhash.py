"""SimHash fingerprints and all links between fingerprints that differ in a few bits.

Links are found by the general pigeonhole principle. The 64 bits are dealt into partitions of correlated bits, each
partition i gets its own threshold t_i, and the thresholds add up to ``max_bits + 1 - partitions``: two fingerprints
within ``max_bits`` then differ in at most t_i bits of some partition i. The number of partitions and their
thresholds are the ones with the fewest expected candidates, by counts over all fingerprints. Candidates share a
bucket (a partition's value with up to t_i bits masked out) and are verified there on all 64 bits.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meridian.operators.components import connected_components
from meridian.llm.tables import returning_memory, stored, texts

BITS = 64
HASH_SEED = 42
SLICE = 1 << 16
#: Buckets of more fingerprints are searched from member to member.
CROWD = 32
#: Candidate pairs that take as long to compare as one bucket row takes to shuffle and sort.
PAIRS_PER_ROW = 500


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text, as an unsigned number.

    A-Z are lower-cased and words are runs without ASCII white space. A bit is set when it is set in more than half
    of the shingles' hashes. A text with fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    ones, total = np.zeros(BITS, np.int64), max(1, len(words) - shingle_words + 1)
    for at in range(0, total, SLICE):
        part = words[at:at + SLICE + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [part]
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp: long) of every document; ``fp`` holds the fingerprint's 64 bits."""
    @returning_memory
    def batches(frames):
        for frame in frames:
            values = np.array([fingerprint(text, shingle_words) for text in frame["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fp": values.view(np.int64)})

    return texts(docs).mapInPandas(batches, "doc_id long, fp long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) of every document row.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the smallest
    doc_id that links reach. Repeated rows each stay; a row without doc_id takes part and is never the smallest. An
    empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = connected_components(bit_links(distinct.select("fp"), max_bits))
    member = distinct.join(found.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("root"))
    smallest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(member.join(smallest, "root").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")


def bit_links(distinct: DataFrame, max_bits: int, bucket_rows: int = 1 << 16) -> DataFrame:
    """Links (a, b) that join exactly the distinct fingerprints ``fp`` within ``max_bits`` bits of each other, directly
    or over others of the same bucket.

    A bucket of more than ``bucket_rows`` fingerprints is dealt into blocks, and every pair of blocks is a task's
    unit, so no bucket has to fit into one task. Within a unit only a spanning forest of the links is returned.
    """
    masks = plan_masks(distinct, max_bits)
    keys = distinct.select("fp", F.explode(F.array(*(
        F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(mask)).alias("value"))
        for i, mask in enumerate(masks)))).alias("key")).select("fp", "key.*")
    sizes = keys.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1")
    block = F.expr(f"int(ceil(n / {bucket_rows}))")
    units = (keys.join(sizes, ["mask", "value"]).withColumn("blocks", block)
             .withColumn("own", F.expr("int(pmod(xxhash64(fp), blocks))"))
             .withColumn("other", F.explode(F.expr(
                 "if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x <> own))")))
             .select("fp", F.xxhash64("mask", "value", F.least("own", "other"), F.greatest("own", "other")).alias("unit")))
    return (units.repartition("unit").sortWithinPartitions("unit")
            .mapInPandas(lambda frames: _verified(frames, max_bits), "a long, b long"))


def _verified(frames, max_bits: int):
    """Spanning links of every unit; rows come sorted by unit, and a unit may go on in the next frame."""
    held = pd.DataFrame({"fp": np.empty(0, np.int64), "unit": np.empty(0, np.int64)})
    for frame in frames:
        frame = pd.concat([held, frame], ignore_index=True)
        cut = int(np.searchsorted(frame["unit"].to_numpy(), frame["unit"].iat[-1])) if len(frame) else 0
        held = frame.iloc[cut:]
        yield _unit_links(frame["unit"].to_numpy()[:cut], frame["fp"].to_numpy()[:cut], max_bits)
    yield _unit_links(held["unit"].to_numpy(), held["fp"].to_numpy(), max_bits)


def _unit_links(unit: np.ndarray, fp: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Spanning links of units that lie one after the other. Small units are compared together, pair by pair."""
    first = np.flatnonzero(np.append(True, unit[1:] != unit[:-1])) if len(unit) else np.zeros(0, np.int64)
    size = np.diff(np.append(first, len(unit)))
    crowds = [_crowd_links(fp[at:at + n], max_bits) for at, n in zip(first, size) if n > CROWD]
    small = np.repeat(size <= CROWD, size)
    unit, fp = unit[small], fp[small]
    root, at, left, right = np.arange(len(fp)), np.arange(len(fp)), [], []
    for step in range(1, CROWD):
        at = at[at + step < len(fp)]
        at = at[unit[at] == unit[at + step]]
        near = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
    root = _merge(root, np.concatenate(left), np.concatenate(right))
    moved = np.flatnonzero(root != np.arange(len(fp)))
    return pd.concat([pd.DataFrame({"a": fp[moved], "b": fp[root[moved]]}), *crowds])


def _crowd_links(fp: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Spanning links of one large unit. Each fingerprint is compared only with those that nothing has reached yet, so
    a crowd of near copies takes far fewer steps than it has pairs."""
    found, by = [], []
    while len(fp):
        waiting, fp = [fp[0]], fp[1:]
        while waiting and len(fp):
            one = waiting.pop()
            near = np.bitwise_count(fp ^ one) <= max_bits
            if near.any():
                found.append(fp[near])
                by.append(np.full(len(found[-1]), one))
                waiting.extend(found[-1])
                fp = fp[~near]
    return pd.DataFrame({"a": np.concatenate(found), "b": np.concatenate(by)} if found else {"a": [], "b": []}, dtype=np.int64)


def _merge(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest reachable index of each element once ``left`` and ``right`` are linked pair by pair."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def plan_masks(distinct: DataFrame, max_bits: int) -> list[int]:
    """The bit masks (signed) whose values make the buckets, chosen by expected candidates over all fingerprints."""
    together, total = bit_counts(distinct)
    layouts = {n: correlated_partitions(together, total, n) for n in range(2, max_bits + 2)}
    parts = [(n, i, bits) for n, layout in layouts.items() for i, bits in enumerate(layout)]
    pairs = {(row["n"], row["i"]): float(row["pairs"]) for row in distinct.select(F.explode(F.array(*(
        F.struct(F.lit(n).alias("n"), F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(_mask(bits))).alias("value"))
        for n, i, bits in parts))).alias("key")).groupBy("key.n", "key.i", "key.value").agg(F.count("*").alias("c"))
        .groupBy("n", "i").agg(F.sum(F.expr("double(c) * (c - 1) / 2")).alias("pairs")).collect()}
    share = np.diag(together) / max(total, 1)
    agree = share ** 2 + (1 - share) ** 2
    best = None
    for n, layout in layouts.items():
        costs = [partition_costs(bits, agree, pairs.get((n, i), 0.0), total, max_bits) for i, bits in enumerate(layout)]
        cost, thresholds = allocate(costs, max_bits + 1 - n)
        if best is None or cost < best[0]:
            best = cost, layout, thresholds
    return [_mask(set(bits) - set(out)) for bits, t in zip(best[1], best[2]) if t >= 0 for out in combinations(bits, t)]


def partition_costs(bits: list[int], agree: np.ndarray, pairs: float, total: int, max_bits: int) -> dict[int, float]:
    """Expected work of one partition for every threshold, in bucket rows; -1 leaves the partition out.

    The constant beside ``total`` is the price of planning one more mask, which matters for small tables only."""
    ways, costs = np.zeros(max_bits + 1), {-1: 0.0}
    ways[0] = 1
    for bit in bits:  # sums of products of the odds that a pair differs, by number of differing bits
        ways[1:] += ways[:-1] * (1 - agree[bit]) / agree[bit]
    for t in range(min(max_bits, len(bits) - 1) + 1):
        costs[t] = (total + 1000) * comb(len(bits), t) + pairs * ways[:t + 1].sum() / PAIRS_PER_ROW
    return costs


def allocate(costs: list[dict[int, float]], budget: int) -> tuple[float, tuple[int, ...]]:
    """The cheapest thresholds, one per partition, that add up to ``budget``, by dynamic programming over partitions."""
    best = {0: (0.0, ())}
    for options in costs:
        reached: dict[int, tuple[float, tuple[int, ...]]] = {}
        for used, (cost, chosen) in best.items():
            for threshold, more in options.items():
                step = (cost + more, (*chosen, threshold))
                reached[used + threshold] = min(reached.get(used + threshold, step), step)
        best = reached
    return best[budget]


def bit_counts(distinct: DataFrame) -> tuple[np.ndarray, int]:
    """How many fingerprints have bits i and j both set (64 x 64), and how many fingerprints there are."""
    def batches(frames):
        sums, rows = np.zeros((BITS, BITS)), 0
        for frame in frames:
            bits = np.unpackbits(frame["fp"].to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits, rows = bits.astype(np.float32), rows + len(bits)
            sums += bits.T @ bits
        yield pd.DataFrame({"i": np.arange(BITS * BITS + 1), "c": np.append(sums, rows).astype(np.int64)})

    counts = np.zeros(BITS * BITS + 1)
    for i, c in distinct.mapInPandas(batches, "i int, c long").groupBy("i").agg(F.sum("c")).collect():
        counts[i] = c
    return counts[:-1].reshape(BITS, BITS), int(counts[-1])


def correlated_partitions(together: np.ndarray, total: int, count: int) -> list[list[int]]:
    """The 64 bits dealt into ``count`` partitions of about equal size, each grown by its most correlated free bit."""
    share = np.diag(together) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(together / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, parts = list(range(BITS)), []
    for left in range(count, 0, -1):
        part = [free.pop(0)]
        while len(part) < round((len(free) + len(part)) / left):
            part.append(free.pop(int(np.argmax(related[np.ix_(part, free)].sum(0)))))
        parts.append(sorted(part))
    return parts


def _mask(bits) -> int:
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value
