"""Removal of long byte strings that occur more than once in a corpus.

Every start of a ``length``-byte string gets an anchor: the position among its first ``reach`` bytes whose next eight
bytes have the smallest hash. Equal strings have their anchor at the same place, so neighbouring starts with one anchor
form a span that is compared as a whole. All starts of a span share a core, the bytes from the anchor on that each of
their strings holds. Spans whose core occurs once hold no repeat. Spans that occur again with all their bytes are
repeated throughout. Where only cores agree, the span's bytes are set aside and compared again with a smaller reach, so
with shorter spans and longer cores, and at last string by string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.tables import returning_memory, stored, text_runs

BASE = 0x9E3779B97F4A7C15
#: Characters hashed at a time; each takes some 80 bytes of a task's memory meanwhile.
RUN_CHARS = 1 << 19
SPAN_SCHEMA = "text_key long, region int, at int, starts int, core long, whole long"
REGION_SCHEMA = "text_key long, region int, text binary"


class RollingHash:
    """64-bit hashes of any stretch of a byte buffer: a polynomial over random byte values, modulo 2^64."""

    values = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

    def __init__(self, buffer: np.ndarray):
        powers = np.full(len(buffer) + 1, BASE, np.uint64)
        inverse = np.full(len(buffer) + 1, pow(BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)
        powers = np.cumprod(powers, dtype=np.uint64)
        self.sums = np.append(np.uint64(0), np.cumsum(self.values[buffer] * powers[:-1], dtype=np.uint64))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(BASE)).view(np.int64)


def anchors(buffer: np.ndarray, reach: int) -> np.ndarray:
    """For every position, the one among it and the following ``reach`` - 1 whose next eight bytes hash lowest."""
    grams = np.append(buffer, np.zeros(8, np.uint8)).astype(np.uint64)
    for size in (1, 2, 4):
        grams = grams[:-size] | grams[size:] << np.uint64(8 * size)
    grams = grams[:len(buffer)] * np.uint64(BASE)
    lowest = (grams ^ grams >> np.uint64(31)) * np.uint64(BASE) >> np.uint64(32) << np.uint64(32)
    lowest |= np.arange(len(buffer), dtype=np.uint64)
    size = 1
    while size < reach:
        step = min(size, reach - size)
        lowest[:-step] = np.minimum(lowest[:-step], lowest[step:])
        size += step
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)


def spans(texts: list[bytes], length: int, reach: int) -> tuple[np.ndarray, ...]:
    """(text number, first start, number of starts, core hash, whole hash) of every span of some texts."""
    sizes = np.array([len(text) for text in texts])
    offsets = np.cumsum(sizes) - sizes
    buffer = np.frombuffer(b"".join(texts), np.uint8)
    counts = np.maximum(sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - offsets, counts)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    anchor = anchors(buffer, reach)[starts]
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])))
    last = np.append(first[1:], len(starts)) - 1
    begin, end, anchor = starts[first], starts[last], anchor[first]
    hashes = RollingHash(buffer)
    whole = hashes.of(begin, end + length) ^ (anchor - begin) * 0x1F123BB5 ^ (end - begin) * 0x5DEECE66D
    return owner[first], begin - offsets[owner[first]], end - begin + 1, hashes.of(anchor, anchor + length - reach + 1), whole


def without_repeats(docs: DataFrame, length: int = 400, reaches: tuple[int, ...] = (256, 16, 1)) -> DataFrame:
    """``docs`` with ``kept`` (binary: the bytes that stay), ``n_removed`` and ``n_spans`` (runs of removed bytes).

    A byte of the UTF-8 text goes when a ``length``-byte string over it also starts anywhere else, in the same document
    or another; strings are judged on the texts as given and do not cross documents. So no copy of a repeated passage
    stays. All other columns are kept, but for those that bear the name of a result, a null text counts as empty, and repeated rows are repeats of each other.
    ``reaches`` only decides how the work is divided; they fall to 1 and stay below ``length``.
    """
    docs = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("text_key_", F.xxhash64("text"))
    regions = docs.select(F.col("text_key_").alias("text_key"), F.lit(0).alias("region"), F.encode("text", "UTF-8").alias("text"))
    repeated = []
    for reach in reaches:
        found = stored(_find_spans(regions, length, reach), "spans")
        # Written first, so that the join may split the rows of a frequent core over tasks.
        cores = stored(found.groupBy("core").agg(F.count("*").alias("total")).where("total > 1").select("core"), "shared-cores")
        shared = stored(found.join(cores, "core", "left_semi"), "shared-spans")
        wholes = stored(shared.groupBy("core", "whole").agg(
            F.count("*").alias("copies"), F.max(F.struct("text_key", "region", "at", "starts")).alias("one")), "span-forms")
        repeated.append(shared.join(wholes.where("copies > 1").select("core", "whole"), ["core", "whole"], "left_semi")
                        .select("text_key", "at", "starts"))
        if reach > 1:
            contested = wholes.groupBy("core").agg(F.count("*").alias("forms")).where("forms > 1").select("core")
            regions = stored(_set_aside(regions, wholes.join(contested, "core", "left_semi").select("one.*"), length), "regions")
    marks = reduce(DataFrame.union, repeated).distinct().groupBy("text_key").agg(
        F.collect_list("at").alias("ats_"), F.collect_list("starts").alias("starts_"))
    marked = docs.join(marks.withColumnRenamed("text_key", "text_key_"), "text_key_", "left").drop("text_key_")

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    @returning_memory
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # text, ats_, starts_
            yield pd.DataFrame([_cut(*row, length) for row in zip(*batch)], columns=["kept", "n_removed", "n_spans"])

    return marked.withColumn("cut_", cut("text", "ats_", "starts_")).drop(
        "kept", "n_removed", "n_spans").select("*", "cut_.*").drop("cut_", "ats_", "starts_")


def _cut(text: str, ats: np.ndarray | None, starts: np.ndarray | None, length: int) -> tuple[bytes, int, int]:
    """(what is left, bytes removed, runs removed) once the strings from ``starts`` starts at each of ``ats`` go."""
    data = np.frombuffer(text.encode(), np.uint8)
    if ats is None:
        return data.tobytes(), 0, 0
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, ats, 1)
    np.add.at(change, ats + starts + length - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    return data[~gone].tobytes(), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def _find_spans(regions: DataFrame, length: int, reach: int) -> DataFrame:
    """The spans of every region (text_key, region: its place in the text, text: its bytes)."""
    @returning_memory
    def find(frames):
        for frame in frames:
            for run in text_runs(frame, RUN_CHARS):
                owner, at, *found = spans(run["text"].tolist(), length, reach)
                region = run["region"].to_numpy()[owner]
                yield pd.DataFrame({"text_key": run["text_key"].to_numpy()[owner], "region": region, "at": at + region}
                                   | dict(zip(("starts", "core", "whole"), found)))

    return regions.mapInPandas(find, SPAN_SCHEMA)


def _set_aside(regions: DataFrame, contested: DataFrame, length: int) -> DataFrame:
    """The bytes of one span of each form, where several forms share a core."""
    wanted = contested.groupBy("text_key", "region").agg(F.collect_list("at").alias("ats"), F.collect_list("starts").alias("starts"))
    holders = regions.join(wanted, ["text_key", "region"]).dropDuplicates(["text_key", "region"])

    @returning_memory
    def cut(frames):
        for frame in frames:
            for run in text_runs(frame, RUN_CHARS):
                yield pd.DataFrame([(row.text_key, at, row.text[at - row.region:at - row.region + starts + length - 1])
                                    for row in run.itertuples() for at, starts in zip(row.ats, row.starts)],
                                   columns=["text_key", "region", "text"])

    return holders.mapInPandas(cut, REGION_SCHEMA)
