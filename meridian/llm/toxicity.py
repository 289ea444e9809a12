"""Toxicity scores from a learned lexicon of word stems, found despite misspellings and weighed by their context.

A Levenshtein automaton runs over the lexicon's trie: its states are sets of (trie node, edits so far), built when a
word first needs them, so one walk along a word finds the closest stem of the whole lexicon. A hit's kind is its stem,
its number of edits, and whether quotation marks enclose its surroundings; each kind has its own learned weight, which
separates quoting a word from using it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.simhash import near_duplicates
from meridian.llm.tables import returning_memory, stored, texts

PUNCTUATION = "\"'“”„«»‹›‘’.,;:!?()[]{}…-–—*_"
OPENING, CLOSING = ("\"", "“", "„", "«", "‹"), ("\"", "”", "“", "»", "›")
STEM_LENGTHS = range(4, 9)


class StemAutomaton:
    """Finds the lexicon stem closest to the start of a word, within ``max_edits`` insertions, deletions or changes."""

    def __init__(self, stems: list[str], max_edits: int = 1):
        self.max_edits, self.children, self.stem_at = max_edits, [{}], {}
        for number, stem in enumerate(stems):
            node = 0
            for char in stem:
                node = self.children[node].setdefault(char, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            self.stem_at[node] = number
        self.numbers: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.accepts: list[tuple[int, int] | None] = []
        self.steps: dict[tuple[int, str], int] = {}
        self.start = self._number({(0, 0)})

    def _number(self, states: set[tuple[int, int]]) -> int:
        """The number of a state set, completed by the moves that skip a stem's letter."""
        waiting = list(states)
        while waiting:
            node, edits = waiting.pop()
            if edits < self.max_edits:
                more = {(child, edits + 1) for child in self.children[node].values()} - states
                states |= more
                waiting += more
        key = frozenset(states)
        if key not in self.numbers:
            self.numbers[key] = len(self.sets)
            self.sets.append(key)
            self.accepts.append(min(((edits, self.stem_at[node]) for node, edits in key if node in self.stem_at), default=None))
        return self.numbers[key]

    def _step(self, state: int, char: str) -> int:
        after = set()
        for node, edits in self.sets[state]:
            if char in self.children[node]:
                after.add((self.children[node][char], edits))
            if edits < self.max_edits:
                after.add((node, edits + 1))
                after.update((child, edits + 1) for child in self.children[node].values())
        self.steps[state, char] = number = self._number(after) if after else -1
        return number

    def find(self, word: str) -> tuple[int, int] | None:
        """(edits, stem number) of the closest stem, the first in the lexicon among equals; None without one."""
        state, best, steps = self.start, None, self.steps
        for char in word:
            state = steps.get((state, char)) if (state, char) in steps else self._step(state, char)
            if state < 0:
                break
            here = self.accepts[state]
            if here and (best is None or here < best):
                best = here
                if not best[0]:
                    break
        return best


class WordHits(dict):
    """The automaton's answer per word as it stands in a text, kept until ``limit`` words are known."""

    def __init__(self, automaton: StemAutomaton, limit: int = 300_000):
        super().__init__()
        self.automaton, self.limit = automaton, limit

    def __missing__(self, word: str):
        if len(self) >= self.limit:
            self.clear()
        self[word] = found = self.automaton.find(word.strip(PUNCTUATION))
        return found


def hit_kinds(text: str, hits: WordHits, window: int = 6) -> set[tuple[int, int, bool]]:
    """The kinds (stem, edits, quoted) that occur in a text; quoted: within ``window`` words a quotation mark opens
    before the word and one closes after it."""
    words = text.lower().split()
    kinds = set()
    for at, hit in enumerate(map(hits.__getitem__, words)):
        if hit:
            quoted = (any(word.startswith(OPENING) for word in words[max(0, at - window):at + 1])
                      and any(word.rstrip(".,;:!?").endswith(CLOSING) for word in words[at:at + window + 1]))
            kinds.add((hit[1], hit[0], quoted))
    return kinds


@dataclass
class ToxicityModel:
    """The lexicon, a weight per kind of hit, and the line that turns a text's summed weights into a probability."""

    stems: list[str]
    weights: dict[tuple[int, int, bool], float]
    intercept: float
    slope: float

    def probability(self, kinds: set[tuple[int, int, bool]]) -> float:
        total = sum(self.weights.get(kind, 0.0) for kind in kinds)
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.slope * total, -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, max_stems: int = 500) -> ToxicityModel:
    """Learns from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic: 0/1).

    At most ``max_rows`` labelled documents are read, chosen by a hash of doc_id; of copies and near copies, told by
    SimHash fingerprints of the whole text, the one with the smallest doc_id counts, so that a copied text does not
    make its ordinary words look toxic. Stems are the shortest word starts that are much more frequent in toxic
    documents; of more than ``max_stems``, those stay that tell most, by their toxic documents times their log odds. Without
    labels every text scores the same.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled = stored(texts(docs).join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(
        F.min("text").alias("text")), "labelled-texts")
    firsts = near_duplicates(labelled).where("doc_id = component_id").select("doc_id")
    rows = labelled.join(F.broadcast(firsts), "doc_id", "left_semi").select("text", "toxic").persist()
    try:
        sizes = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
        toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
        found = rows.mapInPandas(_count_stems, "stem string, toxic long, clean long").groupBy("stem").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
        found = found.withColumn("told", F.col("toxic") * odds)
        best = found.where(F.col("toxic") >= 3).where(odds > 3).orderBy(F.desc("told"), F.length("stem"), "stem").limit(20 * max_stems)
        told, stems = {row["stem"]: row["told"] for row in best.collect()}, []
        for stem in sorted(told, key=len):
            if not any(stem.startswith(known) for known in stems):
                stems.append(stem)
        most = set(sorted(stems, key=lambda stem: (-told[stem], stem))[:max_stems])
        stems = [stem for stem in stems if stem in most]

        def kinds(frames):
            hits = WordHits(StemAutomaton(stems))
            for frame in frames:
                yield pd.DataFrame({"toxic": frame["toxic"], "kinds": [
                    [list(map(int, kind)) for kind in hit_kinds(text, hits)] for text in frame["text"]]})

        sample = [(row["toxic"], {(s, e, bool(q)) for s, e, q in row["kinds"]}) for row in
                  rows.mapInPandas(kinds, "toxic int, kinds array<array<int>>").collect()]
    finally:
        rows.unpersist()
    weights = {}
    for kind, total in Counter(kind for _, found in sample for kind in found).items():
        bad = sum(1 for label, found in sample if label == 1 and kind in found)
        weights[kind] = float(np.log((bad + 0.5) / (toxic + 1)) - np.log((total - bad + 0.5) / (clean + 1)))
    sums = np.array([sum(weights[kind] for kind in found) for _, found in sample])
    return ToxicityModel(stems, weights, *_logistic(sums, np.array([label for label, _ in sample], float)))


def _count_stems(frames):
    for frame in frames:
        counts = {0: Counter(), 1: Counter()}
        for text, label in zip(frame["text"], frame["toxic"]):
            words = {word.strip(PUNCTUATION) for word in text.lower().split()}
            counts[int(label == 1)].update({word[:n] for word in words for n in STEM_LENGTHS if len(word) >= n})
        stems = list(counts[0] | counts[1])
        yield pd.DataFrame({"stem": stems, "toxic": [counts[1][s] for s in stems], "clean": [counts[0][s] for s in stems]})


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> tuple[float, float]:
    """(intercept, slope) of a logistic regression on one feature, by Newton's method."""
    rows, line = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(steps if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        slope = rows.T @ (p - y) + ridge * line
        line = line - np.linalg.solve((rows.T * (p * (1 - p))) @ rows + ridge * np.eye(2), slope)
    return float(line[0]), float(line[1])


def with_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``toxicity`` column, the probability that the text is toxic; it replaces a column of that name. All
    other columns stay; a null text scores as an empty one."""
    @F.pandas_udf("double")
    @returning_memory
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hits = WordHits(StemAutomaton(model.stems))
        for batch in batches:
            yield pd.Series([model.probability(hit_kinds(text, hits)) for text in batch.fillna("")], dtype=float)

    return docs.withColumn("toxicity", score("text"))
