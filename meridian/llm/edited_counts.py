"""Token counts of documents under edits, re-encoding only what an edit can change.

A text is cut into leaves at single spaces between other characters: no token crosses such a place, so leaves can be
counted alone. A binary tree holds the sums of the leaves' counts. An edit replaces the leaves it touches and their two
neighbours, which hold all the context that can decide where tokens end, and updates the sums above them.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.byte_tokens import encode
from meridian.llm.tables import text_runs, texts


class TokenTree:
    """A text's leaves and, per level, the sums of (characters, tokens) of two nodes of the level below."""

    def __init__(self, text: str, count, leaf_chars: int = 256):
        self.count, self.encoded = count, 0
        # A leaf ends before a space that stands alone, once it is long enough.
        self.leaf = re.compile(rf"(?s).{{{leaf_chars}}}.*?\S(?= \S)|.+")
        self.leaves = self._leaves(text)
        self._build()

    def _leaves(self, text: str) -> list[tuple[str, int]]:
        self.encoded += len(text)
        return [(leaf, self.count(leaf)) for leaf in self.leaf.findall(text)]

    def _build(self) -> None:
        self.levels = [[(len(leaf), tokens) for leaf, tokens in self.leaves]]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([self._sum(below, i) for i in range((len(below) + 1) // 2)])

    @staticmethod
    def _sum(below: list[tuple[int, int]], i: int) -> tuple[int, int]:
        return tuple(map(sum, zip(*below[2 * i:2 * i + 2])))

    @property
    def tokens(self) -> int:
        return self.levels[-1][0][1] if self.leaves else 0

    def _find(self, char: int) -> tuple[int, int]:
        """(leaf, its first character's place) of a character; the last leaf for places beyond the end."""
        node = start = 0
        for level in reversed(self.levels[:-1]):
            node *= 2
            if node + 1 < len(level) and char >= start + level[node][0]:
                start += level[node][0]
                node += 1
        return node, start

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replaces ``removed`` characters from ``start`` on by ``inserted``; both ends are kept within the text."""
        if not self.leaves:
            self.leaves = self._leaves(inserted)
            return self._build()
        size = self.levels[-1][0][0]
        start = min(max(start, 0), size)
        end = min(start + max(removed, 0), size)
        first, last = max(self._find(start)[0] - 1, 0), min(self._find(end)[0] + 1, len(self.leaves) - 1)
        before = self._find(start)[1] - (len(self.leaves[first][0]) if self._find(start)[0] > first else 0)
        old = "".join(leaf for leaf, _ in self.leaves[first:last + 1])
        fresh = self._leaves(old[:start - before] + inserted + old[end - before:])
        same = len(fresh) == last + 1 - first
        self.leaves[first:last + 1] = fresh
        if not same:
            return self._build()
        self.levels[0][first:last + 1] = [(len(leaf), tokens) for leaf, tokens in fresh]
        for below, level in zip(self.levels, self.levels[1:]):
            first, last = first // 2, last // 2
            level[first:last + 1] = [self._sum(below, i) for i in range(first, last + 1)]


def count_edited(docs: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, tokens_before, tokens_after, edited_chars, n_chars) of every document row.

    ``edits`` holds (doc_id, step, start, removed, inserted); a document's edits apply in order of ``step`` (ties: by
    the other columns), each to the text that the one before left. ``edited_chars`` counts the characters encoded again,
    ``n_chars`` those of the first text. A null text or insertion counts as empty, a null start or length as 0; edits
    of unknown documents change nothing, and repeated document rows are each edited.
    """
    steps = edits.where("doc_id is not null").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
        "step", F.coalesce("start", F.lit(0)).cast("long").alias("start"), F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        F.coalesce("inserted", F.lit("")).alias("inserted")))).alias("edits"))

    def counts(frames):
        count = lambda text: len(encode(tokenizer, text))
        for frame in frames:
            for run in text_runs(frame):
                rows = []
                for text, edits_ in zip(run["text"], run["edits"]):
                    tree = TokenTree(text, count)
                    before, tree.encoded = tree.tokens, 0
                    for step in edits_ if edits_ is not None else ():
                        tree.edit(step["start"], step["removed"], step["inserted"])
                    rows.append((before, tree.tokens, tree.encoded, len(text)))
                found = pd.DataFrame(rows, columns=["tokens_before", "tokens_after", "edited_chars", "n_chars"])
                yield found.assign(doc_id=run["doc_id"].to_numpy())[["doc_id", *found.columns]]

    return texts(docs).join(steps, "doc_id", "left").mapInPandas(
        counts, "doc_id long, tokens_before long, tokens_after long, edited_chars long, n_chars long")
