"""Harmonic packing of tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from meridian.llm.byte_tokens import encode
from meridian.llm.tables import returning_memory, text_runs, texts

PIECE_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def cut(tokens: int, capacity: int, smallest: int) -> list[int]:
    """Piece lengths of a document: full sequences, then one piece for each class capacity/2, capacity/4, ... that
    still fits, and a last piece shorter than ``smallest``."""
    lengths = [capacity] * (tokens // capacity)
    rest, size = tokens % capacity, capacity // 2
    while rest and size >= smallest:
        if rest >= size:
            lengths.append(size)
            rest -= size
        size //= 2
    return lengths + [rest] * (rest > 0)


class HarmonicBins:
    """Open bins of one worker, one per class.

    A class holds pieces of length capacity/k (the last class: at most that), so k pieces fill a bin and no search for
    a fitting bin is needed. Only the pieces of unfilled bins wait, fewer than 2 * capacity / smallest.
    """

    def __init__(self, capacity: int, smallest: int, first_sequence: int):
        self.capacity, self.smallest, self.sequence = capacity, smallest, first_sequence
        self.open: dict[int, list[tuple]] = {}

    def add(self, piece: tuple, length: int) -> list[tuple]:
        """Takes a piece; returns the placed pieces of its bin if that fills it."""
        size = max(length, self.smallest)
        size = 1 << (size - 1).bit_length()
        waiting = self.open.setdefault(size, [])
        waiting.append((piece, length))
        return self._place(self.open.pop(size)) if len(waiting) * size >= self.capacity else []

    def close(self) -> list[tuple]:
        """Places what waits in unfilled bins, longest pieces first, so that together they leave one gap at the end."""
        rest, placed, bin_, used = sorted((p for b in self.open.values() for p in b), key=lambda p: -p[1]), [], [], 0
        for piece in rest:
            if used + piece[1] > self.capacity:
                placed += self._place(bin_)
                bin_, used = [], 0
            bin_.append(piece)
            used += piece[1]
        self.open = {}
        return placed + self._place(bin_)

    def _place(self, bin_: list[tuple]) -> list[tuple]:
        offset, placed = 0, []
        for piece, length in bin_:
            placed.append((*piece, self.sequence, offset))
            offset += length
        self.sequence += bool(bin_)
        return placed


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, smallest: int = 8) -> DataFrame:
    """One row per piece: its document, start, token ids (little-endian 32-bit), the document's token count, and the
    sequence and offset it goes to.

    Each document is its tokens followed by ``end_id``; a null or empty text is that id alone. Every partition packs on
    its own, without a shuffle, and leaves at most one sequence partly filled besides less than ``smallest`` tokens of
    room per document. Repeated rows are packed as often as they occur; an empty table gives no pieces. ``capacity``
    and ``smallest`` are powers of two.
    """
    columns = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]

    @returning_memory
    def partition(frames):
        bins = HarmonicBins(capacity, smallest, TaskContext.get().partitionId() << 40)
        for frame in frames:
            for run in text_runs(frame):
                placed = []
                for doc_id, text in zip(run["doc_id"].astype(object), run["text"]):
                    ids, start = np.append(encode(tokenizer, text), np.uint32(end_id)), 0
                    for length in cut(len(ids), capacity, smallest):
                        piece = doc_id, start, ids[start:start + length].astype("<u4").tobytes(), len(ids)
                        placed += bins.add(piece, length)
                        start += length
                yield pd.DataFrame(placed, columns=columns)
        yield pd.DataFrame(bins.close(), columns=columns)

    return texts(docs).mapInPandas(partition, PIECE_SCHEMA)
