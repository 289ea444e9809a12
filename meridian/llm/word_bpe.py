"""Word-level BPE in numpy: many words are merged at once, and texts look their words up.

The symbols of all words lie in one flat array. Adjacent pairs get their rank by binary search over the sorted keys of
the merge table. A round takes the lowest rank of each word, merges that pair wherever the word has it and looks up
the pairs this made. Words without a known pair are finished and leave the array.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from meridian.llm.byte_tokens import byte_alphabet
from meridian.llm.tables import text_runs, texts

#: White space for str.split() that does not separate words here; texts with it are cut by SPACE.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
SPACE = regex.compile(r"[\t-\r \x85\p{Z}]+")
UNMERGED = np.iinfo(np.int64).max


class WordBpe:
    """Encoder and decoder of a ``tokenizers`` JSON file that lower-cases, drops white space and marks word ends.

    ``cached_words`` bounds the memory for words already encoded; it does not change results.
    """

    def __init__(self, path: str, cached_words: int = 400_000):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocab, end = data["model"]["vocab"], data["model"]["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in data["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pieces = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.inside, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for char, byte in byte_alphabet().items():
            self.inside[byte], self.last[byte] = vocab[char], vocab[char + end]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in data["model"]["merges"]]
        self.base = max([*vocab.values(), *self.special.values()]) + 1
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.strings = np.full(self.base, "", object)
        for token, i in (vocab | self.special).items():
            self.strings[i] = token
        self.cached_words = cached_words
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that starts at each position ``at``; UNMERGED where the table or the word has none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] * self.base + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[found] == key) & (owner[at] == owner[after]) & (after > at)
        return np.where(known, self.ranks[found], UNMERGED)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(token ids, owning word) of non-empty words, in order."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols, owner = self.inside[raw], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[raw[ends]]
        done = []
        rank = self._pair_ranks(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(rank, first)
            lowest = np.repeat(lowest, np.diff(np.append(first, len(owner))))
            over = lowest == UNMERGED
            if over.any():
                done.append((symbols[over], owner[over]))
            # In a run such as "aaa" neighbouring pairs overlap; the first, third, ... of the run are merged.
            spot = np.flatnonzero((rank == lowest) & ~over)
            fresh = np.append(True, np.diff(spot) > 1)[:len(spot)]
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(spot)), 0))
            spot = spot[(np.arange(len(spot)) - run) % 2 == 0]
            symbols[spot] = self.merged[rank[spot]]
            keep = ~over
            keep[spot + 1] = False
            spot = (np.cumsum(keep) - 1)[spot]
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            changed = np.append(spot, spot[spot > 0] - 1)
            rank[changed] = self._pair_ranks(symbols, owner, changed)
        symbols, owner = (np.concatenate(part) for part in zip(*done)) if done else (symbols, owner)
        order = np.argsort(owner, kind="stable")
        return symbols[order].astype(np.uint32), owner[order]

    def learn(self, words: set[str]) -> None:
        """Encodes words that are not cached yet."""
        new = sorted(words.difference(self.index))
        if not new:
            return
        pieces = [(i, piece.encode()) for i, word in enumerate(new) for piece in self.pieces.findall(word)]
        ids, owner = self.merge([piece for _, piece in pieces])
        word = np.array([i for i, _ in pieces], np.int64)[owner]
        counts = np.bincount(word, minlength=len(new))
        self.index.update(zip(new, range(len(self.starts) - 1, len(self.starts) - 1 + len(new))))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(counts))
        self.ids = np.append(self.ids, ids)

    def words(self, text: str) -> list[str]:
        """The normalized text cut at white space. Lower-casing goes by character, without the final sigma."""
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return SPACE.split(text) if SEPARATORS.search(text) else text.split()

    def encode_batch(self, batch: list[str]) -> list[np.ndarray]:
        """Token ids of each text; a special token spelled out in a text gives its id."""
        if len(self.index) > self.cached_words:
            self._forget()
        parts = [[part if part in self.special else self.words(part) for part in self.marks.split(text)]
                 for text in batch]
        self.learn({word for text in parts for part in text if isinstance(part, list) for word in part})
        return [np.concatenate([np.array([self.special[part]], np.uint32) if isinstance(part, str) else self._look_up(part)
                                for part in text]) for text in parts]

    def _look_up(self, words: list[str]) -> np.ndarray:
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        start, size = self.starts[at], self.starts[at + 1] - self.starts[at]
        return self.ids[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings, with spaces between, as the file names no decoder."""
        return " ".join(self.strings[ids].tolist())


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The encoder of a file, built once per worker process."""
    return WordBpe(path)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded) of every row: token ids as little-endian 32-bit numbers and the text decoded from them.

    A null, empty or blank text has no ids and decodes to an empty text; repeated rows each stay.
    """
    def batches(frames):
        bpe = word_bpe(tokenizer)
        for frame in frames:
            for run in text_runs(frame, 1 << 21):
                ids = bpe.encode_batch(run["text"].tolist())
                yield pd.DataFrame({"doc_id": run["doc_id"], "ids": [x.astype("<u4").tobytes() for x in ids],
                                    "decoded": [bpe.decode(x) for x in ids]})

    return texts(docs).mapInPandas(batches, "doc_id long, ids binary, decoded string")
