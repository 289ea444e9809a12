"""Byte-level BPE token ids of a vocabulary file in the ``tokenizers`` JSON format."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, mapped back to the byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a vocabulary file, built once per worker process. A vocabulary whose ids follow the order of its
    merges gives the same ids as the ``tokenizers`` library, at several times its speed."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    special = {token["content"]: token["id"] for token in data["added_tokens"]}
    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): i for token, i in data["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def library_encoder(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode(path: str, text: str) -> np.ndarray:
    """Token ids of a text, without added start or end; a special token spelled out in the text gives its id.

    The fast encoder's pattern matcher gives up on very long white space. Such texts go to the ``tokenizers`` library.
    """
    try:
        return np.asarray(byte_encoder(path).encode_to_numpy(text, allowed_special="all"), np.uint32)
    except ValueError:
        return np.asarray(library_encoder(path).encode(text, add_special_tokens=False).ids, np.uint32)
