"""Operators that prepare text corpora for language-model training: fingerprints, duplicates, search, packing,
tokens, filters. Nothing outside this subpackage imports it."""
