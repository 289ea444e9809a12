import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meridian.llm import edited_counts, packing, token_files, toxicity, url_filter, vectors, weighted_sampling, word_bpe

TEXTS = [None, "", " \n", "Hello world, it's 2024!", "x" * 3000, "Ça va? ΑΣ. <|endoftext|> aaaa", "one two  three\n\nfour " * 400]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_packed_pieces_hold_every_token_once(docs):
    rows = packing.pack(docs, vocabulary("byte_bpe_50k.json"), end_id=0).collect()
    for i, ids in enumerate(library_ids("byte_bpe_50k.json")):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist() == ids + [0]
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += len(r.ids) // 4
        assert end <= 1024
    assert packing.pack(docs.limit(0), vocabulary("byte_bpe_50k.json"), end_id=0).count() == 0


def test_token_files_read_back(spark, docs, scratch):
    token_files.write_token_files(docs, vocabulary("byte_bpe_50k.json"), 2, f"{scratch}/ids", block_tokens=100)
    start = 0
    for row, ids in zip(token_files.read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect(),
                        library_ids("byte_bpe_50k.json"), strict=True):
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids + [2])
        start += len(ids) + 1


def test_word_bpe_matches_the_library(docs):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    rows = word_bpe.encode_and_decode(docs, vocabulary("word_bpe_49k.json")).orderBy("doc_id").collect()
    for row, ids in zip(rows, library_ids("word_bpe_49k.json"), strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_edited_counts_equal_a_fresh_count():
    rng = random.Random(2)
    count = lambda text: len(word_bpe.word_bpe(vocabulary("word_bpe_49k.json")).pieces.findall(text))
    for _ in range(300):
        text = "".join(rng.choices("ab  \n.", k=rng.randint(0, 90)))
        tree = edited_counts.TokenTree(text, count, leaf_chars=6)
        for _ in range(5):
            at, gone, new = rng.randint(0, 99), rng.randint(0, 30), "".join(rng.choices("ab  ", k=rng.randint(0, 9)))
            at = min(at, len(text))
            text = text[:at] + new + text[at + gone:]
            tree.edit(at, gone, new)
            assert "".join(leaf for leaf, _ in tree.leaves) == text and tree.tokens == count(text)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    points = np.vstack([rng.standard_normal((300, 24)), np.ones((50, 24))])
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vectors.nearest(frame, frame.where("vec_id % 50 = 0"), k=5, block_rows=64).collect()
    hits = 0
    for q in range(0, 350, 50):
        gaps = np.linalg.norm(points - points[q], axis=1)
        gaps[q] = np.inf
        expected = np.lexsort((np.arange(350), gaps))[:5].tolist()
        hits += len(set(expected) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 35 and len(found) == 35


def test_allow_rules_go_before_block_rules_among_aliases(spark):
    link = '<link rel="canonical" href="http://bad.org/x">'
    rows = [(1, "http://bad.org/x", ""), (2, "https://other.net/y?q", link), (3, "http://free.org/z", None), (4, None, None),
            (5, "http://good.org/a", '<link href="/b" rel=canonical>'), (6, "http://good.org/b", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [("bad.org", "/", "block"), ("good.org", "/b", "allow")]
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge(pages, rules).collect()}
    assert found == {1: ("bad.org/", "block"), 2: (None, "block"), 3: (None, "allow"), 4: (None, "allow"),
                     5: (None, "allow"), 6: ("good.org/b", "allow")}


def test_every_stated_link_of_a_page_is_followed(spark):
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    rows = [(1, "http://a.org/d/one", canonical.format("http://b.org/x") + refresh.format("http://bad.org/x?url=y")),
            (2, "http://b.org/x", ""), (3, "http://c.org/d/two", canonical.format("page.php?q#f")), (4, "http://c.org/d/page.php", refresh.format("../up/./z")),
            (5, "http://c.org/up/z", refresh.format("//bad.org/x")), (6, "http://e.org", canonical.format("k")), (7, "http://e.org/k", refresh.format("http://bad.org/x")),
            (8, "http://f.org/d/y", canonical.format("?q") + refresh.format("mailto:bad.org"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_filter.judge(pages.union(spark.createDataFrame(
        [(9, "http://bad.org/x", None)], pages.schema)), [("bad.org", "/", "block")]).collect()}
    assert found == {i: "block" for i in range(1, 10) if i != 8} | {8: "allow"}


def test_automaton_finds_the_closest_stem():
    automaton = toxicity.StemAutomaton(["grumble", "snarl"])  # harmless stand-ins for a learned lexicon
    assert [automaton.find(w) for w in ("snarling", "snrl", "snaarl", "grvmble", "calm", "")] == [(0, 1), (1, 1), (1, 1), (1, 0), None, None]


def test_texts_that_share_their_longest_word_all_teach(spark):
    # Made-up comments; "grumblesome" stands in for an insult.
    rows = [(i, f"you{i} are{i} grumblesome today{i}", 1) for i in range(8)] + [(i, f"see{i} you{i} at{i} noon{i}", 0) for i in range(10, 40)]
    rows += [(i, rows[0][1], 0) for i in range(50, 60)]  # copies of the first, whose label counts
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    models = [toxicity.fit(d.select("doc_id", "text"), d.select("doc_id", "toxic")) for d in (docs, docs.orderBy(F.desc("doc_id")))]
    assert "grum" in models[0].stems and models[0] == models[1]
    assert models[0].probability({(models[0].stems.index("grum"), 0, False)}) > 0.5


def test_fingerprints_estimate_weighted_similarity(spark):
    words = [f"w{i}" for i in range(900)]
    frame = spark.createDataFrame([(1, " ".join(words[:600]), " ".join(words[200:800])), (2, "a b", "a  B"), (3, None, "")],
                                  "doc_id long, text string, other string")
    found = weighted_sampling.fingerprints(frame, ["text", "other"], samples=512)
    near = {r.doc_id: r.near for r in found.select("doc_id", weighted_sampling.likeness(F.col("text"), F.col("other")).alias("near")).collect()}
    assert abs(near[1] - 0.5) < 0.1 and near[2] == near[3] == 1


def test_very_long_white_space(spark, scratch):
    """Longer than the fast encoder can match; it must not fail the whole table."""
    texts = [" " * 1_500_000, "a" + "\n" * 1_500_000 + "b"]
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    edits = spark.createDataFrame([(0, 0, 0, 0, "")], "doc_id long, step int, start long, removed long, inserted string")
    path = vocabulary("byte_bpe_50k.json")
    pieces = packing.pack(docs, path, end_id=0).orderBy("doc_id", "start").collect()
    for i in range(2):
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces if r.doc_id == i]).tolist() == ids[i] + [0]
    token_files.write_token_files(docs, path, 2, f"{scratch}/ids")
    read = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in read] == [ids[0] + [2], ids[1] + [2]]
    counted = edited_counts.count_edited(docs, edits, path).orderBy("doc_id").collect()
    assert [r.tokens_before for r in counted] == [len(ids[0]), len(ids[1])]
