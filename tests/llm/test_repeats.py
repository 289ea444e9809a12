import random
from collections import Counter

from meridian.llm import repeats


def slow(texts, length):
    """(kept bytes, removed, runs) per text, string by string."""
    texts = [(text or "").encode() for text in texts]
    seen = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    found = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.append((bytes(b for b, g in zip(text, gone) if not g), sum(gone), runs))
    return found


def test_matches_brute_force(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé ", k=rng.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, long_run = text(40), "a" * 150
    texts = [None, "", "short", passage, text(80), text(10) + passage + text(9), passage[:70] + text(50) + passage[30:],
             long_run + text(20), text(5) + long_run + "b", passage + "x" + passage, text(60), "ab" * 90, "ba" * 70]
    texts += [texts[4]] * 3 + [texts[10][:90] + "!" + texts[10][90:]] + [texts[10][i:i + 47] for i in (0, 3, 100)]
    texts += [passage[:i] + text(8) + passage[i:] for i in range(0, 120, 7)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, at string")
    for length, reaches in ((48, (32, 8, 1)), (41, (17, 1))):
        found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.without_repeats(docs, length, reaches).collect()}
        assert [found[i] for i in range(len(texts))] == slow(texts, length)
    assert repeats.without_repeats(docs.limit(0)).count() == 0
