import re
from itertools import permutations
from math import factorial

from meridian.llm import filter_audit

LONG = " ".join(f"word{i}" for i in range(120))
TEXTS = [(1, "short text", "en"), (2, "short text", "en"), (3, None, None), (4, "", "en"), (5, LONG, "en"), (6, LONG, "de"),
         (7, LONG + " 100%", "en"), (8, "same " * 150, "de"), (9, LONG.upper(), "de"), (10, "A B | C\x0bD\x1cE", "en"), (11, LONG, "en"),
         (12, " \t" + LONG + "\n", ""), (12, "an id used twice", "de"), (None, LONG, "de"), (13, "É" * 400 + "AAAA", "en")]
LABELS = [(1, 1, 0), (2, 1, 1), (5, None, 1), (6, 0, 0), (8, 1, None), (11, 1, 1), (11, 0, 1), (None, 1, 1)]


def slow(texts, labels, letters="ABCDE"):
    """Every order applied to every document, one by one."""
    docs = []
    for doc_id, text, lang in texts:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0d]+", text) if w]
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
                 "E": doc_id is not None and any((t or "") == text and i is not None and i < doc_id for i, t, _ in texts)}
        own = [row for row in labels if row[0] == doc_id and doc_id is not None]
        docs.append((lang or "", {f for f in letters if fails[f]}, any(r[1] == 1 for r in own), any(r[2] == 1 for r in own)))
    rows, shapley = {}, {}
    for part in {d[0] for d in docs}:
        for order in permutations(letters):
            left = [d for d in docs if d[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                failing = [d for d in docs if d[0] == part and letter in d[1]]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
                rows[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(len(d[1]) == 1 for d in failing),
                                                    sum(d[2] for d in gone), sum(d[3] for d in gone)]
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_every_order_equals_applying_it_document_by_document(spark):
    docs = spark.createDataFrame([(*row, "own") for row in TEXTS], "doc_id long, text string, lang string, fails string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit_documents(docs, labels).collect()}
    assert found == slow(TEXTS, LABELS)
    assert len(found) == 3 * factorial(5) * 5
    assert filter_audit.audit_documents(docs.limit(0), labels).count() == 0


def test_many_parts_are_not_cut_off(spark):
    rows = spark.range(3_100).selectExpr("cast(id as string) part", "true good", "false toxic", "id % 2 = 0 A", "id % 3 = 0 B", "cast(null as boolean) C",
                                          "false D", "true E")
    found = filter_audit.audit(rows, ["A", "B", "C", "D", "E"])
    assert found.count() == 3_100 * 600
    assert found.where("filter_order = 'EABCD' and step = 1 and removed = 1 and good_lost = 1 and kept = 0").count() == 3_100
