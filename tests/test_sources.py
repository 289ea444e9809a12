import json
import os

from pyspark.sql import functions as F

from meridian.operators import graph as G
from meridian.sources.graph_files import parse_rank_lines, read_embeddings_json, repeated_rank_nodes
from meridian.sources.mail_files import read_emails_csv


def test_embeddings_json_object(spark, scratch):
    path = f"{scratch}/embedding.json"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(json.dumps({"1": [0.5, -0.25], "12": [0.0, 1.0]}, indent=2))
    got = sorted((r.node, r.embedding) for r in read_embeddings_json(spark, path).collect())
    assert got == [(1, [0.5, -0.25]), (12, [0.0, 1.0])]
    with open(path, "w", encoding="utf-8") as handle:
        handle.write('{"5": null, "6": [], "7": [1e-3, null], "8": null}')
    got = {r.node: r.embedding for r in read_embeddings_json(spark, path).collect()}
    assert got == {5: None, 6: [], 7: [0.001, None], 8: None}


def test_rank_lines_round_trip(spark):
    ranks = spark.createDataFrame([(1, -0.25), (2, 0.1), (3, -0.0)], "node bigint, rank double")
    lines = ranks.select(G.rank_line(F.col("node"), F.col("rank")).alias("line"))
    assert sorted(r.line for r in lines.collect()) == ["1,-0.25", "2,0.10", "3,-0.00"]
    back = {r.node: r.rank for r in parse_rank_lines(lines).collect()}
    assert back == {1: -0.25, 2: 0.1, 3: 0.0}
    assert repeated_rank_nodes(parse_rank_lines(lines.union(lines.limit(1)))).count() == 1


def test_emails_csv_multiline(spark, scratch):
    path = f"{scratch}/emails.csv"
    # Two made-up emails; the second body spans lines and holds a quoted comma.
    with open(path, "w", encoding="utf-8") as handle:
        handle.write('Subject,Message,Spam/Ham\nhello,"short body",ham\noffer,"line one\nline ""two"", end",spam\n')
    got = sorted((r.subject, r.message, r.spam_ham) for r in read_emails_csv(spark, path).collect())
    assert got == [("hello", "short body", "ham"), ("offer", 'line one\nline "two", end', "spam")]
    ids = {r.subject: r.message_id for r in read_emails_csv(spark, path).collect()}
    # The same emails in another order, over two files.
    for number, row in enumerate(['offer,"line one\nline ""two"", end",spam', 'hello,"short body",ham']):
        os.makedirs(f"{scratch}/parts", exist_ok=True)
        with open(f"{scratch}/parts/{number}.csv", "w", encoding="utf-8") as handle:
            handle.write(f"Subject,Message,Spam/Ham\n{row}\n")
    assert ids == {r.subject: r.message_id for r in read_emails_csv(spark, f"{scratch}/parts").collect()}
