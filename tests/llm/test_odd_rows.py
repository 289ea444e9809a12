import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meridian.llm import edited_counts, packing, queries, repeats, simhash, token_files, toxicity, vectors, weighted_sampling

PASSAGE = " ".join(f"word{i}" for i in range(90))
TEXTS = [(1, PASSAGE), (1, PASSAGE), (2, None), (3, ""), (None, "no id"), (4, None), (5, "another text of a few words")]
# Extra columns that bear the names of results and of steps on the way to them.
CLASHES = ["kept", "n_removed", "n_spans", "toxicity", "fp", "component_id", "ids", "term", "word", "bin", "weight", "start"]


@pytest.fixture()
def docs(spark):
    rows = spark.createDataFrame(TEXTS, "doc_id long, text string")
    return rows.select("*", *(F.lit(f"own {name}").alias(name) for name in CLASHES))


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


ALL = [1, 1, 2, 3, 4, 5, None]


def test_every_row_has_a_result(spark, docs, scratch):
    vocabulary = queries.vocabulary("byte_bpe_50k.json")
    edits = spark.createDataFrame([(1, 0, 3, 2, "x"), (2, 0, None, None, None), (77, 0, 1, 1, "y"), (None, 0, 1, 1, "z")],
                                  "doc_id long, step int, start long, removed long, inserted string")
    model = toxicity.ToxicityModel(["grumble"], {(0, 0, False): 3.0}, -1.0, 1.0)
    operators = [
        lambda d: packing.pack(d, vocabulary, end_id=0).where("start = 0"),
        lambda d: repeats.without_repeats(d, length=400),
        lambda d: simhash.near_duplicates(d),
        lambda d: toxicity.with_score(d, model),
        lambda d: edited_counts.count_edited(d, edits, vocabulary),
        lambda d: weighted_sampling.fingerprints(d, ["text"]),
    ]
    for operator in operators:
        assert ids(operator(docs)) == ALL
        assert operator(docs.limit(0)).count() == 0
    token_files.write_token_files(docs, vocabulary, 2, f"{scratch}/ids")
    assert ids(token_files.read_token_files(spark, f"{scratch}/ids")) == ALL


def test_vectors_without_a_direction_take_no_part(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], "a"), (100, [1.0, 0.1], "b"), (3, None, "c"), (4, [0.0, 0.0], "d"), (5, [1.0, None], "e")],
                                 "vec_id long, embedding array<double>, score string")
    found = sorted((r.query_id, r["rank"], r.vec_id) for r in vectors.nearest(rows, rows.where("vec_id % 100 = 0")).collect())
    assert found == [(0, 1, 100), (100, 1, 0)]


def test_a_repeated_query_row_is_asked_once(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(8)] + [(0, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = [(r["rank"], r.vec_id) for r in vectors.nearest(rows, rows.where("vec_id = 0"), k=4).orderBy("rank").collect()]
    assert found == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert vectors.nearest(rows.limit(0), rows.limit(0)).count() == 0


def test_stages_keep_the_columns_of_documents(spark, docs, scratch):
    spark.createDataFrame([(1, 0), (5, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        assert {r.kept for r in kept.collect()} == {"own kept"}


def test_near_copies_are_told_by_text_not_by_id(spark, scratch):
    own = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    rows = [(None, own[0]), (7, own[1]), (7, own[2]), (8, own[3]), (5, own[3]), (None, own[3]), (None, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, scratch).collect()]
    assert sorted(kept, key=str) == sorted([(None, own[0]), (7, own[1]), (7, own[2]), (5, own[3]), (9, "")], key=str)


def test_cuts_drop_broken_characters_only(spark, scratch):
    shared = "é" * 200
    rows = [(1, "\ufffd\x1a1 own \x1a" + shared + "ê\ufffd end"), (2, "other " + shared + "ë")]  # é, ê and ë share their first byte
    kept = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert {r.doc_id: r.text for r in kept.collect()} == {1: "\ufffd\x1a1 own \x1a\ufffd end", 2: "other "}


def test_whole_pipeline(spark, scratch):
    """Made-up documents: toxic ones, copies, a shared passage, rows without an id."""
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    toxic = [(i, f"{words(f't{i}x', 12)} you grumblehead {words(f'u{i}x', 5)}") for i in range(30)]
    clean = [(i, words(f"c{i}x", 30)) for i in range(100, 130)]
    shared = words("shared", 60)
    rows = [*toxic, *clean, (200, clean[0][1]), (201, words("p", 30) + " " + shared), (202, shared + " " + words("q", 30)), (None, words("n", 20))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i, _ in toxic + clean], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    pieces = sorted(corpus_pipeline.run(spark, scratch).collect(), key=lambda r: (str(r.doc_id), r.start))
    tokenizer = Tokenizer.from_file(queries.vocabulary("byte_bpe_50k.json"))
    found = {}
    for piece in pieces:
        found.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4").tolist())
    texts = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in found.items()}
    assert all(ids[-1] == 0 for ids in found.values())
    assert texts == dict(clean) | {201: words("p", 30) + " ", 202: " " + words("q", 30), None: words("n", 20)}


def test_a_passage_of_51_words_is_cut_from_different_documents(spark, scratch):
    passage = " ".join(f"w{i:04}" for i in range(51))  # 305 bytes
    own = {i: " ".join(f"own{i}x{j}" for j in range(60)) for i in (1, 2, 3)}
    rows = [(1, f"{own[1]}\n{passage}\r"), (2, f"{passage}\t{own[2]}"), (3, own[3])]
    kept = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert {r.doc_id: r.text for r in kept.collect()} == {1: f"{own[1]}\n\r", 2: f"\t{own[2]}", 3: own[3]}


def test_held_out_labels_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    scored = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").where("toxic is not null")
    right = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share")).collect()}
    assert right[0] > 0.98 and right[1] > 0.9
