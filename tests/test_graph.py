import json
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meridian.operators import graph as G
from meridian.plans import graph as P
from meridian.plans import graph_sql as S
from tests.oracle import assert_same, read_parts

CASES = [
    (P.parse_link_lines, S.PARSE_LINK_LINES),
    (P.link_adjacency_lists, S.LINK_ADJACENCY_LISTS),
    (P.adjacency_text_lines, S.ADJACENCY_TEXT_LINES),
    (P.validate_node_vectors, S.VALIDATE_NODE_VECTORS),
    (P.edge_cosine_similarity, S.EDGE_COSINE_SIMILARITY),
    (P.initial_ranks, S.INITIAL_RANKS),
    (P.rank_contributions, S.RANK_CONTRIBUTIONS),
    (P.nodes_without_inlinks, S.NODES_WITHOUT_INLINKS),
    (P.pagerank_step, S.PAGERANK_STEP),
    (P.rank_convergence_check, S.RANK_CONVERGENCE_CHECK),
    (P.embedding_pagerank, S.rank_iteration_sql("ranks", steps=12)),
    (P.pagerank_convergence_log, S.rank_iteration_sql("log", steps=12)),
    (P.embedding_pagerank_unrounded, S.rank_iteration_sql("ranks", steps=12, rounded=False)),
    (P.rank_delta_report, S.RANK_DELTA_REPORT),
    (P.suggest_page_links, S.SUGGEST_PAGE_LINKS),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_check_sql(spark, data_root, sf, query, sql):
    data_dir = f"{data_root}/{sf}"
    assert_same(query(spark, data_dir), data_dir, sql)


# A made-up graph of five pages. Its vectors make cosines of 0, 0.6, 0.8 and 1 or their opposites, so that the ranks after
# each step can be worked out by hand: page 20 gets 0.15 + 0.85 * (0.6 / 3 + 0.8 / 1) = 1 in the first.
SAMPLE_EDGES = ["10 20", "10\t30", "10 40", "20 30", "20   40", "30 20", "40 10", "50 10"]
SAMPLE_VECTORS = {10: [1.0, 0.0], 20: [3.0, 4.0], 30: [0.0, 2.0], 40: [-5.0, 0.0], 50: [0.0, -1.0]}
STEP_1 = {10: -0.7, 20: 1.0, 30: 0.49, 40: -0.39, 50: 0.15}
LAST_STEP = {10: 0.07, 20: 0.56, 30: 0.27, 40: -0.08, 50: 0.15}


def _sample(spark, extra_lines=()):
    lines = spark.createDataFrame([(x,) for x in list(SAMPLE_EDGES) + list(extra_lines)], "line string")
    vectors = spark.createDataFrame(list(SAMPLE_VECTORS.items()), "node bigint, embedding array<double>")
    return lines, vectors


def test_sample_first_step_and_convergence(spark, scratch):
    lines, vectors = _sample(spark, ["# comment", "", "   ", "7 x", "1 2 3", "1.5 2"])
    graph = P.build_rank_graph(spark, lines, vectors, f"{scratch}/run")
    sims = {(r.src, r.dst): r.similarity for r in graph.similarity.collect()}
    assert [sims[pair] for pair in ((10, 20), (20, 40), (40, 10), (50, 10))] == pytest.approx([0.6, -0.6, -1, 0])
    step = {r.node: r.rank for r in G.rank_step(graph.weights, graph.nodes, G.initial_ranks(graph.similarity)).collect()}
    assert step == STEP_1
    ranks, log = P.iterate_ranks(spark, graph, f"{scratch}/run")
    assert {r.node: r.rank for r in ranks.collect()} == LAST_STEP
    assert {r.iteration for r in ranks.collect()} == {3}
    assert sorted(tuple(r) for r in log.collect()) == [(1, 1, 5), (2, 3, 5), (3, 5, 5)]
    from meridian.attempts import latest_attempts
    assert sorted(read_parts(latest_attempts(spark, f"{scratch}/run/rank_text")[1])) == ["10,-0.70", "20,1.00", "30,0.49", "40,-0.39", "50,0.15"]


def test_links_of_hubs_are_dealt_and_need_no_shuffle_to_be_written(spark):
    # A made-up graph in which page 0 links to every page and every page to page 1.
    edges = spark.createDataFrame([(0, i) for i in range(60)] * 2 + [(i, 1) for i in range(60)], "src bigint, dst bigint")
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(55)], "node bigint, embedding array<double>")
    ok = G.usable_vectors(vectors)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = G.weighted_links(edges, ok, links_per_part=20)
        assert sorted(map(tuple, links.drop("part").collect())) == sorted(map(tuple, G.similarity_edges(edges, ok).collect()))
        assert {r.src for r in links.where("part > 0").collect()} == {0}
        plan = links.repartition(8, "src", "part")._jdf.queryExecution().executedPlan().toString()
        assert "REPARTITION_BY_NUM" not in plan and "hashpartitioning(src" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_links_are_not_sorted_to_meet_their_source(spark):
    edges = spark.createDataFrame([(i, i % 7) for i in range(30)], "src bigint, dst bigint")
    ok = G.usable_vectors(spark.createDataFrame([(i, [1.0, float(i)]) for i in range(30)], "node bigint, embedding array<double>"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for links in (G.weighted_links(edges, ok), G.similarity_edges(edges, ok)):
            # The source's vector is joined last, at the top of the plan.
            joins = re.findall(r"(\w+Join) \[(\w+)#", links._jdf.queryExecution().executedPlan().toString())
            assert joins[0] == ("ShuffledHashJoin", "src")
            assert ("SortMergeJoin", "dst") in joins
        weights = spark.createDataFrame([(1, 2, 0.5, 1, 0)], "src bigint, dst bigint, similarity double, multiplicity bigint, part bigint")
        ranks = spark.createDataFrame([(1, 1.0, 1, 0)], "node bigint, rank double, out_degree bigint, part bigint")
        assert "ShuffledHashJoin" in G.contributions(weights, ranks)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_resume_after_a_stop_gives_the_same_result(spark, scratch):
    lines, vectors = _sample(spark)
    graph = P.build_rank_graph(spark, lines, vectors, f"{scratch}/run")
    first, _ = P.iterate_ranks(spark, graph, f"{scratch}/run", max_iter=1)
    assert {r.iteration for r in first.collect()} == {1}
    resumed, log = P.iterate_ranks(spark, graph, f"{scratch}/run")
    assert {r.node: r.rank for r in resumed.collect()} == LAST_STEP
    assert sorted(r.iteration for r in log.collect()) == [1, 2, 3]


def test_parsing_rules(spark):
    lines = spark.createDataFrame([(x,) for x in [
        "10\t20", " 10 20 ", "10 \t 20", "# 1 2", "", "\t", "1", "1 2 3", "a 2", "1.0 2",
        "99999999999999999999 1", "-1 2", "3 3"]], "line string")
    assert sorted(tuple(r) for r in G.parse_link_lines(lines).collect()) == [(3, 3), (10, 20), (10, 20), (10, 20)]
    assert G.rejected_link_lines(lines).count() == 6


def test_vector_faults(spark):
    lines = spark.createDataFrame([("1 2",), ("2 3",), ("3 4",), ("4 5",), ("5 6",)], "line string")
    vectors = spark.createDataFrame([
        (1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, [1.0]), (4, None), (5, [1.0, None]), (7, [0.5, 0.5])],
        "node bigint, embedding array<double>")
    status = {r.node: r.status for r in G.validate_vectors(G.parse_link_lines(lines), vectors).collect()}
    assert status == {1: "ok", 2: "zero", 3: "bad_length", 4: "null", 5: "null", 6: "missing", 7: "ok"}


def test_adjacency_round_trip(spark, scratch):
    lines = spark.createDataFrame([(x,) for x in ["1 5", "1 3", "1 5", "12 1", "1 1"]], "line string")
    adj = G.adjacency_lists(G.parse_link_lines(lines))
    text = adj.select("src", G.adjacency_line(F.col("src"), F.col("dsts")).alias("line"))
    assert sorted(r.line for r in text.collect()) == ["1$[1, 3, 5, 5]", "12$[1]"]
    back = G.parse_adjacency_lines(text.select("line"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in adj.collect())


def test_adjacency_job_writes_outputs(spark, scratch, data_root):
    adj = P.run_adjacency_job(spark, f"{data_root}/sf0.001/link_lines.parquet", f"{scratch}/out")
    lines = read_parts(f"{scratch}/out/adjacency")
    assert len(lines) == adj.count()
    assert all(x.endswith(",1") for x in read_parts(f"{scratch}/out/start_ranks"))


def test_rank_job_quarantines_and_resumes(spark, scratch):
    lines, vectors = _sample(spark, ["# header", "7 x", "10 9"])
    lines.write.parquet(f"{scratch}/lines.parquet")
    vectors.write.parquet(f"{scratch}/vectors.parquet")
    first = P.run_rank_job(spark, f"{scratch}/lines.parquet", f"{scratch}/vectors.parquet", f"{scratch}/run",
                           max_iter=1)
    assert {r.iteration for r in first.collect()} == {1}
    final = P.run_rank_job(spark, f"{scratch}/lines.parquet", f"{scratch}/vectors.parquet", f"{scratch}/run")
    assert {r.node: r.rank for r in final.collect()} == LAST_STEP
    from meridian.attempts import latest_attempts
    rejected = spark.read.parquet(latest_attempts(spark, f"{scratch}/run/quarantine/lines")[0]).collect()
    assert [r.line for r in rejected] == ["7 x"]
    edges = spark.read.parquet(latest_attempts(spark, f"{scratch}/run/quarantine/edges")[0]).collect()
    assert [(r.src, r.dst, r.dst_status) for r in edges] == [(10, 9, "missing")]


def test_single_steps_read_the_link_table_once(spark, data_root):
    for query in (P.pagerank_step, P.rank_convergence_check, P.rank_contributions, P.nodes_without_inlinks):
        # The similarities are computed once and stored; the result reads only those.
        assert not [f for f in query(spark, f"{data_root}/sf0.001").inputFiles() if "link_lines" in f]


def test_single_steps_list_the_pages_once(spark, data_root):
    for query in (P.rank_convergence_check, P.pagerank_step):
        # Listing the pages takes a union of sources and targets; the result only reads the stored list.
        assert "Union" not in query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()


def test_rank_steps_leave_few_catalog_entries(spark, data_root):
    before = len(spark.catalog.listTables())
    P.embedding_pagerank(spark, f"{data_root}/sf0.001").count()
    # The weights, the pages and the newest ranks.
    assert len(spark.catalog.listTables()) - before == 3


def test_links_over_a_hub_are_dealt_over_parts(spark):
    """Made-up links: a third of all pages link to page 0, which links to a third of them."""
    rng = random.Random(4)
    links = {(i, 0) for i in range(1, 60)} | {(0, i) for i in range(40, 130)} | {(rng.randrange(130), rng.randrange(130)) for _ in range(300)}
    df = spark.createDataFrame(sorted(links), "src bigint, dst bigint")
    want = Counter((a, d) for a, b in links for c, d in links if b == c and a != d)
    for paths_per_part in (7, 10 ** 6):
        assert {(r.src, r.dst): r.multiplicity for r in G.two_step_links(df, paths_per_part).collect()} == want


def test_rank_job_reads_folders_of_text_and_json(spark, scratch):
    lines, vectors = _sample(spark, ["x y"])
    lines.repartition(3).write.text(f"{scratch}/links")
    os.makedirs(f"{scratch}/vectors")
    for name, nodes in (("a.json", [10, 20, 30]), ("b.json", [40, 50])):
        with open(f"{scratch}/vectors/{name}", "w") as file:
            json.dump({str(node): SAMPLE_VECTORS[node] for node in nodes} | ({"60": None} if name == "b.json" else {}), file)
    ranks = P.run_rank_job(spark, f"{scratch}/links", f"{scratch}/vectors", f"{scratch}/run")
    assert {r.node: r.rank for r in ranks.collect()} == LAST_STEP
    out = {name: P.latest_attempts(spark, f"{scratch}/run/{name}") for name in ("adjacency", "start_ranks", "quarantine/lines", "quarantine/vectors", "rank_text")}
    assert read_parts(out["adjacency"][0])[0] == "10$[20, 30, 40]"
    assert read_parts(out["start_ranks"][0]) == ["10,1", "20,1", "30,1", "40,1", "50,1"]
    assert "20,0.56" in read_parts(out["rank_text"][3])
    assert [r.line for r in spark.read.parquet(out["quarantine/lines"][0]).collect()] == ["x y"]
    assert [(r.node, r.status) for r in spark.read.parquet(out["quarantine/vectors"][0]).collect()] == [(60, "null")]
