"""Link-graph jobs over ``link_lines`` and ``node_vectors``: parsing, adjacency lists, and the rank of every page
when links are weighted by the cosine similarity of page embeddings.

The rank iteration writes every step's ranks and a convergence-log row to its run folder on shared storage. Each
step reads the previous step back from there, so lineage never grows, a lost executor costs at most one step, and
a stopped run resumes from its last completed step with the same result.
"""

from __future__ import annotations

import datetime
import hashlib
from dataclasses import dataclass

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import graph as G
from meridian.attempts import attempt_folder, latest_attempts
from meridian.session import list_dir, new_run_dir, stored
from meridian.sources.graph_files import read_embeddings_json
from meridian.sources.tables import read_table
from meridian.sources.text_sinks import write_lines

LOG_SCHEMA = ("iteration int, n_stable bigint, n_total bigint, ranks_path string, started_at timestamp_ntz, "
              "finished_at timestamp_ntz")


@dataclass
class RankGraph:
    """The parsed links, the validated vectors and the fixed inputs of every rank step."""

    edges: DataFrame
    validated: DataFrame
    similarity: DataFrame
    weights: DataFrame
    nodes: DataFrame
    buckets: int
    run_dir: str


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    # Every line goes through a pattern match, so a single-file table is first spread over all cores.
    return read_table(spark, data_dir, "link_lines", ["line"], rebalance=True)


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "node_vectors", ["node", "embedding"])


def _table_name(path: str) -> str:
    return "meridian_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:20]


def write_bucketed(spark: SparkSession, df: DataFrame, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Writes ``df`` to the new folder ``path`` as a table bucketed and sorted by ``keys`` and returns it read back.

    Tables bucketed the same way on their join keys join bucket against bucket, without any shuffle. The data is
    first hash-partitioned by the keys so that each task writes one file per bucket.
    """
    name = _table_name(path)
    (df.repartition(buckets, *keys).write.mode("errorifexists").bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", path).saveAsTable(name))
    return spark.table(name)


def open_bucketed(spark: SparkSession, path: str, schema: str, key: str, buckets: int) -> DataFrame:
    """Reads a table written by :func:`write_bucketed`, registering it again in a new session."""
    name = _table_name(path)
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
                  f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def build_rank_graph(spark: SparkSession, lines: DataFrame, vectors: DataFrame, run_dir: str | None = None,
                     buckets: int | None = None) -> RankGraph:
    """Parses and validates once, computes the similarity of each distinct link once, then writes the weight table.

    The weight table (similarity and multiplicity per distinct link) is bucketed by source page and part of its links, the
    page list (with out-degrees) by page, with the same bucket count as the rank tables. In a rank step
    the links therefore stay where they are; only ranks, one row per page and part, are shuffled to them.
    """
    run_dir = run_dir or new_run_dir(spark, "rank_graph")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = G.parse_link_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    common = G.common_length(vectors)
    validated = G.validate_vectors(edges, vectors, common)
    ok = G.usable_vectors(vectors, common)
    weights = write_bucketed(spark, G.weighted_links(edges, ok), attempt_folder(f"{run_dir}/graph/weights", 0),
                             ["src", "part"], n)
    nodes = write_bucketed(spark, G.rank_nodes(weights), attempt_folder(f"{run_dir}/graph/nodes", 0), ["node"], n)
    return RankGraph(edges, validated, weights.drop("part"), weights, nodes, n, run_dir)


RANKS_SCHEMA = "node bigint, rank double"


def _committed_steps(spark: SparkSession, run_dir: str) -> dict[int, dict]:
    """Log rows of the completed steps by iteration; a step counts once its log row is written (last)."""
    return {k: spark.read.schema(LOG_SCHEMA).parquet(path).first().asDict()
            for k, path in latest_attempts(spark, f"{run_dir}/log").items()}


def _commit(spark: SparkSession, run_dir: str, k: int, n_stable, n_total, ranks_path: str,
            started_at: datetime.datetime) -> dict:
    """Writes step ``k``'s log row (with its wall-clock start and end), which marks the step as complete."""
    row = (k, n_stable, n_total, ranks_path, started_at, datetime.datetime.now())
    (spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("errorifexists")
     .parquet(attempt_folder(f"{run_dir}/log", k)))
    return dict(zip(["iteration", "n_stable", "n_total", "ranks_path", "started_at", "finished_at"], row))


def iterate_ranks(spark: SparkSession, graph: RankGraph, run_dir: str, tol: float = 0.5, max_iter: int = 100,
                  rounded: bool = True) -> tuple[DataFrame, DataFrame]:
    """Applies rank steps until every page moves by less than ``tol`` or ``max_iter`` steps ran.

    Returns the newest ranks (with their iteration) and the convergence log (the stored log rows also keep each
    step's wall-clock start and end, which the returned rows leave out). Each step's ranks are a new table
    bucketed by page in ``run_dir``; rounded runs also write them as ``node,rank`` text lines. Calling again with the
    same ``run_dir`` resumes after the last completed step; a step cut short is simply done again in a new folder.
    """
    n = graph.buckets

    def ranks_at(path: str) -> DataFrame:
        return open_bucketed(spark, path, RANKS_SCHEMA, "node", n)

    steps = _committed_steps(spark, run_dir)
    if 0 not in steps:
        started = datetime.datetime.now()
        path = attempt_folder(f"{run_dir}/ranks", 0)
        write_bucketed(spark, G.initial_ranks(graph.similarity), path, ["node"], n)
        steps[0] = _commit(spark, run_dir, 0, None, None, path, started)
    k = max(steps)
    converged = k > 0 and steps[k]["n_stable"] == steps[k]["n_total"]
    while not converged and k < max_iter:
        started = datetime.datetime.now()
        prev = ranks_at(steps[k]["ranks_path"])
        step = G.rank_step(graph.weights, graph.nodes, prev, rounded=rounded)
        path = attempt_folder(f"{run_dir}/ranks", k + 1)
        new = write_bucketed(spark, step, path, ["node"], n)
        if rounded:
            write_lines(new, attempt_folder(f"{run_dir}/rank_text", k + 1), G.rank_line(F.col("node"), F.col("rank")))
        stats = G.convergence(prev, new, tol).first()
        # The files stay; only the catalog's entry of the step before goes, so that entries do not pile up.
        spark.sql(f"DROP TABLE IF EXISTS {_table_name(steps[k]['ranks_path'])}")
        k += 1
        steps[k] = _commit(spark, run_dir, k, stats["n_stable"], stats["n_total"], path, started)
        converged = bool(stats["converged"])
    ranks = ranks_at(steps[k]["ranks_path"]).withColumn("iteration", F.lit(k).cast("int"))
    rows = [(i, steps[i]["n_stable"], steps[i]["n_total"]) for i in range(1, k + 1)]
    return ranks, spark.createDataFrame(rows, "iteration int, n_stable bigint, n_total bigint")


def _graph(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> RankGraph:
    return build_rank_graph(spark, _lines(spark, data_dir), _vectors(spark, data_dir), run_dir)


def parse_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst) per well-formed link line."""
    return G.parse_link_lines(_lines(spark, data_dir))


def link_adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source page's sorted out-link list and out-degree."""
    return G.adjacency_lists(parse_link_lines(spark, data_dir))


def adjacency_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adjacency lists as ``src$[d1, d2]`` text."""
    adj = link_adjacency_lists(spark, data_dir)
    return adj.select("src", G.adjacency_line(F.col("src"), F.col("dsts")).alias("line"))


def validate_node_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its vector length and status."""
    lines = _lines(spark, data_dir)
    return G.validate_vectors(G.parse_link_lines(lines), _vectors(spark, data_dir)).drop("embedding")


def _similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity edges of the rank graph, written once for queries that read them several times."""
    return stored(edge_cosine_similarity(spark, data_dir), "similarity")


def edge_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity and multiplicity of every distinct rank-graph link."""
    vectors = _vectors(spark, data_dir)
    return G.similarity_edges(G.parse_link_lines(_lines(spark, data_dir)), G.usable_vectors(vectors))


def suggest_page_links(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each page, the ``k`` most similar pages that are two links away but not linked yet."""
    ok = stored(G.usable_vectors(_vectors(spark, data_dir)), "usable-vectors")
    edges = G.parse_link_lines(_lines(spark, data_dir)).distinct()
    links = edges.join(ok.select(F.col("node").alias("src")), "src", "left_semi").join(
        ok.select(F.col("node").alias("dst")), "dst", "left_semi")
    return G.suggested_links(stored(links.select("src", "dst"), "rank-links"), ok, k)


def _pages(spark: SparkSession, similarity: DataFrame) -> DataFrame:
    """Pages of the rank graph, written once in buckets, since a rank step reads them twice."""
    return write_bucketed(spark, G.rank_nodes(similarity), new_run_dir(spark, "rank_pages"), ["node"],
                          int(spark.conf.get("spark.sql.shuffle.partitions")))


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 1 for every page with an out-link in the rank graph."""
    return G.initial_ranks(edge_cosine_similarity(spark, data_dir))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each distinct link passes to its target in the first step."""
    sim = _similarity(spark, data_dir)
    return G.contributions(G.rank_weights(sim), G.rank_copies(G.rank_nodes(sim), G.initial_ranks(sim)))


def nodes_without_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked pages that no rank-graph link points to."""
    sim = _similarity(spark, data_dir)
    return G.initial_ranks(sim).select("node").join(sim.select(F.col("dst").alias("node")), "node", "left_anti")


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first rank step from the starting ranks, rounded to 2 decimals."""
    sim = _similarity(spark, data_dir)
    return G.rank_step(G.rank_weights(sim), _pages(spark, sim), G.initial_ranks(sim))


def rank_convergence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pages moved by less than 0.5 in the first step."""
    sim = _similarity(spark, data_dir)
    start = G.initial_ranks(sim)
    return G.convergence(start, G.rank_step(G.rank_weights(sim), _pages(spark, sim), start), 0.5)


def _run(spark: SparkSession, data_dir: str, rounded: bool = True) -> tuple[DataFrame, DataFrame]:
    run_dir = new_run_dir(spark, "embedding_pagerank" if rounded else "embedding_pagerank_unrounded")
    return iterate_ranks(spark, _graph(spark, data_dir, run_dir), run_dir, rounded=rounded)


def embedding_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks after iterating to convergence (tol 0.5, at most 100 steps), with the final iteration."""
    return _run(spark, data_dir)[0]


def pagerank_convergence_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per step of the rank iteration."""
    return _run(spark, data_dir)[1]


def embedding_pagerank_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank iteration without rounding between steps."""
    return _run(spark, data_dir, rounded=False)[0]


def rank_delta_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: rank after the first step, final rank, the change between them, and the final iteration.

    Shows which pages the similarity weighting moves most once the iteration settles.
    """
    run_dir = new_run_dir(spark, "rank_delta_report")
    graph = _graph(spark, data_dir, run_dir)
    final, _ = iterate_ranks(spark, graph, run_dir)
    first_path = _committed_steps(spark, run_dir)[1]["ranks_path"]
    first = open_bucketed(spark, first_path, RANKS_SCHEMA, "node", graph.buckets)
    return (final.join(first.withColumnRenamed("rank", "first_rank"), "node", "inner")
            .select("node", "first_rank", F.col("rank").alias("final_rank"),
                    (F.col("rank") - F.col("first_rank")).alias("change"), "iteration"))


def rank_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final ranks as ``node,rank`` text."""
    ranks = embedding_pagerank(spark, data_dir)
    return ranks.select("node", G.rank_line(F.col("node"), F.col("rank")).alias("line"))


def _is_parquet(spark: SparkSession, path: str) -> bool:
    """Whether a path is a Parquet table, by its own name or its files' names."""
    return path.rstrip("/").endswith(".parquet") or any(name.endswith(".parquet") for name in list_dir(spark, path))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    if _is_parquet(spark, path):
        return spark.read.parquet(path).select("line")
    return spark.read.text(path).withColumnRenamed("value", "line")


def run_adjacency_job(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Parses link lines, writes adjacency text, starting ranks (``src,1``) and the rejected lines."""
    lines = _read_lines(spark, lines_path)
    adj = G.adjacency_lists(G.parse_link_lines(lines))
    write_lines(adj, f"{out_dir}/adjacency", G.adjacency_line(F.col("src"), F.col("dsts")), order=["src"])
    write_lines(adj, f"{out_dir}/start_ranks", F.concat(F.col("src").cast("string"), F.lit(",1")), order=["src"])
    G.rejected_link_lines(lines).write.parquet(f"{out_dir}/quarantine")
    return adj


def run_rank_job(spark: SparkSession, lines_path: str, vectors_path: str, run_dir: str, tol: float = 0.5,
                 max_iter: int = 100) -> DataFrame:
    """The full rank job: writes adjacency text, starting ranks and what it rejects (lines, links, vectors), then iterates,
    resuming inside ``run_dir``.

    Links come as a Parquet table with ``line`` or as text, vectors as a Parquet table or as JSON; each may be one file or a
    folder of files.
    """
    lines = _read_lines(spark, lines_path)
    vectors = (spark.read.parquet(vectors_path).select("node", "embedding") if _is_parquet(spark, vectors_path)
               else stored(read_embeddings_json(spark, vectors_path), "page-vectors"))
    graph = build_rank_graph(spark, lines, vectors, run_dir)
    if not latest_attempts(spark, f"{run_dir}/quarantine/edges"):
        adjacency = G.adjacency_lists(graph.edges)
        write_lines(adjacency, attempt_folder(f"{run_dir}/adjacency", 0), G.adjacency_line(F.col("src"), F.col("dsts")), order=["src"])
        write_lines(graph.edges.select("src").distinct(), attempt_folder(f"{run_dir}/start_ranks", 0),
                    F.concat(F.col("src").cast("string"), F.lit(",1")), order=["src"])
        G.rejected_link_lines(lines).write.parquet(attempt_folder(f"{run_dir}/quarantine/lines", 0))
        graph.validated.where("status not in ('ok', 'missing')").write.parquet(attempt_folder(f"{run_dir}/quarantine/vectors", 0))
        G.rejected_edges(graph.edges, graph.validated).write.parquet(attempt_folder(f"{run_dir}/quarantine/edges", 0))
    ranks, _ = iterate_ranks(spark, graph, run_dir, tol=tol, max_iter=max_iter)
    return ranks
