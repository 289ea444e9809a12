"""Link graph: parsing, adjacency lists, embedding validation and the similarity-weighted rank.

The rank of a page after one step is

    r'(v) = round2(0.15 + 0.85 * sum over links (u, v) of r(u) * cos(emb(u), emb(v)) / out_degree(u))

with links counted with their multiplicity, no division by the number of pages and nothing redistributed from pages
without out-links. Similarities and out-degrees do not change between steps, so they are computed once into a
weight table that is partitioned by source page; each step joins it with the current ranks on the source page and
sums the contributions per target page. A page with very many links has them dealt over several parts, each of which
meets a copy of the page's rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.parsing import WHITE_SPACE, strip_white_space
from meridian.operators.joins import bounded_broadcast

BASE = 0.15
DAMPING = 0.85
# Distinct links of one source page that a rank step joins together; a page with more is split into parts.
LINKS_PER_PART = 100_000
# Hash values that links are counted by to find the pages with very many of them.
HUB_HASHES = 65_536


# A link line: optional white space, two runs of ASCII digits separated by white space, optional white space.
EDGE_LINE = f"^{WHITE_SPACE}*([0-9]+){WHITE_SPACE}+([0-9]+){WHITE_SPACE}*$"
BLANK_LINE = f"^{WHITE_SPACE}*$"
COMMENT_LINE = f"^{WHITE_SPACE}*#"


def _edge(group: int) -> Column:
    return F.regexp_extract(F.col("line"), EDGE_LINE, group).try_cast("bigint")


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """(src, dst) for every line holding exactly two integer tokens; repeats and self-links stay.

    One anchored pattern decides and captures both ids; an id too large for 64 bits makes the line malformed.
    """
    return (lines.where(F.col("line").rlike(EDGE_LINE))
            .select(_edge(1).alias("src"), _edge(2).alias("dst"))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull()))


def rejected_link_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor comments and give no edge, with the reason."""
    tokens = F.size(F.split(strip_white_space(F.col("line")), f"{WHITE_SPACE}+"))
    reason = (F.when(tokens != 2, F.concat(tokens.cast("string"), F.lit(" tokens")))
              .otherwise(F.lit("not a 64-bit non-negative integer")))
    edge = F.col("line").rlike(EDGE_LINE) & _edge(1).isNotNull() & _edge(2).isNotNull()
    return (lines.where(F.col("line").isNotNull() & ~F.col("line").rlike(BLANK_LINE)
                        & ~F.col("line").rlike(COMMENT_LINE) & ~edge)
            .select("line", reason.alias("reason")))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """One row per source page: its targets ascending (a repeated link once per occurrence) and the out-degree."""
    grouped = edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("dsts"))
    return grouped.withColumn("out_degree", F.size("dsts").cast("bigint"))


def adjacency_line(src: Column, dsts: Column) -> Column:
    """``src$[d1, d2, ...]``."""
    return F.concat(src.cast("string"), F.lit("$["), F.array_join(dsts.cast("array<string>"), ", "), F.lit("]"))


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Reads ``src$[d1, d2]`` lines back into (src, dsts, out_degree)."""
    parts = F.split(F.col("line"), "[$]", 2)
    dsts = F.from_json(F.get(parts, 1), "array<bigint>")
    return lines.select(F.get(parts, 0).cast("bigint").alias("src"), dsts.alias("dsts")).withColumn(
        "out_degree", F.size("dsts").cast("bigint"))


def common_length(vectors: DataFrame) -> int | None:
    """The most common number of values among non-null vectors (ties to the shorter length)."""
    row = (vectors.where(F.col("embedding").isNotNull())
           .groupBy(F.size("embedding").alias("len")).agg(F.count(F.lit(1)).alias("c"))
           .orderBy(F.desc("c"), F.asc("len")).first())
    return row["len"] if row else None


def vector_status(common: int | None) -> Column:
    """null (vector null or holding a null), bad_length, zero (all values 0) or ok, for an existing vector row."""
    n_values = F.size("embedding")
    return (F.when(F.col("embedding").isNull() | F.exists("embedding", lambda x: x.isNull()), F.lit("null"))
            .when(n_values != F.lit(common), F.lit("bad_length"))
            .when(F.forall("embedding", lambda x: x == 0), F.lit("zero"))
            .otherwise(F.lit("ok")))


def validate_vectors(edges: DataFrame, vectors: DataFrame, common: int | None = None) -> DataFrame:
    """Every page (of the vectors or of a link) with its number of values and a status.

    Status is the first that applies: missing (no vector row), null (vector null or holding a null), bad_length
    (length differs from the most common length), zero (all values 0), ok.
    """
    common = common_length(vectors) if common is None else common
    pages = (edges.select(F.col("src").alias("node"))
             .unionByName(edges.select(F.col("dst").alias("node")))
             .unionByName(vectors.select("node")).distinct())
    v = vectors.select("node", "embedding", vector_status(common).alias("_status"))
    n_values = F.when(F.col("embedding").isNotNull(), F.size("embedding"))
    status = F.coalesce(F.col("_status"), F.lit("missing"))
    return (pages.join(v, "node", "left")
            .select("node", n_values.cast("int").alias("n_values"), status.alias("status"), "embedding"))


def usable_vectors(vectors: DataFrame, common: int | None = None) -> DataFrame:
    """Vectors with status ok, with their sum of squares; decided from the vector table alone."""
    common = common_length(vectors) if common is None else common
    return (vectors.where(vector_status(common) == "ok")
            .select("node", "embedding", _sum_of(F.transform("embedding", lambda x: x * x)).alias("sq")))


def _sum_of(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def similarity_edges(edges: DataFrame, ok: DataFrame) -> DataFrame:
    """Distinct links whose two pages have usable vectors, with multiplicity and signed cosine similarity.

    ``ok`` is :func:`usable_vectors`. Repeated links are counted before the vectors are joined, so each distinct
    link is looked up once.
    """
    return with_similarity(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("multiplicity")), ok)


def _hubs(links: DataFrame, page: str, links_per_part: int) -> DataFrame:
    """(node, parts): pages that more than ``links_per_part`` rows of ``links`` name in column ``page``.

    Rows are first counted per hash value, which moves few rows; only pages of values with enough rows are then counted.
    """
    links = links.select(F.col(page).alias("node"), F.pmod(F.xxhash64(page), F.lit(HUB_HASHES)).alias("_hash"))
    full = links.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > links_per_part).select("_hash")
    parts = F.ceil(F.count(F.lit(1)) / links_per_part).alias("parts")
    return bounded_broadcast(links.join(F.broadcast(full), "_hash", "left_semi").groupBy("node").agg(parts).where("parts > 1"))


def _dealt(links: DataFrame, page: str, other: str, hubs: DataFrame, part: str) -> DataFrame:
    """``links`` with the part that each belongs to among the links of its ``page``; 0 unless the page is a hub."""
    joined = links.join(hubs.withColumnRenamed("node", page), page, "left")
    return joined.withColumn(part, F.pmod(F.xxhash64(other), F.coalesce("parts", F.lit(1).cast("bigint")))).drop("parts")


def _vectors_per_part(ok: DataFrame, hubs: DataFrame, names: list[str]) -> DataFrame:
    parts = F.sequence(F.lit(0).cast("bigint"), F.coalesce("parts", F.lit(1).cast("bigint")) - 1)
    return ok.join(hubs, "node", "left").select("node", "embedding", "sq", F.explode(parts).alias("part")).toDF(*names)


def weighted_links(edges: DataFrame, ok: DataFrame, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """:func:`similarity_edges` with the part of its source's links that each belongs to, for :func:`rank_step`.

    Links are shuffled twice: by target, to count repeats and meet the target's vector, and by source and part, to meet the
    source's vector. The result stays partitioned in that way, so that it can be written in buckets as it is. The second join
    looks sources up in a hash table, so that links are never sorted, or spilled, while they carry a vector.
    """
    into, out_of = _hubs(edges, "dst", links_per_part), _hubs(edges, "src", links_per_part)
    pairs = (_dealt(edges, "dst", "src", into, "_in").repartition("dst", "_in")
             .groupBy("src", "dst", "_in").agg(F.count(F.lit(1)).alias("multiplicity")))
    joined = pairs.join(_vectors_per_part(ok, into, ["dst", "y", "sy", "_in"]), ["dst", "_in"]).drop("_in")
    joined = _dealt(joined, "src", "dst", out_of, "part").join(
        _vectors_per_part(ok, out_of, ["src", "x", "sx", "part"]).hint("shuffle_hash"), ["src", "part"])
    return joined.select("src", "dst", _cosine().alias("similarity"), "multiplicity", "part")


def _cosine() -> Column:
    """Cosine of vectors ``x`` and ``y`` with sums of squares ``sx`` and ``sy``."""
    return F.try_divide(_sum_of(F.zip_with("x", "y", lambda a, b: a * b)), F.sqrt(F.col("sx") * F.col("sy")))


def with_similarity(pairs: DataFrame, ok: DataFrame) -> DataFrame:
    """(src, dst, similarity, multiplicity) of the page pairs whose two pages have usable vectors.

    Pairs are sorted to meet the target's vector, so that equal vectors travel on side by side and compress well; sources are
    then looked up in a hash table, so that pairs are never sorted, or spilled, while they carry a vector.
    """
    s = ok.select(F.col("node").alias("src"), F.col("embedding").alias("x"), F.col("sq").alias("sx"))
    d = ok.select(F.col("node").alias("dst"), F.col("embedding").alias("y"), F.col("sq").alias("sy"))
    joined = pairs.join(d, "dst", "inner").join(s.hint("shuffle_hash"), "src", "inner")
    return joined.select("src", "dst", _cosine().alias("similarity"), "multiplicity")


def two_step_links(links: DataFrame, paths_per_part: int = 1_000_000) -> DataFrame:
    """(src, dst, multiplicity) for every pair with a page in between that ``src`` links to and that links to ``dst``;
    ``multiplicity`` counts such pages. ``links`` holds each link once.

    A page in between makes in-links times out-links pairs. Where those are more than ``paths_per_part``, the longer of its
    two lists is dealt over parts and the shorter one copied to each, so that no task makes all pairs of a hub.
    """
    ends = links.select(F.col("dst").alias("mid"), F.lit(1).alias("i"), F.lit(0).alias("o")).union(
        links.select("src", F.lit(0), F.lit(1))).groupBy("mid").agg(F.sum("i").alias("i"), F.sum("o").alias("o"))
    hubs = bounded_broadcast(ends.where(F.col("i") * F.col("o") > paths_per_part).select(
        "mid", F.ceil(F.col("i") * F.col("o") / paths_per_part).alias("parts"), (F.col("i") > F.col("o")).alias("deal_in")))

    def dealt(side: DataFrame, end: str, incoming: bool) -> DataFrame:
        every = F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)
        own = F.array(F.pmod(F.xxhash64(end), F.col("parts")))
        part = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("bigint"))).when(F.col("deal_in") == incoming, own).otherwise(every)
        return side.join(hubs, "mid", "left").select("mid", end, F.explode(part).alias("part"))

    first = dealt(links.select("src", F.col("dst").alias("mid")), "src", True)
    second = dealt(links.select(F.col("src").alias("mid"), "dst"), "dst", False)
    return (first.join(second, ["mid", "part"]).where("src <> dst")
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("multiplicity")))


def suggested_links(links: DataFrame, ok: DataFrame, k: int) -> DataFrame:
    """(src, position, dst, similarity, n_between): for each page, the ``k`` most similar pages among those two links away
    that it doesn't link to, ties to the smaller page. ``ok`` is :func:`usable_vectors`."""
    candidates = two_step_links(links).join(links, ["src", "dst"], "left_anti")
    scored = with_similarity(candidates, ok).withColumn("similarity", F.round("similarity", 6))
    order = Window.partitionBy("src").orderBy(F.desc("similarity"), "dst")
    return scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select(
        "src", "position", "dst", "similarity", F.col("multiplicity").alias("n_between"))


def rejected_edges(edges: DataFrame, validated: DataFrame) -> DataFrame:
    """Links left out of the rank graph, with the status of the end point that excludes them."""
    status = validated.select("node", "status")
    return (edges.join(status.select(F.col("node").alias("src"), F.col("status").alias("src_status")), "src", "left")
            .join(status.select(F.col("node").alias("dst"), F.col("status").alias("dst_status")), "dst", "left")
            .where((F.col("src_status") != "ok") | (F.col("dst_status") != "ok"))
            .select("src", "dst", "src_status", "dst_status"))


def rank_weights(similarity: DataFrame, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """Similarity edges with the part of the source's links that each belongs to."""
    return _dealt(similarity, "src", "dst", _hubs(similarity, "src", links_per_part), "part")


def rank_nodes(similarity: DataFrame, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """Every page that is a source or target of a rank-graph link, with its out-degree (rank-graph links leaving it, repeats
    counted) and the number of parts its links are dealt over; both are 0 without out-links.

    ``similarity`` may already name the part of each link, as :func:`weighted_links` does.
    """
    parts = F.max("part") + 1 if "part" in similarity.columns else F.ceil(F.count(F.lit(1)) / links_per_part)
    sources = similarity.groupBy(F.col("src").alias("node")).agg(parts.alias("parts"), F.sum("multiplicity").alias("out_degree"))
    none = F.lit(0).cast("bigint")
    targets = similarity.select(F.col("dst").alias("node"), none.alias("parts"), none.alias("out_degree"))
    return sources.unionByName(targets).groupBy("node").agg(F.max("parts").alias("parts"), F.max("out_degree").alias("out_degree"))


def rank_copies(nodes: DataFrame, ranks: DataFrame) -> DataFrame:
    """The rank and out-degree of each page with out-links, once per part of its links."""
    part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part")
    return nodes.where("parts > 0").join(ranks, "node", "inner").select("node", "rank", "out_degree", part)


def initial_ranks(similarity: DataFrame) -> DataFrame:
    """Rank 1 for each page with an out-link in the rank graph."""
    return similarity.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))


def contributions(weights: DataFrame, ranks: DataFrame) -> DataFrame:
    """What each distinct link passes to its target: multiplicity * rank(src) * similarity / out_degree(src).

    ``ranks`` has one row per page and part of its links (:func:`rank_copies`). Links look their source's rank up in a hash
    table, so that they are not sorted again in every step.
    """
    return (weights.join(ranks.withColumnRenamed("node", "src").hint("shuffle_hash"), ["src", "part"], "inner")
            .select("dst", "src", (F.col("multiplicity") * F.col("rank") * F.col("similarity")
                                   / F.col("out_degree")).alias("contribution")))


def round2(value: Column) -> Column:
    """The 2-decimal number nearest the exact binary value, halves to even (fixed 2-decimal formatting)."""
    return F.call_function("format_number", value, F.lit("0.00")).cast("double")


def rank_step(weights: DataFrame, nodes: DataFrame, ranks: DataFrame, rounded: bool = True) -> DataFrame:
    """One application of the rank formula; pages without in-links get the base rank."""
    summed = contributions(weights, rank_copies(nodes, ranks)).groupBy("dst").agg(F.sum("contribution").alias("s"))
    raw = F.lit(BASE) + F.lit(DAMPING) * F.coalesce(F.col("s"), F.lit(0.0))
    rank = round2(raw) if rounded else raw
    return nodes.join(summed.withColumnRenamed("dst", "node"), "node", "left").select("node", rank.alias("rank"))


def convergence(old: DataFrame, new: DataFrame, tol: float = 0.5) -> DataFrame:
    """One row: pages of ``new`` whose rank moved by less than ``tol`` (a missing old rank counts as 1)."""
    joined = new.join(old.select("node", F.col("rank").alias("old")), "node", "left")
    stable = F.abs(F.coalesce(F.col("old"), F.lit(1.0)) - F.col("rank")) < tol
    return joined.agg(F.count_if(stable).alias("n_stable"), F.count(F.lit(1)).alias("n_total")).withColumn(
        "converged", F.col("n_stable") == F.col("n_total"))


def rank_line(node: Column, rank: Column) -> Column:
    """``node,rank`` with the rank in fixed 2-decimal form (``-0.00`` for a negative value rounding to zero)."""
    return F.concat(node.cast("string"), F.lit(","), F.call_function("format_number", rank, F.lit("0.00")))
