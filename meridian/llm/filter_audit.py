"""How document filters interact: what each removes, in every order in which they can be applied.

Documents are first counted by which filters they fail: with k filters, at most 2^k cells for each part of the corpus,
however many documents there are. A recursive query then extends sequences of filters by one unused filter at a time.
It carries the filters applied so far as bits, and meets the cells of each part at every step: a cell leaves at the first
filter of the sequence that it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.tables import stored

#: White space between words: the space and the characters from tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"

#: Every sequence of different filters, with what its last filter does to the documents that the earlier ones left.
#: ``cells`` has one row per part with its counted cells; ``unused`` has, for every set of applied filters, those left.
SEQUENCES = """
WITH RECURSIVE sequences AS (
    SELECT part, cells, '' AS filters, '' AS filter, 0 AS applied, 0 AS step,
           0L AS kept, 0L AS removed, 0L AS redundant, 0L AS unique_fails, 0L AS good_lost, 0L AS toxic_lost
    FROM {cells}
    UNION ALL
    SELECT s.part, s.cells, concat(s.filters, u.filter), u.filter, s.applied | u.bit, s.step + 1,
           aggregate(s.cells, 0L, (n, c) -> n + if(c.fails & (s.applied | u.bit) = 0, c.docs, 0L)),
           aggregate(s.cells, 0L, (n, c) -> n + if(c.fails & u.bit > 0 AND c.fails & s.applied = 0, c.docs, 0L)),
           aggregate(s.cells, 0L, (n, c) -> n + if(c.fails & u.bit > 0 AND c.fails & s.applied > 0, c.docs, 0L)),
           aggregate(s.cells, 0L, (n, c) -> n + if(c.fails = u.bit, c.docs, 0L)),
           aggregate(s.cells, 0L, (n, c) -> n + if(c.fails & u.bit > 0 AND c.fails & s.applied = 0, c.good, 0L)),
           aggregate(s.cells, 0L, (n, c) -> n + if(c.fails & u.bit > 0 AND c.fails & s.applied = 0, c.toxic, 0L))
    FROM sequences s JOIN {unused} u ON s.applied = u.applied
)
SELECT * EXCEPT (cells, applied) FROM sequences WHERE step > 0 LIMIT ALL
"""


def text_failures(text: Column) -> dict[str, Column]:
    """Four checks of a text by letter, true where it fails: under 100 words (A), under 80% of its words different (B), over
    10% capital letters A-Z (C), any of the characters ``#$%&*|`` (D)."""
    words = F.array_remove(F.split(text, WORD_GAP), "")
    n_words = F.size(words)
    return {"A": n_words < 100, "B": F.size(F.array_distinct(words)) * 100 < n_words * 80,
            "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.char_length(text) * 10, "D": text.rlike(r"[#$%&*|]")}


def with_copies_marked(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` (doc_id, digest, ...) with a boolean column ``name``: an equal digest has a smaller doc_id.

    Only the smallest id of each digest is looked up, by id and digest, so a text with very many copies stays spread out.
    A row without a doc_id is no copy, and rows that share the smallest id aren't either.
    """
    first = docs.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return docs.join(first, ["digest", "doc_id"], "left").withColumn(
        name, F.col("doc_id").isNotNull() & F.col("first").isNull()).drop("first", "digest")


def audit(rows: DataFrame, filters: list[str]) -> DataFrame:
    """What each filter does at each step of every order of ``filters`` (names of one letter), within each part.

    ``rows`` has ``part``, ``good``, ``toxic`` and, for each filter, a boolean column of its name that is true where the
    document fails it; null counts as false. One row per part, ``filter_order`` and ``step``, with documents that the step
    kept, removed, would have removed if they were still there (redundant), that fail no other filter (unique_fails), good
    and toxic ones among the removed, and the filter's removed summed over all orders (shapley). No rows give no rows.
    """
    bits = {name: 1 << i for i, name in enumerate(filters)}
    fails = sum((F.when(F.col(name), bit).otherwise(0) for name, bit in bits.items()), F.lit(0))
    counted = rows.groupBy("part", fails.alias("fails")).agg(
        F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    cells = counted.groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("cells"))
    unused = rows.sparkSession.createDataFrame(
        [(applied, name, bit) for applied in range(1 << len(filters)) for name, bit in bits.items() if not applied & bit],
        "applied int, filter string, bit int")
    found = stored(rows.sparkSession.sql(SEQUENCES, cells=stored(cells, "filter-cells"), unused=unused), "filter-sequences")
    beginnings = F.transform(F.sequence(F.lit(1), F.lit(len(filters))), lambda n: F.substring("filters", F.lit(1), n))
    orders = found.where(F.col("step") == len(filters)).select(
        "part", F.col("filters").alias("filter_order"), F.explode(beginnings).alias("filters"))
    steps = orders.join(found, ["part", "filters"])
    shapley = steps.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return steps.join(shapley, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit` of the text checks A to D and of E, a copy of a text with a smaller doc_id, for each language.

    ``docs`` has (doc_id, text, lang), ``labels`` (doc_id, quality, toxic). A null text or language counts as empty. A
    document labelled more than once is good or toxic if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    checked = stored(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                                 *(fails.alias(name) for name, fails in text_failures(text).items())), "checked-texts")
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit(with_copies_marked(checked, "E").join(known, "doc_id", "left"), ["A", "B", "C", "D", "E"])
