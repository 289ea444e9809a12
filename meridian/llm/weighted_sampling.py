"""Document fingerprints by consistent weighted sampling, in built-in column functions only.

A text is a set of words, each weighted by 1 + ln(its count). A word's weight is cut into layers of height 1 (the last
one may be lower), and every layer is dealt by hash into one of ``samples`` bins. There it draws, from hashes of
(word, layer), r ~ Gamma(2, 1), c ~ Gamma(2, 1) and b ~ Uniform(0, 1); with weight w it takes the step
t = floor(ln w / r + b) and the value ln c - r * (t - b + 1). The bin's sample is the (word, layer, t) of the smallest
value. Two texts have the same sample in a bin with a probability equal to their generalised Jaccard similarity there:
the sum of the smaller weights over the sum of the larger ones. Each layer is looked at once, however many samples a
fingerprint has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A bin's entry is its number followed by this many bits that identify the sample.
SAMPLE_BITS = 16


def _uniform(draw: int) -> Column:
    """The ``draw``-th number in (0, 1) that belongs to a word's layer."""
    return (F.shiftrightunsigned(F.xxhash64("term", "layer", F.lit(draw)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)


def fingerprints(rows: DataFrame, columns: list[str], samples: int = 128) -> DataFrame:
    """``rows`` with each text column in ``columns`` replaced by its fingerprint, a sorted array<int> of bin entries.

    Words are lower-cased and end at white space. Equal texts have equal fingerprints; a null, empty or blank text has
    that of the empty word. Repeated rows each stay, and an empty table gives an empty one. Rows that are already
    partitioned by one of their other columns are not shuffled again.
    """
    named = {f"column_{i}_": name for i, name in enumerate(rows.columns) if name not in columns}
    rows = rows.select(*columns, *(F.col(name).alias(other) for other, name in named.items()))
    others = list(named)
    keys = [*others, "row_number_", "which_"]
    words = rows.withColumn("row_number_", F.monotonically_increasing_id()).select(
        *others, "row_number_", F.posexplode(F.array(*(F.coalesce(name, F.lit("")) for name in columns))).alias("which_", "text_"))
    terms = words.select(*keys, F.explode(F.split(F.lower(F.trim("text_")), r"\s+")).alias("word")).select(
        *keys, F.xxhash64("word").alias("term"))
    weights = terms.groupBy(*keys, "term").agg((F.log(F.count("*").cast("double")) + 1).alias("weight"))
    layers = weights.select(*keys, "term", "weight", F.explode(F.expr("sequence(0, int(ceil(weight)) - 1)")).alias("layer"))
    drawn = layers.select(
        *keys, "term", "layer", F.log(F.least(F.lit(1.0), F.col("weight") - F.col("layer"))).alias("log_weight"),
        (-F.log(_uniform(0) * _uniform(1))).alias("r"), (-F.log(_uniform(2) * _uniform(3))).alias("c"), _uniform(4).alias("b"))
    stepped = drawn.withColumn("t", F.floor(F.col("log_weight") / F.col("r") + F.col("b")))
    value = F.log("c") - F.col("r") * (F.col("t") - F.col("b") + 1)
    identity = F.xxhash64("term", "layer", "t").bitwiseAND(F.lit((1 << SAMPLE_BITS) - 1))
    ranked = F.shiftleft(((value + 1000) * (1 << 30)).cast("long"), SAMPLE_BITS).bitwiseOR(identity)
    lowest = stepped.select(*keys, F.pmod(F.xxhash64("layer", "term"), F.lit(samples)).alias("bin"), ranked.alias("ranked")).groupBy(
        *keys, "bin").agg(F.min("ranked").alias("ranked"))
    entry = F.shiftleft("bin", SAMPLE_BITS).bitwiseOR(F.col("ranked").bitwiseAND(F.lit((1 << SAMPLE_BITS) - 1))).cast("int")
    return lowest.groupBy(*keys[:-1]).agg(*(
        F.sort_array(F.collect_list(F.when(F.col("which_") == i, entry))).alias(name) for i, name in enumerate(columns))).select(
            *(F.col(other).alias(name) for other, name in named.items()), *columns)


def likeness(left: Column, right: Column) -> Column:
    """The share of equal samples among the bins that either fingerprint fills, an estimate of the similarity."""
    bins = [F.transform(side, lambda entry: F.shiftright(entry, SAMPLE_BITS)) for side in (left, right)]
    return F.size(F.array_intersect(left, right)) / F.size(F.array_union(*bins))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, six per filled bin."""
    return F.array_join(F.transform(fingerprint, lambda entry: F.lower(F.lpad(F.hex(entry), 6, "0"))), "")
