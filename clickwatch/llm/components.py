"""Connected components of links between texts, as joins over written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, root).

    ``links`` has columns ``a`` and ``b`` of any sortable type. Alternates
    "large star" and "small star" steps: every node points its larger, then
    its smaller neighbours to the smallest one it knows. The number of rounds
    grows with the logarithm of the longest chain. A root is its own root;
    nodes without a link to another node are left out.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = stored(pairs, "links")
    before = None
    while (now := _fingerprint(pairs)) != before:
        before = now
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        known = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.where("b > a").join(known, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.where("a != b").distinct(), "links")
        known = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(known, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.union(known.select("a", F.col("low").alias("b")))
        pairs = stored(small.where("a != b").distinct(), "links")
    roots = pairs.select(F.col("b").alias("a"), "b").distinct()
    return pairs.union(roots).select(F.col("a").alias("node"), F.col("b").alias("root"))


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
