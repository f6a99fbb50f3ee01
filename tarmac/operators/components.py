"""Connected components: which nodes belong together, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.skew import salted_join
from tarmac.workspace import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node linked to another; ``root`` is the smallest node of its component.

    ``a`` and ``b`` name columns of one orderable type; nulls and links of a node to itself do not
    count. Each pass hangs the neighbours of every node below the smallest of them, first the
    larger ones, then the smaller ones, so a chain gets shorter by about half. It ends when a
    pass changes nothing. A node with very many links is spread over tasks.
    """
    stars = materialize(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before = None
    while (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = now
        both = stars.union(stars.select("root", "node"))
        lowest = materialize(both.groupBy("node").agg(F.least(F.min("root"), "node").alias("lowest")))
        larger = salted_join(both.where("root > node"), lowest, "node")
        larger = materialize(larger.select(F.col("root").alias("node"), F.col("lowest").alias("root")).distinct())
        lowest = materialize(larger.groupBy("node").agg(F.min("root").alias("lowest")))
        smaller = salted_join(larger, lowest, "node").where("root > lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
        stars = materialize(smaller.union(lowest).distinct())
    return stars
