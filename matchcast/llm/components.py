"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.session import cut_lineage


def _star(edges: DataFrame) -> DataFrame:
    """Link every neighbour of ``u`` to the smallest one instead of to ``u``."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (columns u, v, never null).

    The component is its smallest node. Each round stores its edges, so a lost executor repeats one
    round at most; rounds go on until nothing changes, about the logarithm of the longest chain.
    """
    edges = cut_lineage(links.where("u != v").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return (edges.groupBy(F.greatest("u", "v").alias("node")).agg(F.min(F.least("u", "v")).alias("component"))
                    .unionByName(edges.select(F.least("u", "v").alias("node"), F.least("u", "v").alias("component")).distinct()))
        before = state
        both = edges.select("u", "v").union(edges.select("v", "u"))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _star(large).select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))
        )).alias("e")).select("e.*")
        edges = cut_lineage(small.where("u != v").distinct())
