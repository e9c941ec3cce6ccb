"""Connected components of an edge list of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdocs.plans.tables import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component``: each end of an edge with the smallest node that edges connect it to.

    The graph is rewired round by round: every node hangs its larger, then its
    smaller neighbours on the smallest of them, until only stars are left.  That takes
    about the logarithm of the longest path in rounds.  Each round reads the
    edges of the last one from a written table, and only its size and checksum reach the
    driver: joins sort and merge, because tables that Spark broadcasts in round after round would fill
it.  Edges with a null end are ignored.
    """
    given = stored(edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL"), "links")
    links = stored(given.where("u <> v").distinct(), "links")
    last = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != last:
        last = now
        links = stored(hang_smaller(hang_larger(links)), "links")
    nodes = given.select(F.col("u").alias("node"), F.col("u").alias("component"))
    nodes = nodes.unionByName(given.select(F.col("v").alias("node"), F.col("v").alias("component")))
    return nodes.unionByName(links.select(F.col("u").alias("node"), F.col("v").alias("component"))).groupBy("node").agg(
        F.min("component").alias("component")
    )


def hang_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least.hint("merge"), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
