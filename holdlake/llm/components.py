"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, for every end of a link.

    ``links`` has the columns ``a`` and ``b``.  Every node is tied to the
    smallest node it sees, first by its larger neighbours, then by its smaller
    ones, until each component is a star around its smallest node; the number
    of passes grows with the logarithm of the longest chain.  Minima are
    combined before each shuffle.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outward = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        inward = outward.join(outward.groupBy("a").agg(F.min("b").alias("m")), "a")
        tied = inward.select("a", F.col("m").alias("b")).union(inward.select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = materialize(tied.where("a > b").distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(edges.select("b", "b").distinct())


def component_links(components: DataFrame) -> DataFrame:
    """The fewest links that give these components, to find larger ones with further links."""
    return components.select(F.col("id").alias("a"), F.col("component_id").alias("b")).where("a > b")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node is tied to one smaller node at most, which is tied to none itself."""
    ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not nodes.agg(F.max((F.col("up") + F.col("down") > 1) & (F.col("up") > 0)).alias("open")).first()["open"]
