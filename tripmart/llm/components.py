"""Connected components of a graph that lies in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import Scratch, written


def _toward_least(links: DataFrame) -> DataFrame:
    """Each node's neighbours, and the node itself, linked to the least among them."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return links.join(least, "a").select("a", "b", "least")


def components(links: DataFrame, write=written) -> DataFrame:
    """``node`` and ``component`` (its least node reachable) for each node of ``links(a, b)``.

    Rounds of large stars and small stars (Kiveris et al., 2014): every node hands its neighbours on to
    the least one it knows, until only stars are left. The number of rounds grows with the logarithm
    of a component's size. Each round is written to the shared folder and replaces the one before;
    ``write`` stores the result.
    """
    last, state = Scratch(links.sparkSession), None
    try:
        edges = last.written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        while True:
            before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if state == before:
                stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                return write(stars.union(edges.select("b", "b").distinct()), "components")
            large = _toward_least(edges.union(edges.select("b", "a"))).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            large = large.where("a <> b").distinct()
            small = _toward_least(large)
            small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", "least"))
            following = Scratch(links.sparkSession)
            edges = following.written(small.where("a <> b").distinct(), "links")
            last.clear()
            last = following
    finally:
        last.clear()
