"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of every node that has an edge to another one.

    `edges` has columns a and b of one ordered type; order and repeats don't matter, and rows with a null or
    with a = b are ignored.  Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest node around, then its smaller ones.  Each step takes a minimum per node, which
    is summed up before the shuffle, and no node's neighbours are ever gathered in one row, so a node with
    very many of them is safe.  Takes about as many rounds as the logarithm of the longest path.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = links.checkpoint()
    state = fingerprint(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("smallest")).select("a", F.least("a", "smallest").alias("root"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        roots = larger.groupBy("a").agg(F.min("b").alias("root"))
        joined = larger.join(roots, "a")
        links = roots.union(joined.where("b > root").select("b", "root")).toDF("a", "b").distinct().checkpoint()
        before, state = state, fingerprint(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def fingerprint(links: DataFrame) -> tuple:
    """Number of links and a sum over them that changes when any of them does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
