"""Connected components of a distributed graph, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) of every node in ``links`` (columns a and b); the component is its smallest node.

    Each round points every node to its smallest neighbour, or to itself if it is
    smaller, and contracts the links along these pointers. At least half of the
    linked nodes vanish each round. Minima combine map-side, so a node with very
    many links is no burden, and every round's tables are written, so a lost
    executor costs no earlier round.
    """
    edges = work.keep(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                      .where(F.col("a") != F.col("b")).distinct())
    found = None
    while not edges.isEmpty():
        pointers = work.keep(edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")))
        ends = pointers.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        edges = work.keep(edges.join(pointers, "a").join(ends, "b").where(F.col("to") != F.col("b_to"))
                          .select(F.col("to").alias("a"), F.col("b_to").alias("b")).distinct())
        step = pointers.select(F.col("a").alias("component"), "to")
        found = (pointers.select(F.col("a").alias("node"), F.col("to").alias("component")) if found is None else
                 found.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component")))
    return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0) if found is None else found
