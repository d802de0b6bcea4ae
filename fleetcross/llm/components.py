"""Connected components of a link table by alternating large-star and small-star steps, and ends of chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcross.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, itself included."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(u, v)``; component is the smallest node reachable.

    Edges with a null end and edges from a node to itself are ignored. Each
    round writes its edges to the shared folder. Rounds end when a round
    leaves the edges as they were: every component is then one star.
    """
    links = stored(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    mark = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            break
        mark = found
        links = stored(_small_star(_large_star(links)).where("u != v").distinct(), "links")
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())


def chain_ends(links: DataFrame) -> DataFrame:
    """(node, end): where the chain that starts at each node of ``links(node, next)`` ends.

    Each node has one next node at most, and no chain returns to itself.
    Every round doubles how far a node sees, so a chain of n nodes takes about
    log2(n) rounds. Nodes that see the end take no further part, so one long
    chain does not make the short ones go through all its rounds.
    """
    seeking = links.select("node", F.col("next").alias("end"))
    done = seeking.limit(0)
    while True:
        further = done.union(seeking).select(F.col("node").alias("end"), F.col("end").alias("beyond"))
        joined = seeking.join(further, "end", "left")
        seen = stored(joined.select("node", F.coalesce("beyond", "end").alias("end"), F.col("beyond").isNotNull().alias("moved")), "chains")
        done, seeking = done.union(seen.where("not moved").drop("moved")), seen.where("moved").drop("moved")
        if seeking.isEmpty():
            return done
