"""Connected components of a graph given as links, as a series of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clickflow.operators.joins import join_split
from clickflow.plans.workspace import store


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Each node ``u`` with the least node it is linked to."""
    return links.groupBy("u").agg(F.min("v").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = _least_neighbour(both).select("u", F.least("u", "low").alias("low"))
    return (join_split(both, low, ["u"]).where("v > u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    low = _least_neighbour(links)
    moved = (join_split(links, low, ["u"]).where("v > low")
             .select(F.col("v").alias("u"), F.col("low").alias("v")))
    return moved.unionByName(low.select("u", F.col("low").alias("v"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every linked node; a component is named by its least node.

    ``links`` holds one row per link between two values of an ordered type; repeated links,
    links of a node to itself and links with a NULL end are allowed and add nothing. Nodes
    without a link to another node are not returned.

    The links are rewired towards the least node of each component until nothing changes,
    which takes a number of steps that grows with the logarithm of the graph's size. Every
    step is aggregations and joins that can be split, so the links of a node with very many
    neighbours are spread over tasks, and its result is stored in the shared folder.
    """
    links = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u > v").distinct())
    before, state = None, {}
    while state != before:
        before, seen = state, Observation()
        links = store(
            links.observe(seen, F.count("*").alias("links"),
                          F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum")),
            "components")
        state = seen.get
        stars, links = links, _small_star(_large_star(links))
    return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("component"))
                         .distinct()))
