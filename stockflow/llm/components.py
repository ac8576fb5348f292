"""Connected components of a graph given as a table of links.

Each round replaces links so that nodes point to ever smaller nodes: first every node's larger
neighbours are linked to its least neighbour, then its smaller ones are. Links of a component end
as a star around its least node, after a number of rounds that grows with the logarithm of its
size. Only links move; no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.sources.store import output_root


def _to_least(links: DataFrame) -> DataFrame:
    """Links (a, b) as links from each b to the least of a and a's neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a").select("a", "b", "least")


def _open_nodes(links: DataFrame) -> DataFrame:
    """Nodes that keep links (a, b) from being stars: they lead to several others, or on from one to the next."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("leads"), F.lit(0).alias("reached")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("leads").alias("leads"), F.max("reached").alias("reached")).where(
        "leads > 1 OR leads = 1 AND reached = 1")


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node, from links (a, b); component is its least node.

    Links with a null end, and from a node to itself, are ignored.
    """
    output_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    while not _open_nodes(links).isEmpty():
        both = links.union(links.select("b", "a"))
        larger = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _to_least(larger)
        own = smaller.select("a", F.col("least").alias("b"))
        others = smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = own.union(others).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
