"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that a link reaches.

    ``links`` has two bigint columns, the ends of each link, in any order and
    with repeats. Returns ``id`` and ``component``, the smallest id reachable.
    Nodes that appear only in links to themselves and links with a null end
    are ignored.

    Large and small stars alternate: every node points its larger neighbours,
    then its smaller ones, at the smallest node it knows, until nothing
    changes. The minima are written before they are joined back, so that
    adaptive execution can split the rows of a node with very many links.
    """
    a, b = links.columns
    edges = saved(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(), "links")
    seen = _signature(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        edges = saved(_point_at_minimum(both, F.col("low") > F.col("node")).distinct(), "large-stars")
        lowest = edges.groupBy("node").agg(F.min("low").alias("low"))
        edges = saved(_point_at_minimum(edges, F.lit(True)).unionByName(lowest).distinct(), "small-stars")
        now = _signature(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select("low").distinct()
    return (edges.select(F.col("node").alias("id"), F.col("low").alias("component"))
            .unionByName(roots.select(F.col("low").alias("id"), F.col("low").alias("component"))))


def _point_at_minimum(edges: DataFrame, chosen) -> DataFrame:
    """Link each chosen neighbour to the smallest node around its centre."""
    minima = saved(edges.groupBy("node").agg(F.min("low").alias("low"))
                   .select("node", F.least("low", "node").alias("smallest")), "minima")
    return (edges.where(chosen).join(minima, "node")
            .select(F.col("low").alias("node"), F.col("smallest").alias("low"))
            .where("node != low"))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first())
