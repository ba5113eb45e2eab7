"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.session import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step that hangs each node's neighbours on the smallest of them.

    The large step moves the neighbours above a node, the small step those below
    it and the node itself. Minima are pre-aggregated and joined back, so a node
    with very many neighbours is split over tasks like any skewed join key.
    """
    if large:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = around.groupBy("a").agg(F.min("b").alias("low"))
    moved = around.join(lowest.hint("merge"), "a")  # a row per node: too many to send to every machine
    if large:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected links ``(a, b)``.

    ``root`` is the smallest node reachable. Large and small star steps alternate
    until the links stop changing; each round is written to the shared folder.
    Links from a node to itself or to null say nothing and are left out.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    state = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                         F.bit_xor(F.xxhash64("b", "a"))).first()
        if seen == state or seen[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = seen
        links = stored(_star(_star(links, large=True), large=False), "links")
