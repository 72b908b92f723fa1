"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import stored


def _to_smallest(links: DataFrame, either_way: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node among them and itself.

    ``either_way`` takes a node's larger neighbours along with its smaller ones to find the
    smallest, and moves the larger; otherwise only smaller neighbours count, and they move.
    """
    if either_way:
        sides = links.union(links.select("v", "u"))
        low = sides.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        moved = sides.where("v > u").join(low, "u").select(F.col("v").alias("u"), "m")
    else:
        low = links.groupBy("u").agg(F.min("v").alias("m"))
        moved = links.join(low, "u").where("v != m").select(F.col("v").alias("u"), "m").union(low)
    return moved.select("u", F.col("m").alias("v")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)`` but the roots, the smallest of each group.

    Alternates two steps that hang nodes on ever smaller neighbours until nothing changes, which
    takes a logarithmic number of rounds. Each is a grouped minimum and a join, so a node with
    very many links needs no large task. Every round is written out, which cuts the lineage.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("u"),
                                         F.least("a", "b").alias("v")).distinct()
    state = F.struct(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before = None
    while True:
        links = stored(_to_smallest(_to_smallest(links, True), False), "components")
        now = links.agg(state).first()[0]
        if now == before or not now[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
