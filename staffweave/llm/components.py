"""Connected components of a graph that is only known as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffweave.llm.staging import stage


def _contract(links: DataFrame, everywhere: bool) -> DataFrame:
    """Move links to the smallest neighbour of one of their ends.

    ``links`` holds each link once, from its larger end ``a`` to its smaller end ``b``.  With
    ``everywhere``, a node hands its smallest neighbour to its larger ones; without, to its smaller
    ones and itself.  Taken in turn, both keep the components and flatten each into a star.
    """
    around = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if everywhere:
        around = around.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    smallest = stage(around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")), "smallest")
    moved = around.join(smallest, "node")
    if everywhere:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("root").alias("b")).unionByName(
            smallest.select(F.col("node").alias("a"), F.col("root").alias("b"))
        )
    return stage(moved.where("a > b").distinct(), "links")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node with a link can reach: columns ``node`` and ``component``.

    ``links`` has two columns of longs.  Components themselves are left out, as are links of a node
    to itself.  Each round is a few joins and aggregations over stored tables.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = stage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        links = _contract(_contract(links, True), False)
