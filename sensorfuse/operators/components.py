"""Connected components of a graph given as links, without gathering it anywhere.

Alternates two steps until nothing changes: every node links its larger neighbours to
its smallest neighbour, then its smaller neighbours to the smallest of them. Each
component ends as a star around its smallest node, after a number of steps that grows
with the logarithm of its size. Each step is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfuse.session import kept


def _link_to_smallest(sides: DataFrame, which: str) -> DataFrame:
    """Link each node's neighbours (``which`` of them) and the node itself to its smallest neighbour.

    ``sides`` has rows (``node``, ``near``).
    """
    smallest = sides.groupBy("node").agg(F.min("near").alias("low"))
    smallest = smallest.select("node", F.least("node", "low").alias("low"))
    near = sides.where(which).join(smallest, "node").select(F.col("near").alias("a"), F.col("low").alias("b"))
    own = smallest.select(F.col("node").alias("a"), F.col("low").alias("b"))
    return near.union(own).where("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for every node of links (``a``, ``b``).

    Nodes that only link to themselves, or to nothing, have no row. Links may repeat
    and have either direction; links with a null end are ignored.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = kept(links.distinct(), "components")
    before, now = None, _state(links)
    while now != before:
        both = links.selectExpr("a node", "b near").union(links.selectExpr("b node", "a near"))
        large = kept(_link_to_smallest(both, "near > node"), "components")
        links = kept(_link_to_smallest(large.selectExpr("a node", "b near"), "near < node"), "components")
        before, now = now, _state(links)
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(links.select("b", "b").distinct())
