"""Connected components of a link table, as a few rounds of joins and groupings.

Each round rewires the links so that nodes point at smaller nodes they can
reach: first every node hands its larger neighbours its smallest one, then
every node hands its smaller neighbours the smallest of them.  Components stay
as they are, their diameter about halves, and the rounds end when every node
points straight at the smallest node of its component.  A round's links are
cut from their lineage with a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit.session import checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that has a link to another node.

    ``component`` is the smallest node reachable over links in either
    direction.  Links with a NULL end and links of a node to itself are
    ignored, repeated links count once, and no links give no rows.
    """
    checkpoint_dir(links.sparkSession)
    current = links.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    current = current.select(F.greatest("x", "y").alias("hi"), F.least("x", "y").alias("lo"))
    current = current.where("hi > lo").distinct().checkpoint()
    seen = _digest(current)
    while seen[0]:
        current = _point_lower(_point_upper(current)).checkpoint()
        before, seen = seen, _digest(current)
        if seen == before:
            break
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def _digest(links: DataFrame) -> tuple:
    """Number of links and an order-free checksum: equal when the links are."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def _with_smallest(links: DataFrame, node: str, smallest: DataFrame) -> DataFrame:
    # The inverted key keeps the join from reusing the grouping's partitions:
    # both sides are shuffled for the join, so a hub's rows can be split.
    return links.join(smallest, F.bitwise_not(links[node]) == F.bitwise_not(smallest["of"]))


def _point_upper(links: DataFrame) -> DataFrame:
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
    smallest = both.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("m"))
    upper = _with_smallest(both.where("v > u"), "u", smallest)
    return upper.select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct()


def _point_lower(links: DataFrame) -> DataFrame:
    smallest = links.groupBy(F.col("hi").alias("of")).agg(F.min("lo").alias("m"))
    pairs = F.array(F.struct(F.col("hi"), F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    lower = _with_smallest(links, "hi", smallest).select(F.inline(pairs))
    return lower.where("hi > lo").distinct()
