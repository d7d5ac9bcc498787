"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node of the links (a, b) except the smallest itself.

    In each round every node connects its larger neighbours to its smallest
    one, then its smaller neighbours too, so paths shorten quickly and a hub's
    links are never gathered in a row. Rounds end when the links no longer change.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                        .filter("node != component").distinct())
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("node", "component") % (1 << 40))).first()) != before and now[0]:
        before = now
        both = links.union(links.select("component", "node")).toDF("x", "y")
        smallest = both.groupBy("x").agg(F.least("x", F.min("y")).alias("least"))
        large = both.filter("y > x").join(smallest, "x").select(F.col("y").alias("x"), F.col("least").alias("y")).distinct()
        smallest = large.groupBy("x").agg(F.min("y").alias("least"))
        small = large.join(smallest, "x").select(F.col("y").alias("node"), F.col("least").alias("component"))
        links = cut_lineage(small.filter("node != component").union(smallest).distinct())
    return links
