"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.cumulative import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node of ``links`` (``u``, ``v``).

    Every node links its larger neighbours to the smallest one, then its smaller ones, until nothing
    changes. The rounds grow with the logarithm of a component's size, also for long chains, and no round
    makes more links than it was given: a component of any size becomes a star, never a clique.
    """
    links = stored(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("least"))
        outward = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        smallest = outward.groupBy("u").agg(F.min("v").alias("least"))
        inward = outward.join(smallest, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        links = stored(inward.union(smallest).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            stars = links.toDF("node", "component")
            return stars.union(stars.select("component", "component")).distinct()
        before = now
