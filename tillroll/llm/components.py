"""Connected components of a link table, computed by Spark joins and aggregations.

Large-star and small-star steps alternate until no link changes (Kiveris et
al., "Connected Components in MapReduce and Beyond", 2014).  Each step hangs a
node's neighbours on the smallest node it can see, so every component shrinks
to a star around its smallest id in a few steps.  A node with very many links
is aggregated map-side, and the join back to its links is one Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored


def _smallest(links: DataFrame) -> DataFrame:
    """Links (u, v) with m, the smallest node among u and its v."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` run from the larger node u to the smaller node v."""
    hung = _smallest(links)
    kept = hung.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return kept.unionByName(hung.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (columns u, v of type long).

    component is the smallest node reachable, the node itself included.  Links
    may repeat, run either way, or join a node to itself; nodes without any
    link to another node are left out.  No links give no rows.
    """
    links = stored(
        links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "links",
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = stored(_small_star(_large_star(links).distinct()).where("u <> v").distinct(), "links")
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
