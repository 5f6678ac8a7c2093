"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlens.plans import shared_dir


def _towards_least(links: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each link's `node` with the least node it is linked to in `edges`."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the least node it can reach, for every linked node.

    `links` has two columns of comparable values; direction, repeats and
    links of a node to itself do not matter, and links with a null end are
    ignored. Two star steps alternate: all larger neighbours of a node move
    to its least neighbour, then all smaller ones do. Each uses joins and minima only, so a
    node with very many links is split like any skewed key. The number of
    rounds grows with the logarithm of the largest component.
    """
    shared_dir(links.sparkSession)  # checkpoints go to the cluster's shared folder
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    edges, state = edges.checkpoint(), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("other").alias("component")).unionByName(edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        state = now
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _towards_least(both.where("other > node"), both)
        edges = larger.select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()
        smaller = _towards_least(edges, edges)
        moved = smaller.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = moved.unionByName(smaller.select("node", F.col("least").alias("other"))).distinct().checkpoint()
