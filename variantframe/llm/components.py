"""Connected components of a link table, computed by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize


def _lowest(links: DataFrame) -> DataFrame:
    # Stored, so that the join with it shuffles both sides and a node with very many links can be split.
    return materialize(links.groupBy("node").agg(F.min("other").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (its smallest reachable node) for every node of ``links`` (a, b).

    Each round ties every node's larger neighbours to its smallest one, then
    every node and its smaller neighbours to the smallest of those, until all
    nodes of a component hang on one.  Links with a null end and links of a
    node to itself are ignored.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                                     F.least("a", "b").alias("other")).distinct())
    state = None
    while True:
        both = links.union(links.select("other", "node"))
        upper = (both.where("other > node").join(_lowest(both), "node")
                 .select(F.col("other").alias("node"), F.least("low", "node").alias("other")))
        upper = materialize(upper.distinct())
        low = _lowest(upper)
        links = materialize(low.select("node", F.col("low").alias("other"))
                            .union(upper.join(low, "node").where("other > low").select("other", "low")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select("node", F.col("other").alias("component")).union(
                links.select("other", "other").distinct())
        state = now
