"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.storage import stored


def _pointed_at_least(edges: DataFrame, reach: DataFrame, upwards: bool) -> DataFrame:
    """Link the neighbours of every node to the least node around it.

    ``reach`` lists the neighbours (``v``) that count for each node (``u``). Only the least of
    them is gathered per node, so a node with very many neighbours is no burden.
    """
    least = reach.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
    linked = reach.join(least, "u")
    if upwards:
        linked = linked.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"),
                                                               F.col("low").alias("v"))
    else:
        linked = linked.select(F.col("v").alias("u"), F.col("low").alias("v")).union(
            least.select("u", F.col("low").alias("v")))
    return linked.filter(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``u``, ``v``) reaches: ``node, component``.

    Large-star links all larger neighbours of a node to its least neighbour; small-star does so
    with the smaller ones and the node itself. They alternate until the links no longer change,
    which leaves one star per component. Every round is written to shared storage.
    """
    edges = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .filter(F.col("u") != F.col("v")).distinct(), "links")
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = found
        both = edges.union(edges.select("v", "u"))
        edges = _pointed_at_least(edges, both, upwards=True)
        edges = stored(_pointed_at_least(edges, edges, upwards=False), "links")
