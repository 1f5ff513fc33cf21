"""Connected components of a link table, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import Scratch


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: (id, component).

    ``links`` has two integer columns, in any order and with repeats; ids without a link to
    another id get no row. Each round hangs every node's larger neighbours, then its smaller ones,
    on the least of them, so the number of rounds grows with the logarithm of the longest chain.
    Each round is written to the shared folder, which cuts the lineage, and the one before deleted.
    """
    a, b = links.columns
    scratch = Scratch(links.sparkSession, "components")
    edges = scratch.write(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                          .where("hi <> lo").distinct(), "links")
    while not _is_flat(edges):
        for larger in (True, False):
            edges = _hung_on_least(edges, larger, scratch)
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(
        edges.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct())


def _is_flat(edges: DataFrame) -> bool:
    """Whether every node hangs directly on the least node of its component."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("hi").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                          F.struct(F.col("lo").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e"))
    return ends.groupBy("e.id").agg(F.sum("e.up").alias("up"), F.max("e.down").alias("down")).where("up + down > 1").isEmpty()


def _hung_on_least(edges: DataFrame, larger: bool, scratch: Scratch) -> DataFrame:
    around = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))) if larger else edges
    # Written before the join: a join straight onto an aggregate can't be split at a node with many links.
    least = scratch.write(around.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
                          .select("node", F.least("node", "least").alias("least")), "least")
    if larger:
        moved = edges.join(least, edges.lo == least.node).select("hi", F.col("least").alias("lo"))
    else:
        moved = (edges.join(least, edges.hi == least.node).select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
                 .unionByName(least.select(F.col("node").alias("hi"), F.col("least").alias("lo"))))
    after = scratch.write(moved.where("hi <> lo").distinct(), "links")
    scratch.drop(edges, least)
    return after
