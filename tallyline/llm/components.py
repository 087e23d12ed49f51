"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.lineage import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node.

    ``links`` has columns ``a`` and ``b`` of one ordered type; direction and
    repeats don't matter. Returns ``node`` and ``root``, one row for each node
    that is linked to a smaller one. Each round ties every node's larger, then
    its smaller neighbours to the least node it knows, until nothing changes;
    rounds grow with the logarithm of the node count. Least neighbours are
    aggregated before they are joined back, so no node's links are gathered in
    one place. Every round is written to the checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (
        links.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
        .checkpoint()
    )
    state = None
    while state != (state := _state(edges)):
        edges = _tie_smaller(_tie_larger(edges)).checkpoint()
    return edges


def _tie_larger(edges: DataFrame) -> DataFrame:
    both = edges.select(F.explode(F.array(
        F.struct(F.col("node").alias("u"), F.col("root").alias("v")),
        F.struct(F.col("root").alias("u"), F.col("node").alias("v")),
    )).alias("e")).select("e.*")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (
        both.where("v > u").join(least, "u")
        .select(F.col("v").alias("node"), F.col("m").alias("root")).distinct()
    )


def _tie_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("m"))
    moved = edges.join(least, "node").where("root <> m").select(
        F.col("root").alias("node"), F.col("m").alias("root")
    )
    return moved.union(least).distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum."""
    return tuple(edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    ).first())
