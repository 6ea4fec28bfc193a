"""Connected components of an edge table with 64-bit node keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sources.sinks import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: long) with its component's least node.

    Edges are rewired towards smaller neighbours until every component is a
    star around its least node: first each node hands its larger neighbours to
    its least one, then its smaller neighbours. The number of rounds grows
    with the logarithm of the component size, not with its diameter. Each
    round is checkpointed, so a lost executor costs one round at most. A node
    with very many neighbours only adds rows that the aggregation combines per
    task; the join back to it is an ordinary equi-join that adaptive execution
    can split.

    Returns (``node``, ``label``) for the nodes that have an edge; self-loops
    and repeated edges are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = _descending(edges, "a", "b").checkpoint()
    before = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        state = links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b") % F.lit(1 << 40))
        ).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
                links.select("b", "b").distinct()
            )
        before = state


def _descending(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct edges with the larger node first."""
    return (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return _descending(larger.join(least, "a").select("b", "m"), "b", "m")


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select("b", "m").union(least.select("a", "m"))
    return _descending(moved, moved.columns[0], moved.columns[1])
