"""Connected components of large edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracarbon.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Join each node's larger neighbours to the smallest node around it; ``edges`` (a, b) have a > b."""
    # The smaller end of an edge is the smallest node of that edge, seen from either end.
    m = edges.select(F.explode(F.array("a", "b")).alias("node"), "b").groupBy("node").agg(F.min("b").alias("m"))
    return edges.join(m, F.col("b") == F.col("node")).select("a", F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Join each node and its smaller neighbours to the smallest of these; ``edges`` (a, b) have a > b."""
    m = edges.groupBy("a").agg(F.min("b").alias("m"))
    out = edges.join(m, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return out.where("a != b").distinct()


def _digest(edges: DataFrame) -> tuple:
    """Number and fingerprint of a set of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates large-star and small-star until the edge set stops changing,
    which takes O(log^2 n) rounds.  Each round is checkpointed to the
    session's reliable checkpoint folder, so lineage stays short and a lost
    executor only recomputes the current round.  A round reads its edges only a
    few times: Spark's driver keeps the plan of every query that has run.
    """
    checkpoint_dir(edges.sparkSession)
    current = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, _digest(current)
    while now != before:
        current = _small_star(_large_star(current)).checkpoint()
        before, now = now, _digest(current)
    return current.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("component")).distinct()
