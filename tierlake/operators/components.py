"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is a
grouped minimum and a join, so work stays distributed, and the number of
rounds grows with the logarithm of the component size rather than its
diameter. Every round is checkpointed to the session's checkpoint folder to
cut the lineage, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.session import work_root


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    return both.where(F.col("src") != F.col("dst")).dropDuplicates()


def _large_star(edges: DataFrame) -> DataFrame:
    # For each node u: m = min(u, neighbours); link every larger neighbour to m.
    mins = edges.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    big = edges.where(F.col("dst") > F.col("src")).join(mins, "src")
    return big.select(F.col("dst").alias("src"), F.col("m").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    # For each node u: m = min(u, smaller neighbours); link u and them to m.
    small = edges.where(F.col("dst") <= F.col("src"))
    mins = small.groupBy("src").agg(F.min("dst").alias("m"))
    linked = small.join(mins, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return linked.unionByName(mins.select(F.col("src"), F.col("m").alias("dst")))


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges, whatever their order."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (columns ``src``, ``dst``) with the least node id
    of its component. Output: ``node``, ``component``.

    Only nodes that occur in an edge are labelled; a node on its own can be
    given as an edge to itself. Runs until a round changes nothing.
    """
    nodes = edges.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))
    ).distinct()
    work_root(edges.sparkSession)
    current = _undirected(edges).checkpoint()
    before, after = None, _fingerprint(current)
    while before != after:
        current = _undirected(_small_star(_undirected(_large_star(current)))).checkpoint()
        before, after = after, _fingerprint(current)
    labels = current.groupBy("src").agg(F.min("dst").alias("m"))
    return (
        nodes.join(labels, nodes.node == labels.src, "left")
        .select("node", F.least(F.coalesce("m", "node"), F.col("node")).alias("component"))
    )
