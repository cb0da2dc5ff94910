"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.runtime import ensure_checkpoint_dir

HOT_PART = 1_000


def with_lowest(edges: DataFrame, total: int) -> DataFrame:
    """The edges ``a``, ``b`` with ``low``, the smallest ``b`` that their ``a`` has.

    A node is hot if it has more than a thousandth of ``total`` edges, so there are
    few thousand at most.  Every task gets their smallest neighbours, and the edges
    of a hot node stay where they are instead of meeting in one task.
    """
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("n"))
    is_hot = F.col("n") > total / HOT_PART
    hot = F.broadcast(lowest.where(is_hot).select("a", F.col("low").alias("hot_low")))
    marked = edges.join(hot, "a", "left")
    others = marked.where("hot_low IS NULL").join(lowest.where(~is_hot).select("a", "low"), "a")
    return marked.where("hot_low IS NOT NULL").select("a", "b", F.col("hot_low").alias("low")).unionByName(
        others.select("a", "b", "low")
    )


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``a``, ``b`` reaches, as ``node`` and ``component``.

    Each pass links the neighbours of every node to the smallest among them,
    first those above the node and then those below it.  Trees flatten in a
    logarithmic number of passes, and the number of edges never grows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct().checkpoint()
    before = (edges.count(), None)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        above = with_lowest(both, before[0]).where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")
        ).distinct()
        below = with_lowest(above, before[0]).select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("low").alias("b"),
        )
        edges = below.distinct().checkpoint()
        state = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
