"""Approximate aggregates with mergeable sketches.

Each sketch is built per task and merged after the shuffle, so the cost per
group is the sketch size, not the number of rows - the right trade at scale
when an exact answer is not required.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by_key(
    df: DataFrame, keys: Sequence[str], column: str, name: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per key."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(column, rsd).cast("double").alias(name)
    )


def approx_quantiles_by_key(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per key, values of ``column`` at the given quantiles.

    Uses Spark's Greenwald-Khanna summary: every answer is a value of the
    group whose rank is within ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx(column, list(quantiles), accuracy)
    out = df.groupBy(*keys).agg(q.alias("_q"))
    return out.select(
        *keys, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )


def heavy_hitters_by_key(
    df: DataFrame,
    keys: Sequence[str],
    item: str,
    min_share: float,
    name: str = "approx_count",
) -> DataFrame:
    """Items making up at least ``min_share`` of their group's non-null rows.

    Each task builds one frequent-items sketch per group (``approx_top_k``,
    tracking a hundred times as many items as can reach the share), and sketches
    merge after the shuffle: the shuffle carries one bounded sketch per task and group, not a
    row per distinct item, however long the tail of rare items.  Group sizes
    are counted exactly in the same aggregation.

    Count estimates err by a tiny fraction of the group size, so candidates
    are kept from three quarters of ``min_share``: every item at or above the
    share is reported, and none below half of it.
    """
    k = 2 * int(round(1.0 / min_share))
    top = F.call_function("approx_top_k", F.col(item), F.lit(k), F.lit(int(round(100 / min_share))))
    agg = df.where(F.col(item).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_total"), top.alias("_top")
    )
    found = agg.select(*keys, "_total", F.explode("_top").alias("_t"))
    return found.where(
        F.col("_t.count") >= F.lit(0.75 * min_share) * F.col("_total")
    ).select(*keys, F.col("_t.item").alias(item), F.col("_t.count").cast("double").alias(name))
