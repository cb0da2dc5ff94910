"""Ranking operators: top rows per group, group totals, global positions.

``top_rows_per_group`` uses ``row_number`` over a per-group window and keeps
rows up to n.  Spark plans it with a partial ``WindowGroupLimit`` before the
shuffle, so each task ships at most n rows per group and a hot group costs
no more than a small one.

``with_position`` numbers rows of a whole table in a total order without an
unpartitioned window: a range shuffle sorts the rows over many tasks, each
row's index within its sorted partition is read from the JVM, and a
per-partition offset (one row per partition) turns local numbers into
global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.runtime import ensure_checkpoint_dir


def top_rows_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int = 3,
    rank_col: str | None = None,
) -> DataFrame:
    """First ``n`` rows of each group in ``order``; ties must be broken by ``order``.

    A group with fewer rows keeps them all.  ``rank_col`` adds the 1-based
    place in the group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    if rank_col:
        return ranked.withColumnRenamed("_rn", rank_col)
    return ranked.drop("_rn")


def with_group_total(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the sum of ``column`` over each group, keeping every row."""
    return df.withColumn(name, F.sum(column).over(Window.partitionBy(*keys)))


def rank_groups_by_total(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    total_name: str,
    rank_name: str,
) -> DataFrame:
    """Add each group's total and the 1-based rank of the group when groups
    are ordered by total descending, then by key ascending.

    Totals are aggregated to one row per group before ranking, so the global
    ranking window only ever sees the (small) list of groups.
    """
    totals = df.groupBy(*keys).agg(F.sum(column).alias(total_name))
    w = Window.orderBy(F.col(total_name).desc(), *[F.col(k).asc() for k in keys])
    ranked = totals.withColumn(rank_name, F.row_number().over(w))
    return df.join(ranked, list(keys), "inner")


ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of every row in ``order`` (a total order).

    After the range shuffle each partition is sorted, and
    ``monotonically_increasing_id`` holds the partition id in its high bits
    and the row's index within the partition in its low bits, so local
    numbers come straight from the JVM.  The numbered rows are checkpointed
    to the shared folder: the per-partition counts and the final numbering
    then read the same rows, and a lost executor does not redo the sort.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    rid = F.monotonically_increasing_id()
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = ordered.select(
        "*",
        F.shiftright(rid, ROW_BITS).cast("int").alias("_pid"),
        rid.bitwiseAND(F.lit((1 << ROW_BITS) - 1)).alias("_local"),
    ).checkpoint(eager=True)
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so broadcasting the offsets is bounded.
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = numbered.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, (F.col("_off") + F.col("_local") + 1).alias(name))
