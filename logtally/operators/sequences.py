"""Values carried along ordered rows of a key, however many rows the key has.

A window over all rows of a key sorts them in one task, so a single very busy user
would hold up a job.  Here each key is cut into pieces, usually of time.  Rows look back
within their piece, and what they don't find there comes from a list with one row for
each piece, which is all that is ever sorted for a whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_last(
    df: DataFrame,
    keys: Sequence[str],
    piece: Column,
    order: Sequence[str],
    value: str,
    name: str,
    itself: bool = True,
) -> DataFrame:
    """Add ``name``, the last non-null ``value`` of the same keys up to each row.

    Rows are in the ``order`` of the named columns.  ``piece`` says which piece of its key a row
    belongs to; it must not fall along that order.  Without ``itself`` only rows before
    count.  Keys must not be null.
    """
    cut = df.withColumn("_piece", piece)
    within = Window.partitionBy(*keys, "_piece").orderBy(*order)
    frame = within.rowsBetween(Window.unboundedPreceding, 0 if itself else -1)
    has_value = F.when(F.col(value).isNotNull(), F.struct(*order))
    ends = cut.groupBy(*keys, "_piece").agg(F.max_by(value, has_value).alias("_end"))
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(*keys, "_piece", F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    here = F.last(value, ignorenulls=True).over(frame)
    joined = cut.join(ends.where("_carried IS NOT NULL"), [*keys, "_piece"], "left")
    return joined.withColumn("_here", here).select(*df.columns, F.coalesce("_here", "_carried").alias(name))


def join_latest(
    left: DataFrame, right: DataFrame, keys: Sequence[str], at: str, piece: Column, value: str
) -> DataFrame:
    """As-of join: each row of ``left`` with the ``value`` that ``right`` had last, ``at`` included.

    Both sides are put in one order and the last value of ``right`` is carried on to the
    rows of ``left``, so rows are never paired.  ``value`` is null where ``right`` has nothing up
    to then; of its rows with equal keys and ``at`` the largest value counts.
    """
    held = F.struct(F.col(value).alias("v"))
    rows = left.select(*keys, at, F.lit(1).alias("_side"), F.struct(*left.columns).alias("_row"))
    both = rows.withColumn("_value", F.lit(None).cast(right.select(held).schema[0].dataType)).unionByName(
        right.select(*keys, at, F.lit(0).alias("_side"), held.alias("_value")), allowMissingColumns=True
    )
    carried = carry_last(both, keys, piece, [at, "_side", "_value"], "_value", "_latest").where("_side = 1")
    return carried.select("_row.*", F.col("_latest.v").alias(value))
