"""Joins the jobs need beyond a plain equi-join: semi join and cogroup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.aggregates import expand_runs


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``; repeated keys multiply, and by SQL rules a null
    key matches nothing unless ``null_safe``, when null matches null.

    The key columns appear once in the result, taken from the left side
    (from the right for rows that only the right side has).
    """
    if not null_safe:
        return left.join(right, list(keys), how)
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        term = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = term if cond is None else cond & term
    joined = l.join(r, cond, how)
    key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    others = [F.col(f"_l.{c}") for c in left.columns if c not in keys] + [
        F.col(f"_r.{c}") for c in right.columns if c not in keys
    ]
    return joined.select(*key_cols, *others)


def semi_join_distinct(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right`` (nulls never match).

    The right side is reduced to its distinct non-null keys first, with a
    map-side partial aggregation, so a key repeated millions of times ships
    as one row per task into the join.
    """
    cond = None
    for k in keys:
        term = F.col(k).isNotNull()
        cond = term if cond is None else cond & term
    right_keys = right.select(*keys).where(cond).distinct()
    return left.join(right_keys, list(keys), "left_semi")


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_name: str,
    right_name: str,
) -> DataFrame:
    """One row per key found on either side with both value lists.

    Each list keeps duplicates and nulls, sorted ascending with nulls first;
    a side without the key gives an empty list.  Both sides are tagged and
    unioned, equal (key, side, value) rows are counted on the map side, and
    one shuffle on the key gathers only (value, count) runs, which are
    expanded into the lists at the end.
    """
    tagged = left.select(
        F.col(key).alias("_k"), F.lit(0).alias("_side"), F.col(left_value).alias("_lv"),
        F.lit(None).cast(right.schema[right_value].dataType).alias("_rv"),
    ).unionByName(
        right.select(
            F.col(key).alias("_k"), F.lit(1).alias("_side"),
            F.lit(None).cast(left.schema[left_value].dataType).alias("_lv"),
            F.col(right_value).alias("_rv"),
        )
    )
    runs = tagged.groupBy("_k", "_side", "_lv", "_rv").agg(F.count(F.lit(1)).alias("_n"))

    def side_list(side: int, value: str):
        # collect_list skips the null produced for the other side's rows but
        # keeps a struct holding a null value.
        picked = F.when(
            F.col("_side") == side, F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))
        )
        return expand_runs(F.sort_array(F.collect_list(picked)))

    return runs.groupBy("_k").agg(
        side_list(0, "_lv").alias(left_name), side_list(1, "_rv").alias(right_name)
    ).withColumnRenamed("_k", key)
