"""Keyed aggregations.

All of them are built-in aggregates, so Spark combines on the map side before
the shuffle: a hot key costs one partial row per task, not one row per input
row.  Exact distinct counts are planned as two aggregation levels, the first
keyed on ``(keys, value)``, which spreads a hot key over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_count_by_key(
    df: DataFrame, keys: Sequence[str], column: str, name: str = "uv"
) -> DataFrame:
    """Exact number of distinct non-null ``column`` values per key (0 if none)."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(name))


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; null is a key of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sorted_values(column: Column | str, descending: bool = False) -> Column:
    """Aggregate: every value of a group (nulls and duplicates kept), sorted.

    Values are wrapped in a struct because ``collect_list`` skips nulls but
    keeps a struct holding a null.  Nulls sort first ascending.
    """
    c = F.col(column) if isinstance(column, str) else column
    wrapped = F.sort_array(F.collect_list(F.struct(c.alias("v"))), asc=not descending)
    return F.transform(wrapped, lambda s: s["v"])


def decimal_total(column: str, name: str) -> Column:
    """Exact decimal sum shown as a double."""
    return F.sum(column).cast("double").alias(name)


def expand_runs(runs: Column) -> Column:
    """Turn a sorted array of ``struct(v, n)`` runs into the array of values,
    each value repeated ``n`` times."""
    return F.flatten(F.transform(runs, lambda r: F.array_repeat(r["v"], r["n"].cast("int"))))


def sorted_value_lists(
    df: DataFrame, keys: Sequence[str], column: str, name: str, descending: bool = False
) -> DataFrame:
    """Per key, every value of ``column`` (duplicates and nulls kept), sorted.

    Equal values are counted on the map side first, so the shuffle carries
    one (value, count) pair per distinct value and key: a key holding a
    third of the rows ships only its distinct values, and the full array is
    built once, at the end.
    """
    runs = df.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n"))
    pairs = F.collect_list(F.struct(F.col(column).alias("v"), F.col("_n").alias("n")))
    return runs.groupBy(*keys).agg(
        expand_runs(F.sort_array(pairs, asc=not descending)).alias(name)
    )
