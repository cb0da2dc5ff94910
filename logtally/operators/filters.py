"""Row filters built from parameter lists.

Both filters compile to ``IN`` predicates, which Catalyst pushes into the
Parquet scan; the lists are literals in the plan, so every task gets them
with no extra broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly.

    An empty list keeps no rows; null never matches.
    """
    values = list(values)
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(values))


def filter_by_allow_lists(df: DataFrame, allowed: Mapping[str, Iterable]) -> DataFrame:
    """AND of one allow-list per column; an empty list puts no restriction.

    Matching is exact and case-sensitive, and null never matches a
    non-empty list.
    """
    cond = None
    for column, values in allowed.items():
        values = list(values)
        if not values:
            continue
        term = F.col(column).isin(values)
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)
