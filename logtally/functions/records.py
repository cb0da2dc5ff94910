"""Rows as maps from field name to value text, for lookup by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_to_map(*columns: str) -> Column:
    """A map from each column name to its value as text (null stays null)."""
    pairs = []
    for name in columns:
        pairs += [F.lit(name), F.col(name).cast("string")]
    return F.create_map(*pairs)
