"""Helpers for joins: hints that depend on a counted size, and names that don't clash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.runtime import ensure_checkpoint_dir

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 << 20


def value_bytes(value: Column, kind: T.DataType) -> Column:
    """Bytes of a value, about; arrays and texts count with all they hold."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = 8 + F.octet_length(value).cast("bigint")
    elif isinstance(kind, T.ArrayType):
        each = F.transform(value, lambda item: value_bytes(item, kind.elementType))
        size = F.aggregate(each, F.lit(16).cast("bigint"), lambda total, item: total + item)
    elif isinstance(kind, T.StructType):
        size = sum((value_bytes(value[f.name], f.dataType) for f in kind), F.lit(8).cast("bigint"))
    else:
        return F.lit(8).cast("bigint")
    return F.coalesce(size, F.lit(8))


def small_or_shuffled(df: DataFrame, rows: int = BROADCAST_ROWS, size: int = BROADCAST_BYTES) -> DataFrame:
    """Store ``df`` and mark it for broadcast if it has at most so many ``rows`` and bytes.

    Beyond that a join with it shuffles both sides by key.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint()
    row = sum((value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema), F.lit(0).cast("bigint"))
    count, total = stored.agg(F.count(F.lit(1)), F.sum(row)).first()
    return F.broadcast(stored) if count <= rows and (total or 0) <= size else stored


def renamed(df: DataFrame, other: DataFrame) -> tuple[DataFrame, list[str]]:
    """``df`` with names that no column of ``other`` has, and these names in order."""
    names = []
    for name in df.columns:
        while name.lower() in {c.lower() for c in (*other.columns, *names)}:
            name += "_"
        names.append(name)
    return df.toDF(*names), names
