"""Functions registered for use from SQL.

``strLen`` is a SQL function: its body is an ordinary expression, so Spark
inlines it and it runs inside generated code like any built-in.

``strCount`` is a custom aggregate written in Python (a grouped-aggregate
pandas UDF, fed by Arrow batches).  It starts at 0 and adds 1 per row
whatever the value, nulls included; partial results merge by addition.
Such an aggregate has no map-side partial phase of its own, so callers
apply it per (key, block of rows) and add the partial counts per key, which keeps a
hot key from landing in a single task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STR_LEN_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION strLen(s STRING) RETURNS INT
RETURN CAST(octet_length(encode(s, 'UTF-16BE')) / 2 AS INT)
"""


def register_str_len(spark: SparkSession) -> None:
    """Register ``strLen(STRING) -> INT``: length in UTF-16 code units."""
    spark.sql(STR_LEN_SQL)


@F.pandas_udf(T.IntegerType())
def _str_count(values: pd.Series) -> int:
    return len(values)


def register_str_count(spark: SparkSession) -> None:
    """Register ``strCount(any) -> INT``: the number of rows of a group."""
    spark.udf.register("strCount", _str_count)


def blockwise_count_sql(view: str, key: str, rows: int = 100_000) -> str:
    """SQL counting rows per ``key`` through ``strCount``.

    The aggregate counts each key within blocks of at most ``rows`` rows, so its
    memory is bounded however often a key occurs; the partial counts are added.
    """
    return f"""
    SELECT {key}, CAST(sum(partial) AS INT) AS count FROM (
      SELECT {key}, strCount({key}) AS partial
      FROM (SELECT {key}, monotonically_increasing_id() DIV {rows} AS block FROM {view})
      GROUP BY {key}, block
    ) GROUP BY {key}
    """
