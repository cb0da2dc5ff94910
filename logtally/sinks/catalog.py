"""Catalog tables: recreate, append into, replace with a result.

Tables are created ``USING parquet`` in whatever catalog the session uses;
the jobs put them in a database of their own so runs never collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.runtime import fresh_dir
from logtally.sinks.files import write_new


def recreate_table(spark: SparkSession, table: str, ddl: str, partitioned_by: str = "") -> None:
    """Drop ``table`` if present, then create it empty with columns ``ddl``."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_table(spark, table, ddl, partitioned_by, if_absent=False)


def create_table(
    spark: SparkSession, table: str, ddl: str, partitioned_by: str = "", if_absent: bool = True
) -> None:
    """Create ``table`` with columns ``ddl`` (optionally partitioned)."""
    exists = " IF NOT EXISTS" if if_absent else ""
    parts = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE{exists} {table} ({ddl}) USING parquet{parts}")


def append_into(df: DataFrame, table: str) -> None:
    """Append rows to an existing table, matching columns by position."""
    df.write.insertInto(table)


def save_as_table(df: DataFrame, table: str) -> None:
    """Replace ``table`` (created if absent) with the rows of ``df``."""
    df.write.mode("overwrite").saveAsTable(table)


class InvalidKeys(ValueError):
    """Rows to upsert have a null or repeated key."""


def check_keys(df: DataFrame, keys: list[str]) -> None:
    """Fail when a key column is null or a key occurs twice in ``df``.

    One aggregation over the keys; only a single offending key (if any)
    reaches the driver.
    """
    null_key = None
    for k in keys:
        term = F.col(k).isNull()
        null_key = term if null_key is None else null_key | term
    bad = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") > 1) | null_key)
        .limit(1)
        .collect()
    )
    if bad:
        raise InvalidKeys(f"null or repeated key in rows to upsert: {bad[0].asDict()}")


def upsert_table(
    spark: SparkSession, updates: DataFrame, table: str, keys: list[str], staging: str
) -> None:
    """Insert ``updates`` into ``table``, replacing rows with the same key.

    The new rows are staged in table ``staging`` and their keys checked there
    (no nulls, no repeats).  The merged content goes to a new folder, and one
    change of the table's location puts it in force, so a run that fails leaves
    the target as it was and a rerun with the same rows changes nothing.
    """
    save_as_table(updates, staging)
    staged = spark.table(staging)
    check_keys(staged, keys)
    target = spark.table(table)
    kept = target.join(staged.select(*keys), keys, "left_anti").select(*target.columns)
    path = fresh_dir(spark, "merged")
    write_new(kept.unionByName(staged.select(*target.columns)), path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
