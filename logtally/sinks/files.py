"""File writers with explicit save modes.

Each writer names the behaviour on an existing target instead of relying on
the default: fail, skip, append, replace everything, or replace only the
partitions present in the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_new(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write to a new folder; fail rather than replace an existing target."""
    df.write.mode("errorifexists").format(fmt).save(path)


def write_if_absent(df: DataFrame, path: str, fmt: str = "text") -> None:
    """Write unless the target exists; an existing target is left untouched."""
    df.write.mode("ignore").format(fmt).save(path)


def write_append(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Add new files next to existing ones; a rerun adds the rows again."""
    df.write.mode("append").format(fmt).save(path)


def write_overwrite(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Replace the whole target folder."""
    df.write.mode("overwrite").format(fmt).save(path)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet"
) -> None:
    """Write partitioned by ``partition_by``, replacing only the partitions
    present in ``df``; other partitions stay as they are, so reruns over the
    same input never duplicate rows."""
    (
        df.hint("rebalance", *partition_by)  # else every task writes a file into every partition
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def write_quarantine(df: DataFrame, path: str) -> None:
    """Write rejected input lines, as they arrived, to a new Parquet folder."""
    write_new(df, path, "parquet")


def convert_format(
    spark: SparkSession,
    src: str,
    src_format: str,
    dst: str,
    dst_format: str,
    columns: Sequence[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Load ``src`` in one format, keep ``columns`` and save it in another
    (for example JSON lines to Parquet); fails on an existing target by default."""
    df = spark.read.format(src_format).load(src)
    if columns:
        df = df.select(*columns)
    df.write.mode(mode).format(dst_format).save(dst)
