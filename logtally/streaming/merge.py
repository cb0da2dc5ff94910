"""Keyed upserts into partitioned Parquet tables, for ``foreachBatch`` sinks.

A streaming aggregation in update mode emits, per micro-batch, the current
value of every key that changed.  ``upsert_partitions`` writes those values
into a plain Parquet table: rows of the touched partitions whose key was
updated are replaced, all other rows and partitions stay as they are.

The merged partitions are first written to a staging folder named after the
micro-batch and then swapped in with a dynamic partition overwrite, so the
table is never read and overwritten by the same job.  Replaying a batch
after a failure swaps in the rows it had staged: the sink is idempotent,
which makes the ``foreachBatch`` at-least-once guarantee exactly-once in effect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.sinks.files import replace_partitions


PART = "part"  # partition column: a day with a prefix, so that the empty day has a folder too


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path`` with ``schema``, or None before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_days(spark: SparkSession, path: str, schema: T.StructType, days: DataFrame) -> DataFrame | None:
    """Rows of the table at ``path`` in the folders of ``days``, a column of day texts.

    The days of a micro-batch are few and named in the filter, so other folders aren't read.
    """
    existing = read_if_exists(spark, path, T.StructType([*schema, T.StructField(PART, T.StringType())]))
    if existing is None:
        return None
    parts = [f"d{day}" for (day,) in days.distinct().collect()]
    return existing.where(F.col(PART).isin(parts)).drop(PART)


def located(spark: SparkSession, path: str):
    """A path and its file system, as Spark sees them."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has been committed."""
    mark, files = located(spark, f"{path}/_SUCCESS")
    return files.exists(mark)


class Staging:
    """Folders under ``root`` for the staged rows of a stream's micro-batches.

    The last batch may run again after a failure, so the last two folders stay.  Older
    ones are removed if this object made them.
    """

    def __init__(self, root: str):
        self.root, self.made = root, []

    def folder(self, spark: SparkSession, batch_id: int) -> str:
        path = f"{self.root}/batch={batch_id}"
        place, files = located(spark, path)
        if path not in self.made and not files.exists(place):
            self.made.append(path)
        while len(self.made) > 2:
            files.delete(located(spark, self.made.pop(0))[0], True)
        return path


def swap_days(
    spark: SparkSession, merged: Callable[[], DataFrame], target: str, day: str, staging: str
) -> None:
    """Replace the days of ``target`` that occur in the rows of ``merged``.

    The rows are staged first.  A batch that is run again after a failure finds
    its staged rows finished and only repeats the swap, since the table may have
    lost the days which the failed swap was replacing.
    """
    if not is_finished(spark, staging):
        merged().write.mode("overwrite").parquet(staging)
    rows = spark.read.parquet(staging).withColumn(PART, F.concat(F.lit("d"), F.col(day)))
    replace_partitions(rows, target, [PART])


def upsert_partitions(
    updates: DataFrame,
    target: str,
    keys: Sequence[str],
    partition_by: str,
    staging: str,
) -> None:
    """Replace the rows of ``target`` whose ``keys`` occur in ``updates``.

    ``updates`` holds at most one row per key and includes the partition
    column; only partitions that occur in ``updates`` are rewritten.
    """
    spark = updates.sparkSession

    def merged() -> DataFrame:
        existing = read_days(spark, target, updates.schema, updates.select(partition_by))
        if existing is None:
            return updates
        kept = existing.select(*updates.columns).join(updates.select(*keys), list(keys), "left_anti")
        return kept.unionByName(updates)

    swap_days(spark, merged, target, partition_by, staging)
