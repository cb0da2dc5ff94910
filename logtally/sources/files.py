"""Readers for raw files: delimited text with a declared or record schema, and
partitioned Parquet folders read from a leaf.

Plain text, JSON-lines and Parquet files need no wrapper: ``spark.read.text``,
``spark.read.json`` (with a schema, or inferred: fields sorted by name,
integers as BIGINT) and ``spark.read.parquet`` are used directly.
"""

from __future__ import annotations

import dataclasses
import re
import typing
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.text import java_split

# Python annotations of record classes and the Spark type each becomes.
RECORD_TYPES = {
    int: T.IntegerType(),
    float: T.DoubleType(),
    str: T.StringType(),
    bool: T.BooleanType(),
}


def _schema(spark: SparkSession, schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def scan_delimited(
    spark: SparkSession, path: str, sep: str, schema: T.StructType | str, strict: bool = True
) -> DataFrame:
    """Text files of ``sep``-separated records, fields cast by position.

    Lines are split the way Java's ``String.split`` does it (trailing empty
    fields dropped); there is no header and no quoting, and fields beyond
    the schema are ignored.  With ``strict`` a short line or a field that
    does not cast fails the job (under ANSI mode, Spark's default); otherwise
    both give null.
    """
    struct = _schema(spark, schema)
    fields = java_split(F.col("value"), sep)
    cols = []
    for i, field in enumerate(struct.fields):
        if strict:
            raw = F.element_at(fields, i + 1)
            typed = raw if isinstance(field.dataType, T.StringType) else raw.cast(field.dataType)
        else:
            raw = F.get(fields, i)
            typed = raw if isinstance(field.dataType, T.StringType) else raw.try_cast(
                field.dataType
            )
        cols.append(typed.alias(field.name))
    return spark.read.text(path).select(*cols)


def record_schema(record_type: type) -> T.StructType:
    """Schema of a dataclass, fields in declaration order (not alphabetical)."""
    hints = typing.get_type_hints(record_type)
    return T.StructType([
        T.StructField(f.name, RECORD_TYPES[hints[f.name]], True)
        for f in dataclasses.fields(record_type)
    ])


def scan_records(
    spark: SparkSession, path: str, sep: str, record_type: type, strict: bool = True
) -> DataFrame:
    """Delimited text files read into the columns of a record dataclass."""
    return scan_delimited(spark, path, sep, record_schema(record_type), strict)


def change_records(
    df: DataFrame, record_type: type, change: Callable[[typing.Any], typing.Any | None]
) -> DataFrame:
    """Rows turned into records of a dataclass, and what ``change`` makes of them turned into rows.

    Fields are matched by name, whatever the order of the columns; other columns are
    left out.  ``change`` takes a record and returns one, or None to drop it.  It runs inside the
    tasks, so it suits rules that are easier to write on a record than on columns.
    """
    names = [f.name for f in dataclasses.fields(record_type)]
    schema = record_schema(record_type)
    selected = df.select(*[df[f.name].cast(f.dataType) for f in schema])

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (change(record_type(**row)) for row in batch.to_pylist())
            rows = [dataclasses.asdict(record) for record in records if record is not None]
            columns = [pa.array([row[n] for row in rows], batch.schema.field(n).type) for n in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    return selected.mapInArrow(turn, schema)


_PARTITION_SEGMENT = re.compile(r"^[^/=]+=[^/]*$")


def partition_base(path: str) -> str:
    """The folder above the first ``key=value`` segment of ``path``."""
    parts = path.rstrip("/").split("/")
    for i, part in enumerate(parts):
        if _PARTITION_SEGMENT.match(part):
            return "/".join(parts[:i]) or "/"
    return path


def scan_partitioned(
    spark: SparkSession, path: str, base_path: str | None = None, schema: str | None = None
) -> DataFrame:
    """Parquet under ``path`` with the ``key=value`` folders between the base
    and ``path`` exposed as columns, also when ``path`` is a leaf."""
    reader = spark.read.option("basePath", base_path or partition_base(path))
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_merged(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files with different columns read as one table; absent columns are null."""
    return spark.read.option("mergeSchema", "true").parquet(path)
