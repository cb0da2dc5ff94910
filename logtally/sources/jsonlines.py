"""Records from JSON-lines files stored one line per row.

The first folder of a file name is the record kind (``student_scores``,
``student_infos``, ``students``, ``people``).  Lines that are not one JSON
object - truncated text, plain text, empty lines - are corrupt; ``{}`` is a
valid (empty) object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.jsonfields import (
    json_int,
    json_object,
    json_string,
    json_string_array,
    json_type,
)

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def with_object(lines: DataFrame) -> DataFrame:
    """The lines with ``obj``, the parsed object or null.

    An object that repeats a key is one too; the last value of the key counts.  Spark
    reads the setting for that when the column is made, so it is put back right after.
    """
    conf = lines.sparkSession.conf
    before = conf.get(REPEATED_KEYS)
    conf.set(REPEATED_KEYS, "true")
    try:
        return lines.withColumn("obj", json_object(F.col("line")))
    finally:
        conf.set(REPEATED_KEYS, before)


def objects(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Object lines of one kind (all kinds when None) with a parsed ``obj`` column."""
    if kind is not None:
        lines = lines.where(F.col("file_name").startswith(f"{kind}/"))
    return with_object(lines).where(F.col("obj").isNotNull())


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse as one JSON object."""
    return with_object(lines).where(F.col("obj").isNull()).select(
        "line_id", "file_name", "line_no", "line"
    )


def name_age(lines: DataFrame, kind: str) -> DataFrame:
    """``name STRING, age BIGINT`` per object line; age only when a JSON integer."""
    o = F.col("obj")
    return objects(lines, kind).select(
        json_string(o, "name").alias("name"), json_int(o, "age").alias("age")
    )


def name_score(lines: DataFrame, kind: str = "student_scores") -> DataFrame:
    """``name STRING, score BIGINT`` per object line; score only when a JSON integer."""
    o = F.col("obj")
    return objects(lines, kind).select(
        json_string(o, "name").alias("name"), json_int(o, "score").alias("score")
    )


def people(lines: DataFrame, kind: str = "people") -> DataFrame:
    """``name STRING, age BIGINT, tags ARRAY<STRING>`` per object line."""
    o = F.col("obj")
    return objects(lines, kind).select(
        json_string(o, "name").alias("name"),
        json_int(o, "age").alias("age"),
        json_string_array(o, "tags").alias("tags"),
    )


def fields(lines: DataFrame) -> DataFrame:
    """One row for each top-level field of every object line: its columns, ``field`` and ``value_type``."""
    found = objects(lines)
    each = found.select(
        "*", F.explode(F.try_variant_get("obj", "$", "map<string,variant>")).alias("field", "value")
    )
    kind = json_type(F.col("value"), F.col("line"), F.col("field")).alias("value_type")
    return each.select(*lines.columns, "field", kind)
