"""Declared schemas of the input tables and a loader that applies them.

Reading with a declared schema (instead of trusting file footers) fails fast
when a file's layout drifts, and lets Spark prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "search_log": (
        "search_id BIGINT, log_date STRING, logged_at TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ, user_id BIGINT, keyword STRING, city STRING, "
        "platform STRING, version STRING"
    ),
    "text_lines": "line_id BIGINT, file_name STRING, line_no INT, line STRING",
    "landing_lines": "line_id BIGINT, file_name STRING, line_no INT, line STRING",
    "json_lines": "line_id BIGINT, file_name STRING, line_no INT, line STRING",
    "student_infos": "name STRING, age INT",
    "student_scores": (
        "score_id BIGINT, name STRING, subject STRING, score INT, taken_at TIMESTAMP_NTZ"
    ),
    "user_profiles": (
        "user_id BIGINT, name STRING, favorite_color STRING, favorite_numbers ARRAY<INT>, "
        "gender STRING, country STRING, age INT, grade STRING, created_at TIMESTAMP_NTZ"
    ),
}


def table_path(root: str, name: str) -> str:
    """Where table ``name`` is stored under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
