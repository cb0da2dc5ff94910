"""Raw-file readers and format conversion on small files the tests write."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logtally.functions.dates import day_of, day_text, shift_time, time_text
from logtally.runtime import fresh_dir
from logtally.sinks.files import convert_format
from logtally.sources.files import (
    partition_base,
    record_schema,
    scan_delimited,
    scan_merged,
    scan_partitioned,
    scan_records,
)


def write_text(spark, lines):
    path = fresh_dir(spark, "test-text")
    spark.createDataFrame([(x,) for x in lines], "value STRING").coalesce(1).write.text(path)
    return path


@dataclasses.dataclass
class Student:
    id: int
    name: str
    age: int


def test_record_schema_keeps_declaration_order():
    assert [f.name for f in record_schema(Student).fields] == ["id", "name", "age"]


def test_scan_records_strict_and_lenient(spark):
    # Made-up student lines, one bad age and one short line.
    path = write_text(spark, ["31,Mira Lund,17", "42,Oskar,x", "53,Ines"])
    lenient = sorted(tuple(r) for r in scan_records(spark, path, ",", Student, strict=False).collect())
    assert lenient == [(31, "Mira Lund", 17), (42, "Oskar", None), (53, "Ines", None)]
    with pytest.raises(PySparkException):
        scan_records(spark, path, ",", Student).collect()
    good = write_text(spark, ["31,Mira Lund,17,extra", "64,,18"])
    assert sorted(tuple(r) for r in scan_records(spark, good, ",", Student).collect()) == [
        (31, "Mira Lund", 17), (64, "", 18)]


def test_scan_delimited_with_control_separator(spark):
    path = write_text(spark, ["p1\u0001tv\u000110", "p2\u0001tv\u0001"])
    rows = scan_delimited(spark, path, "\u0001", "product STRING, category STRING, revenue INT",
                          strict=False).collect()
    assert sorted(tuple(r) for r in rows) == [("p1", "tv", 10), ("p2", "tv", None)]


def test_partition_base_and_leaf_read(spark):
    assert partition_base("/a/b/gender=male/country=US") == "/a/b"
    assert partition_base("/a/b") == "/a/b"
    root = fresh_dir(spark, "test-parts")
    df = spark.createDataFrame([(1, "male", "US"), (2, "female", "US"), (3, "male", "CN")],
                               "user_id BIGINT, gender STRING, country STRING")
    df.write.partitionBy("gender", "country").parquet(root)
    leaf = scan_partitioned(spark, f"{root}/gender=male/country=US")
    assert [tuple(r) for r in leaf.select("user_id", "gender", "country").collect()] == [
        (1, "male", "US")]


def test_merged_schema_and_conversion(spark):
    root = fresh_dir(spark, "test-merge")
    spark.createDataFrame([("ann", 31)], "name STRING, age INT").write.parquet(root)
    spark.createDataFrame([("bo", "C")], "name STRING, grade STRING").write.mode(
        "append").parquet(root)
    got = sorted(tuple(r) for r in scan_merged(spark, root).select("name", "age", "grade").collect())
    assert got == [("ann", 31, None), ("bo", None, "C")]
    src = fresh_dir(spark, "test-json")
    spark.createDataFrame([("a", 1), ("b", None)], "name STRING, age BIGINT").write.json(src)
    dst = fresh_dir(spark, "test-conv")
    convert_format(spark, src, "json", dst, "parquet", ["name"])
    assert spark.read.parquet(dst).columns == ["name"]
    with pytest.raises(PySparkException):
        convert_format(spark, src, "json", dst, "parquet", ["name"])


def test_day_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 10, 5, 23, 50, 7),)], "ts TIMESTAMP_NTZ")
    row = df.select(
        day_of(F.col("ts")).alias("d"), day_text(F.col("ts")).alias("t"),
        time_text(shift_time(F.col("ts"), days=-1, minutes=15)).alias("s"),
    ).first()
    assert row.d == dt.datetime(2025, 10, 5) and row.t == "2025-10-05"
    assert row.s == "2025-10-05 00:05:07"
