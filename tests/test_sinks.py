"""Save modes and partition replacement, each tried on an existing target."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from logtally.runtime import fresh_database, fresh_dir
from logtally.sinks.catalog import (
    InvalidKeys,
    append_into,
    create_table,
    recreate_table,
    save_as_table,
    upsert_table,
)
from logtally.sinks.files import (
    replace_partitions,
    write_append,
    write_if_absent,
    write_new,
    write_overwrite,
)
from logtally.streaming.merge import upsert_partitions


def test_write_new_refuses_an_existing_target(spark):
    df = spark.createDataFrame([(1,)], "n INT")
    path = fresh_dir(spark, "test-new")
    write_new(df, path)
    with pytest.raises(AnalysisException):
        write_new(df, path)


def test_write_if_absent_leaves_the_target_alone(spark):
    path = fresh_dir(spark, "test-absent")
    write_if_absent(spark.createDataFrame([("1",)], "value STRING"), path)
    write_if_absent(spark.createDataFrame([("2",), ("3",)], "value STRING"), path)
    assert [r.value for r in spark.read.text(path).collect()] == ["1"]


def test_append_twice_and_overwrite(spark):
    df = spark.createDataFrame([("a", 1)], "name STRING, age BIGINT")
    path = fresh_dir(spark, "test-append")
    write_append(df, path)
    write_append(df, path)
    assert spark.read.schema("name STRING, age BIGINT").json(path).count() == 2
    write_overwrite(df, path)
    assert spark.read.schema("name STRING, age BIGINT").json(path).count() == 1


def test_replace_partitions_touches_only_present_days(spark):
    path = fresh_dir(spark, "test-partitions")
    ddl = "v INT, day STRING"
    replace_partitions(spark.createDataFrame([(1, "d1"), (2, "d2")], ddl), path, ["day"])
    replace_partitions(spark.createDataFrame([(3, "d2"), (4, "d3")], ddl), path, ["day"])
    replace_partitions(spark.createDataFrame([(3, "d2"), (4, "d3")], ddl), path, ["day"])
    got = sorted(tuple(r) for r in spark.read.schema(ddl).parquet(path).collect())
    assert got == [(1, "d1"), (3, "d2"), (4, "d3")]


def test_upsert_replaces_keys_and_is_idempotent(spark):
    path = fresh_dir(spark, "test-upsert")
    ddl = "k STRING, v BIGINT, day STRING"
    first = spark.createDataFrame([("a", 1, "d1"), ("b", 1, "d1"), ("c", 1, "d2")], ddl)
    upsert_partitions(first, path, ["day", "k"], "day", fresh_dir(spark, "stage"))
    second = spark.createDataFrame([("a", 5, "d1"), ("z", 2, "d2")], ddl)
    for _ in range(2):
        upsert_partitions(second, path, ["day", "k"], "day", fresh_dir(spark, "stage"))
    back = spark.read.schema(ddl).parquet(path).select("k", "v", "day")
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("a", 5, "d1"), ("b", 1, "d1"), ("c", 1, "d2"), ("z", 2, "d2")]


def test_catalog_table_helpers(spark):
    db = fresh_database(spark, "test_sinks")
    rows = spark.createDataFrame([("leo", 17)], "name STRING, age INT")
    for _ in range(2):
        recreate_table(spark, f"{db}.t", "name STRING, age INT")
        append_into(rows, f"{db}.t")
    assert [tuple(r) for r in spark.table(f"{db}.t").collect()] == [("leo", 17)]
    append_into(rows, f"{db}.t")
    assert spark.table(f"{db}.t").count() == 2
    for _ in range(2):
        save_as_table(rows.selectExpr("name", "age + 1 AS age"), f"{db}.result")
    assert [tuple(r) for r in spark.table(f"{db}.result").collect()] == [("leo", 18)]


def test_keyed_upsert_replaces_same_keys_and_rejects_bad_keys(spark):
    db = fresh_database(spark, "test_upsert")
    target = f"{db}.target"
    create_table(spark, target, "name STRING, age INT, score INT")
    ddl = "name STRING, age INT, score INT"
    first = spark.createDataFrame([("leo", 17, 90), ("tom", 20, 85)], ddl)
    upsert_table(spark, first, target, ["name"], f"{db}.stage1")
    # Made-up rows: a new name containing a quote and an update of an existing name.
    second = spark.createDataFrame([("o'x", 19, 81), ("tom", 21, 99)], ddl)
    for i in range(2):
        upsert_table(spark, second, target, ["name"], f"{db}.stage2_{i}")
    got = sorted(tuple(r) for r in spark.table(target).collect())
    assert got == [("leo", 17, 90), ("o'x", 19, 81), ("tom", 21, 99)]
    for bad in ([("amy", 1, 90), ("amy", 2, 91)], [(None, 1, 90)]):
        with pytest.raises(InvalidKeys):
            upsert_table(spark, spark.createDataFrame(bad, ddl), target, ["name"], f"{db}.s3")
    assert spark.table(target).count() == 3
