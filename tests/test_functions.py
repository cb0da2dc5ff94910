"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logtally.functions.dates import report_day
from logtally.functions.jsonfields import json_int, json_object, json_string, json_string_array
from logtally.functions.numbers import parse_decimal, parse_digits_id, parse_int32
from logtally.functions.text import java_split, keep_all_split, utf16_length


def one_col(spark, values, ddl="s STRING"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_java_split_drops_trailing_empty_fields(spark):
    df = one_col(spark, ["a  b ", " a", "", "  ", "a", "a\tb c\r", None])
    got = [r[0] for r in df.select(java_split(F.col("s"), " ")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a"], ["a\tb", "c\r"], None]


def test_java_split_comma_and_control_separator(spark):
    df = one_col(spark, ["2025-10-03,15.20,", ",,", "a,,b", "p\u0001c\u0001", "x\n,"])
    comma = [r[0] for r in df.select(java_split(F.col("s"), ",")).collect()]
    assert comma[0] == ["2025-10-03", "15.20"]
    assert comma[1] == []
    assert comma[2] == ["a", "", "b"]
    # A newline before the trailing separator is part of the last field.
    assert comma[4] == ["x\n"]
    soh = df.select(java_split(F.col("s"), "\u0001")).collect()[3][0]
    assert soh == ["p", "c"]


def test_keep_all_split_keeps_trailing_fields(spark):
    df = one_col(spark, ["1,,", ""])
    got = [r[0] for r in df.select(keep_all_split(F.col("s"), ",")).collect()]
    assert got == [["1", "", ""], [""]]


def test_utf16_length_counts_surrogate_pairs(spark):
    df = one_col(spark, ["a\U0001F600", "", "  ", "漢字", None])
    got = [r[0] for r in df.select(utf16_length(F.col("s"))).collect()]
    assert got == [3, 0, 2, 2, None]


def test_strict_integer_and_decimal_parsing(spark):
    values = ["12", "-7", "007", " 1", "+1", "1\n", "1.5", "", "2147483648", "-2147483648", "n/a"]
    df = one_col(spark, values)
    ints = [r[0] for r in df.select(parse_int32(F.col("s"))).collect()]
    assert ints == [12, -7, 7, None, None, None, None, None, None, -2147483648, None]
    decs = [r[0] for r in df.select(parse_decimal(F.col("s"))).collect()]
    assert [d is not None for d in decs] == [
        True, True, True, False, False, False, True, False, True, True, False
    ]
    ids = [r[0] for r in df.select(parse_digits_id(F.col("s"))).collect()]
    assert ids == [12, None, 7, None, None, None, None, None, 2147483648, None, None]


def test_json_fields_are_typed(spark):
    # Made-up JSON lines for the test, valid and broken.
    lines = [
        '{"name":"a","age":18}',
        '{"name":"b","age":"18"}',
        '{"name":"c","age":18.5}',
        "{}",
        "",
        "not json",
        '{"name": "x", "score": ',
        "[1, 2]",
        '{"name":"t","tags":["x","y"]}',
        '{"name":null,"age":null,"tags":"x"}',
    ]
    df = one_col(spark, lines, "line STRING").select(json_object(F.col("line")).alias("o"))
    rows = df.select(
        F.col("o").isNotNull(), json_string(F.col("o"), "name"), json_int(F.col("o"), "age"),
        json_string_array(F.col("o"), "tags"),
    ).collect()
    assert [r[0] for r in rows] == [True, True, True, True, False, False, False, False, True, True]
    assert [r[1] for r in rows] == ["a", "b", "c", None, None, None, None, None, "t", None]
    assert [r[2] for r in rows] == [18, None, None, None, None, None, None, None, None, None]
    assert rows[8][3] == ["x", "y"] and rows[9][3] is None


def test_report_day_cut_minute(spark):
    times = [
        dt.datetime(2025, 10, 5, 19, 53, 0),
        dt.datetime(2025, 10, 5, 19, 53, 30),
        dt.datetime(2025, 10, 5, 19, 53, 59, 999999),
        dt.datetime(2025, 10, 5, 19, 54, 0),
        dt.datetime(2025, 10, 1, 19, 53, 0, 1),
    ]
    df = spark.createDataFrame([(t,) for t in times], "ts TIMESTAMP_NTZ")
    got = [r[0] for r in df.select(report_day(F.col("ts"))).collect()]
    assert got == [
        dt.date(2025, 10, 5), dt.date(2025, 10, 4), dt.date(2025, 10, 4),
        dt.date(2025, 10, 5), dt.date(2025, 9, 30),
    ]


def test_split_stays_fast_on_long_inner_gaps(spark):
    import time

    line = "a" + " " * 60_000 + "b"
    df = spark.createDataFrame([(line,)], "line STRING")
    start = time.monotonic()
    assert df.select(F.size(java_split("line", " "))).first()[0] == 60_001
    assert time.monotonic() - start < 10


def test_only_one_whole_object_is_a_record(spark):
    from logtally.functions.jsonfields import json_object, json_string

    lines = ['{"name":"a"} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}] x', "[1]", "", "{}", ' {"name":5} ', '{"name":"a"}']
    df = spark.createDataFrame([(line,) for line in lines], "line STRING")
    objects = df.select(json_object(F.col("line")).alias("o"))
    got = objects.select(F.col("o").isNotNull(), json_string(F.col("o"), "name")).collect()
    assert [tuple(r) for r in got] == [(False, None)] * 6 + [(True, None), (True, None), (True, "a")]


def test_distances_ignore_the_session_time_zone(spark):
    from logtally.functions.dates import micros_between, time_of_day_micros

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ'2025-10-05 01:30:00' AS a, TIMESTAMP_NTZ'2025-10-06 03:40:00.5' AS b")
        got = row.select(micros_between(F.col("a"), F.col("b")), time_of_day_micros(F.col("b"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == (94_200_500_000, 13_200_500_000)
