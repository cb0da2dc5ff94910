"""Stored history, nightly runs, field inventory and records on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest

from logtally.plans import history, journeys, students
from logtally.runtime import fresh_dir
from logtally.sources.files import change_records
from logtally.sources.jsonlines import corrupt_lines
from logtally.sources.landing import Student

LOG = (
    "search_id BIGINT, log_date STRING, logged_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, user_id BIGINT, "
    "keyword STRING, city STRING, platform STRING, version STRING"
)
JSON = "line_id BIGINT, file_name STRING, line_no INT, line STRING"


def search(i: int, user: int | None, at: str, received: str | None = None) -> tuple:
    time = dt.datetime.fromisoformat(at)
    return (i, at[:10], time, dt.datetime.fromisoformat(received or at), user, "k", None, None, None)


@pytest.fixture
def many_files(spark):
    """Small range partitions stay apart, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_history_files_read_in_name_order_are_sorted(spark, many_files):
    # One user owns half of the rows, so their history runs over several files.
    rows = [search(i, (10, None, 9, 10)[i % 4], f"2025-10-01T0{i % 7}:00:00") for i in range(400)]
    path = fresh_dir(spark, "history-test")
    history.write_user_history(spark.createDataFrame(rows + rows[:50], LOG).repartition(7), path)
    files = sorted(glob.glob(f"{path.removeprefix('file:')}/part-*"))
    got = [row for f in files for row in pq.read_table(f).select(["position", "search_id"]).to_pylist()]
    expected = sorted(rows, key=lambda r: (r[4] is None, r[4] or 0, r[2], r[0]))
    assert [(r["position"], r["search_id"]) for r in got] == [(i, r[0]) for i, r in enumerate(expected, 1)]
    assert len(files) > 1


def test_a_run_covers_what_came_before_its_own_time(spark):
    rows = [
        search(1, 1, "2025-10-01T10:00:00"), search(2, 1, "2025-10-01T10:00:00", "2025-10-01T19:52:59.999999"),
        search(3, 1, "2025-10-01T10:00:00", "2025-10-01T19:53:00"), search(4, 1, "2025-10-02T01:00:00"),
    ]
    log = spark.createDataFrame(rows + rows[:1], LOG)
    expected = [
        ("2025-10-01 19:53:00", "2025-10-01", 2, 2), ("2025-10-02 19:53:00", "2025-10-01", 1, 3),
        ("2025-10-02 19:53:00", "2025-10-02", 1, 1),
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/Sao_Paulo", "Asia/Kathmandu"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert sorted(tuple(r) for r in history.nightly_changes(log).collect()) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_inventory_tells_all_value_types_apart(spark):
    lines = [
        '{"a": "1", "b": 1, "c": 1.0, "d": 1e2, "e": null, "f": {"a": 1}, "g": [1], "h": true, "": 0}',
        '{"b": 12345678901234567890, "c": 12345678901234567890.0, "A": -0, "\\u00e9": ""}',
        '{"b": 123456789012345678901234567890123456789012345}', "{}", "[1]", '{"b": 1} x', "", '{"b": 2, "b": 3}',
    ]
    rows = [(i, "people/x/f.json", i, line) for i, line in enumerate(lines)]
    got = {(r.kind, r.field, r.value_type): r.n_lines for r in
           students.json_field_inventory(spark.createDataFrame(rows, JSON)).collect()}
    expected = {"a": "string", "b": "integer", "c": "fraction", "d": "fraction", "e": "null", "f": "object",
                "g": "array", "h": "boolean", "": "integer", "A": "integer", "é": "string"}
    assert got == {("people", f, t): {"b": 4, "c": 2}.get(f, 1) for f, t in expected.items()}


def test_an_object_may_repeat_a_key(spark):
    lines = spark.createDataFrame([(1, "people/f", 1, '{"name": "x", "name": "y"}'), (2, "people/f", 2, '{"name"')], JSON)
    assert [r.line_id for r in corrupt_lines(lines).collect()] == [2]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_records_are_matched_by_field_name(spark):
    rows = spark.createDataFrame([(7, "x", 20, "Ada"), (None, "y", 30, None)], "age INT, other STRING, id INT, name STRING")

    def older(student: Student) -> Student | None:
        return Student(student.id, student.name, student.age + 1) if student.age else None

    changed = change_records(rows, Student, older)
    assert changed.columns == ["id", "name", "age"]
    assert [tuple(r) for r in changed.collect()] == [(20, "Ada", 8)]


def test_register_rows_are_student_records(spark):
    rows = [(1, None, 21, "students/c", 1, 2), (1, "old", 20, "students/b", 9, 1)]
    ddl = "id INT, name STRING, age INT, file_name STRING, line_no INT, line_id BIGINT"
    register = journeys.student_register(spark.createDataFrame(rows, ddl))
    assert [tuple(r) for r in register.collect()] == [(1, None, 21)]


def test_unmatched_names_find_their_likely_details(spark):
    scores = spark.createDataFrame([("ann ",), ("ann ",), ("Ann",), ("bob",)], "name STRING")
    infos = spark.createDataFrame([("Ann",), ("ANN",), ("ANN",), ("b ob",)], "name STRING")
    got = sorted(tuple(r) for r in students.unmatched_names(scores, infos).collect())
    assert got == [("ann ", 2, ["ANN", "Ann"]), ("bob", 1, [])]
