"""Sessions, retention, funnel and register on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from logtally.plans import journeys


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def log(spark, rows):
    ddl = "search_id BIGINT, user_id BIGINT, logged_at TIMESTAMP_NTZ, keyword STRING, log_date STRING"
    return spark.createDataFrame([(*r, str(r[2].date())) for r in rows], ddl)


def test_a_gap_of_thirty_minutes_starts_a_session(spark):
    rows = [
        (1, 7, at("2025-10-01T23:50:00"), "a"), (1, 7, at("2025-10-01T23:50:00"), "a"),
        (2, 7, at("2025-10-02T00:19:59.900000"), None), (3, 7, at("2025-10-02T00:49:59.900000"), "b"),
        (4, None, at("2025-10-01T10:00:00"), "a"),
    ]
    got = sorted(tuple(r) for r in journeys.search_sessions(log(spark, rows)).collect())
    assert got == [(7, rows[0][2], 1799, 2, 1), (7, rows[3][2], 0, 1, 1)]


def test_retention_counts_users_by_their_first_week(spark):
    sunday, monday = at("2025-10-05T23:59:00"), at("2025-10-06T00:00:00")
    rows = [(1, 1, sunday, "a"), (2, 2, sunday, "a"), (3, 1, monday, "a"), (4, 3, monday, "a")]
    got = sorted(tuple(r) for r in journeys.weekly_retention(log(spark, rows)).collect())
    first, second = dt.date(2025, 9, 29), dt.date(2025, 10, 6)
    assert got == [(first, 0, 2, 1.0), (first, 1, 1, 0.5), (second, 0, 1, 1.0)]


def test_funnel_counts_only_visitors(spark):
    visits = spark.createDataFrame([("d", 1), ("d", 1), ("d", 2), ("d", 3), ("e", 1)], "visit_day STRING, user_id BIGINT")
    searches = spark.createDataFrame([("d", 1), ("d", 2), ("d", 9)], "log_date STRING, user_id BIGINT")
    sales = spark.createDataFrame([("d", 1), ("d", 3), ("d", None)], "sale_day STRING, user_id BIGINT")
    got = sorted(tuple(r) for r in journeys.visit_funnel(visits, searches, sales).collect())
    assert got == [("d", 3, 2, 1), ("e", 1, 0, 0)]


def test_register_keeps_the_last_record(spark):
    rows = [(1, "old", 20, "students/b", 9, 1), (1, "new", 21, "students/c", 1, 2), (2, "one", 5, "students/a", 1, 3)]
    ddl = "id INT, name STRING, age INT, file_name STRING, line_no INT, line_id BIGINT"
    got = sorted(tuple(r) for r in journeys.student_register(spark.createDataFrame(rows, ddl)).collect())
    assert got == [(1, "new", 21), (2, "one", 5)]
