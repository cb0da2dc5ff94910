"""Reports on the search log, with results derived by hand from eight rows."""

from __future__ import annotations

import pytest

from logtally.plans import search

# search id, time of the search, minutes until it arrived, user, keyword, city, platform, version
SEARCHES = [
    (1, "2025-03-03 08:10", 5, 1, "tea", "Bonn", "android", "1.0"),
    (1, "2025-03-03 08:10", 5, 1, "tea", "Bonn", "android", "1.0"),  # delivered twice
    (2, "2025-03-03 08:50", 120, 1, "Tea ", "bonn", "android", "1.1"),
    (3, "2025-03-04 09:00", 60, 2, "tea", "Ulm", "android", "1.1"),
    (4, "2025-03-11 09:00", 1, 2, "tea", None, "ios", None),
    (5, "2025-03-11 10:00", 1, None, "tea", None, None, None),
    (6, "2025-03-11 10:30", 61, 3, None, None, "ios", "2"),
    (7, "2025-03-25 10:30", 0, 3, "tea", None, "ios", "2"),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = spark.createDataFrame(
        SEARCHES,
        "search_id BIGINT, at STRING, minutes INT, user_id BIGINT, keyword STRING, city STRING, "
        "platform STRING, version STRING",
    )
    return rows.selectExpr(
        "search_id", "CAST(at AS TIMESTAMP_NTZ) AS logged_at",
        "CAST(at AS TIMESTAMP_NTZ) + make_dt_interval(0, 0, minutes) AS received_at",
        "user_id", "keyword", "city", "platform", "version", "left(at, 10) AS log_date",
    )


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_weekly_trend_compares_with_the_week_before(log):
    trend = search.weekly_keyword_trend(log).selectExpr("string(week_start) AS week", "*")
    assert rows(trend, "week", "keyword", "uv", "prev_uv", "change") == {
        ("2025-03-03", "tea", 2, 0, 2),
        ("2025-03-03", "Tea ", 1, 0, 1),
        ("2025-03-10", "tea", 1, 2, -1),
        ("2025-03-24", "tea", 1, 0, 1),  # nobody searched for it in the week before
    }


def test_version_shares_are_of_the_platforms_users(log):
    assert rows(search.version_adoption(log), "log_date", "platform", "version", "n_users", "share") == {
        ("2025-03-03", "android", "1.0", 1, 1.0),
        ("2025-03-03", "android", "1.1", 1, 1.0),
        ("2025-03-04", "android", "1.1", 1, 1.0),
        ("2025-03-11", "ios", None, 1, 0.5),
        ("2025-03-11", "ios", "2", 1, 0.5),
        ("2025-03-11", None, None, 0, None),
        ("2025-03-25", "ios", "2", 1, 1.0),
    }


def test_first_searches_of_users_and_keywords(log):
    assert rows(search.daily_new_searchers(log), "log_date", "new_users") == {
        ("2025-03-03", 1), ("2025-03-04", 1), ("2025-03-11", 1),
    }
    assert rows(search.keyword_first_seen(log), "keyword", "first_day", "first_day_uv") == {
        ("tea", "2025-03-03", 1), ("Tea ", "2025-03-03", 1),
    }


def test_spellings_of_a_value_are_listed_together(log):
    for report, expected in (
        (search.keyword_case_variants(log), ("tea", ["Tea ", "tea"], 7)),
        (search.written_variants(log, "city"), ("bonn", ["Bonn", "bonn"], 3)),
    ):
        assert [tuple(r) for r in report.collect()] == [expected]


def test_a_search_is_late_after_more_than_an_hour(log):
    assert rows(
        search.late_arrival_report(log, by=["platform"]),
        "log_date", "platform", "n_searches", "n_late", "max_delay_seconds",
    ) == {
        ("2025-03-03", "android", 2, 1, 7200),
        ("2025-03-04", "android", 1, 0, 3600),
        ("2025-03-11", "ios", 2, 1, 3660),
        ("2025-03-11", None, 1, 0, 60),
        ("2025-03-25", "ios", 1, 0, 0),
    }


def test_hours_and_versions_count_searches_and_rows(log):
    assert ("2025-03-03", 8, 2, 1) in rows(
        search.hourly_search_volume(log), "log_date", "hour", "n_searches", "n_users"
    )
    assert ("2025-03-03", "android", "1.0", 2, 1) in rows(
        search.searches_per_platform_version(log), "log_date", "platform", "version", "n_rows", "n_users"
    )
