"""Erased users, the log for outside analysts, and copies of landed files."""

from __future__ import annotations

import collections
import hmac

import pytest

from logtally.plans import landing, privacy
from logtally.runtime import fresh_dir
from logtally.sources.tables import SCHEMAS, read_table

SECRET = "made up for this test"
LINES = SCHEMAS["landing_lines"]


def test_lines_of_erased_users_go_even_if_invalid(spark):
    profiles = spark.createDataFrame(
        [(7, 12), (8, 13), (9, None), (10, 3)], "user_id BIGINT, age INT")
    log = spark.createDataFrame([(1, 7), (1, 7), (2, 8), (3, None), (4, 9)], "search_id BIGINT, user_id BIGINT")
    landed = [
        ("visits/a", "2025-10-01,7"), ("visits/a", "x, 007 ,more"), ("visits/a", "7,8"), ("visits/a", "7"),
        ("sales/a", "2025-10-01,n/a,7"), ("sales/a", "2025-10-01,7"), ("sales/a", "7,7,9"), ("sales/a", "d,1.00,+7"),
        ("students/a", "1,7,7"), ("visits/a", ""), ("visits/a", "d,7"), ("visits/a", "d,7"),
    ]
    lines = spark.createDataFrame([(i, f, i, line) for i, (f, line) in enumerate(landed)], LINES)
    path = fresh_dir(spark, "erase-test")
    report = privacy.erase_users(profiles, log, lines, path)
    assert sorted(map(tuple, report.collect())) == [(7, 2, 4, 1), (10, 0, 0, 0)]
    left = spark.read.parquet(f"{path}/landing_lines.parquet")
    assert sorted(r.line_id for r in left.collect()) == [2, 3, 5, 6, 7, 8, 9]
    assert sorted(r.search_id for r in spark.read.parquet(f"{path}/search_log.parquet").collect()) == [2, 3, 4]
    assert sorted(r.user_id for r in spark.read.parquet(f"{path}/user_profiles.parquet").collect()) == [8, 9]


def test_erasing_again_finds_nothing(spark, odd):
    tables = ("user_profiles", "search_log", "landing_lines")
    path = fresh_dir(spark, "erase-test")
    report = privacy.erase_users(*[read_table(spark, odd, t) for t in tables], path, min_age=30).collect()
    before, after = ({t: read_table(spark, root, t).count() for t in tables} for root in (odd, path))
    assert report and before["search_log"] - after["search_log"] == sum(r.n_searches for r in report)
    assert before["landing_lines"] - after["landing_lines"] == sum(r.n_visits + r.n_sales for r in report)
    again = privacy.erase_users(*[read_table(spark, path, t) for t in tables], fresh_dir(spark, "erase-test"), min_age=30)
    assert again.collect() == []


def test_shared_log_hides_users_and_rare_keywords(spark, odd):
    shared = privacy.run_shareable_search_log(spark, odd, SECRET)
    assert shared.columns == ["log_date", "user_code", "keyword", "city", "platform", "version"]
    searches = {r.search_id: r for r in read_table(spark, odd, "search_log").collect()}
    users = collections.defaultdict(set)
    for r in searches.values():
        if r.user_id is not None:
            users[r.keyword].add(r.user_id)

    def code(user):
        return None if user is None else hmac.new(SECRET.encode(), str(user).encode(), "sha256").hexdigest()

    expected = collections.Counter(
        (r.log_date, code(r.user_id), r.keyword if len(users[r.keyword]) >= 10 else None, r.city, r.platform, r.version)
        for r in searches.values()
    )
    assert collections.Counter(map(tuple, shared.collect())) == expected
    assert any(row[2] for row in expected)


def test_the_secret_stays_out_of_the_plan(spark, odd, capsys):
    shared = privacy.shareable_log(read_table(spark, odd, "search_log"), SECRET)
    shared.explain("extended")
    plan = capsys.readouterr().out
    assert "user_code" in plan and SECRET not in plan
    with pytest.raises(ValueError):
        privacy.shareable_log(read_table(spark, odd, "search_log"), "short")


def test_file_copies_compare_numbered_lines(spark):
    files = {
        "a/1": [(1, "x"), (2, ""), (4, "y")], "b/1": [(4, "y"), (1, "x"), (2, "")], "b/2": [(1, "x"), (2, ""), (3, "y")],
        "c/1": [(1, "x"), (1, "x"), (2, "y")], "c/2": [(1, "x"), (2, "y"), (2, "y")], "c/3": [(2, "y"), (1, "x"), (1, "x")],
        "d/1": [(3, "X")], "d/2": [(0, "x"), (-1, "x")],
    }
    rows = [(i, f, n, line) for f, lines in files.items() for i, (n, line) in enumerate(lines)]
    got = {r.file_name: tuple(r)[1:] for r in landing.landed_file_copies(spark.createDataFrame(rows, LINES)).collect()}
    assert got == {
        "a/1": (3, 1, None), "b/1": (3, 1, "a/1"), "b/2": (3, 0, None), "c/1": (3, 0, None), "c/2": (3, 0, None),
        "c/3": (3, 0, "c/1"), "d/1": (1, 2, None), "d/2": (2, 0, None),
    }
