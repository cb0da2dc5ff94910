"""Sequences in pieces against plain loops, with one user who owns a third of the rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.functions.dates import hour_number
from logtally.operators.sequences import carry_last, join_latest
from logtally.plans import journeys

LOG = "search_id BIGINT, user_id BIGINT, logged_at TIMESTAMP_NTZ, keyword STRING"
START = dt.datetime(2025, 10, 1)
HALF_HOUR = dt.timedelta(minutes=30)


@pytest.fixture(scope="module")
def searches() -> list[tuple]:
    random = np.random.default_rng(11)
    rows = []
    for i in range(900):
        user = 1 if i % 3 == 0 else int(random.integers(2, 30))
        # Whole minutes, so that some searches share a time and some gaps are exactly half an hour.
        at = START + dt.timedelta(minutes=int(random.integers(0, 6_000 if user == 1 else 2_000)))
        rows.append((i, user if i % 50 else None, at, [None, "a", "b", "ü", "B"][int(random.integers(0, 5))]))
    return rows


@pytest.fixture(scope="module")
def log(spark, searches):
    return spark.createDataFrame([*searches, *searches[:60]], LOG).repartition(5)


def by_user(searches: list[tuple]) -> dict[int, list[tuple]]:
    users = defaultdict(list)
    for row in sorted(searches, key=lambda r: (r[2], r[0])):
        if row[1] is not None:
            users[row[1]].append(row)
    return users


def test_sessions_go_on_across_pieces(log, searches):
    expected = []
    for user, rows in by_user(searches).items():
        sessions = [[rows[0]]]
        for before, row in zip(rows, rows[1:]):
            if row[2] - before[2] < HALF_HOUR:
                sessions[-1].append(row)
            else:
                sessions.append([row])
        for s in sessions:
            seconds = int((s[-1][2] - s[0][2]).total_seconds())
            expected.append((user, s[0][2], seconds, len(s), len({r[3] for r in s} - {None})))
    assert any(seconds > 7_200 for _, _, seconds, _, _ in expected)
    assert sorted(tuple(r) for r in journeys.search_sessions(log).collect()) == sorted(expected)


def test_suggestions_count_users_once_for_each_step(log, searches):
    steps = Counter()
    for rows in by_user([r for r in searches if r[3] is not None]).values():
        steps.update({
            (before[3], row[3]) for before, row in zip(rows, rows[1:])
            if row[2] - before[2] < HALF_HOUR and row[3] != before[3]
        })
    expected = []
    for keyword in {k for k, _ in steps}:
        best = sorted((-n, following.encode()) for (k, following), n in steps.items() if k == keyword)[:2]
        expected += [(keyword, i, f.decode(), -n) for i, (n, f) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in journeys.next_keywords(log, n=2).collect()) == sorted(expected)


def test_sales_go_to_the_latest_keyword(spark, log, searches):
    random = np.random.default_rng(3)
    days = [(START + dt.timedelta(days=int(d))).date() for d in random.integers(-1, 5, 200)]
    users = [int(u) for u in random.integers(1, 40, 200)]
    sales = [(u, d, i) for i, (u, d) in enumerate(zip(users, days))]
    expected = defaultdict(lambda: [0, 0])
    known = by_user([r for r in searches if r[3] is not None])
    for user, day, amount in sales:
        earlier = [r for r in known.get(user, []) if r[2].date() <= day]
        total = expected[earlier[-1][3] if earlier else None]
        total[0] += 1
        total[1] += amount
    table = spark.createDataFrame(sales, "user_id BIGINT, sale_day DATE, amount INT")
    got = journeys.keyword_sales(table.withColumn("amount", F.col("amount").cast("decimal(18,2)")), log)
    assert {r.keyword: [r.n_sales, r.revenue] for r in got.collect()} == expected


def test_a_busy_user_is_never_sorted_as_a_whole(log):
    """The largest group of the row window is a piece; only the list of pieces is sorted by user."""
    hour = hour_number(F.col("logged_at"))
    carried = carry_last(log.where("user_id = 1"), ["user_id"], hour, ["logged_at", "search_id"], "keyword", "last")
    plan = carried._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 2 and sum("_piece#" in w.rsplit("], [", 2)[-2] for w in windows) == 1
    assert log.where("user_id = 1").groupBy(hour).count().agg(F.max("count")).first()[0] < 20


def test_latest_takes_the_largest_of_equal_times(spark):
    left = spark.createDataFrame([(1, 5, "x"), (1, 1, "y"), (2, 9, "z")], "k INT, at INT, own STRING")
    right = spark.createDataFrame([(1, 5, "b"), (1, 5, "a"), (1, 6, "c"), (2, 3, None)], "k INT, at INT, v STRING")
    got = join_latest(left, right, ["k"], "at", F.floor(F.col("at") / 2), "v")
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, "y", None), (1, 5, "x", "b"), (2, 9, "z", None)]
