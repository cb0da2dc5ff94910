"""Operators on small rows built here, checked against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from logtally.functions.records import row_to_map
from logtally.operators.aggregates import sorted_value_lists, sorted_values
from logtally.operators.filters import filter_by_allow_lists, filter_in
from logtally.operators.joins import cogroup, join_on, semi_join_distinct
from logtally.operators.ranking import rank_groups_by_total, top_rows_per_group, with_position
from logtally.operators.sketches import approx_quantiles_by_key, heavy_hitters_by_key
from logtally.plans.landing import class_top_scores


def test_allow_lists_and_membership(spark):
    rows = [("beijing", "android", "1.0"), ("Beijing", "android", "1.0"),
            (None, "android", "1.0"), ("beijing", "iphone", "2.0"), ("beijing", None, " 2.0")]
    df = spark.createDataFrame(rows, "city STRING, platform STRING, version STRING")
    kept = filter_by_allow_lists(df, {"city": ["beijing"], "platform": [], "version": ["1.0", "2.0"]})
    assert sorted(kept.collect()) == sorted([rows[0], rows[3]])
    assert filter_by_allow_lists(df, {"city": []}).count() == 5
    assert filter_in(df, "city", []).count() == 0
    assert filter_in(df, "city", ["Beijing"]).count() == 1


def test_top_rows_ties_are_stable_under_repartitioning(spark):
    rows = [("d1", k, 5) for k in "dcba"] + [("d2", "x", 1)]
    df = spark.createDataFrame(rows, "day STRING, keyword STRING, uv BIGINT")
    for parts in (1, 3, 7):
        top = top_rows_per_group(
            df.repartition(parts), ["day"], [F.col("uv").desc(), F.col("keyword").asc()], 3, "rank"
        )
        got = sorted((r.day, r.keyword, r["rank"]) for r in top.collect())
        assert got == [("d1", "a", 1), ("d1", "b", 2), ("d1", "c", 3), ("d2", "x", 1)]


def test_group_totals_and_ranks(spark):
    rows = [("d1", 3), ("d1", 4), ("d2", 10), ("d3", 7)]
    df = spark.createDataFrame(rows, "day STRING, uv BIGINT")
    got = sorted(tuple(r) for r in rank_groups_by_total(df, ["day"], "uv", "t", "r").collect())
    assert got == [("d1", 3, 7, 2), ("d1", 4, 7, 2), ("d2", 10, 10, 1), ("d3", 7, 7, 3)]


def test_with_position_matches_a_sort(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(-3, 3), rnd.choice("abc"), i) for i in range(500)]
    df = spark.createDataFrame(rows, "score INT, cls STRING, id BIGINT").repartition(6)
    order = [F.col("score").desc(), F.col("cls").asc(), F.col("id").asc()]
    got = sorted((r.position, r.id) for r in with_position(df, order).collect())
    expected = sorted(rows, key=lambda t: (-t[0], t[1], t[2]))
    assert got == [(i + 1, t[2]) for i, t in enumerate(expected)]


def test_cogroup_keeps_nulls_and_missing_sides(spark):
    left = spark.createDataFrame([(3, "ann"), (8, "bo"), (8, "al"), (None, "n")],
                                 "id INT, name STRING")
    right = spark.createDataFrame([(3, None), (9, 4), (9, 2), (None, 1)],
                                  "id INT, score INT")
    got = {r.id: (r.names, r.scores) for r in
           cogroup(left, right, "id", "name", "score", "names", "scores").collect()}
    assert got[3] == (["ann"], [None])
    assert got[8] == (["al", "bo"], [])
    assert got[9] == ([], [2, 4])
    assert got[None] == (["n"], [1])


def test_sorted_values_keeps_nulls_first(spark):
    df = spark.createDataFrame([("x", 3), ("x", None), ("x", 1), ("x", 3)], "k STRING, v INT")
    assert df.groupBy("k").agg(sorted_values("v").alias("v")).first().v == [None, 1, 3, 3]


def test_semi_join_ignores_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "user_id BIGINT, n STRING")
    right = spark.createDataFrame([(1,), (1,), (None,)], "user_id BIGINT")
    assert [r.n for r in semi_join_distinct(left, right, ["user_id"]).collect()] == ["a"]


def test_heavy_hitters_against_counts(spark):
    rnd = random.Random(3)
    rows = [("d", "hot" if rnd.random() < 0.3 else f"k{rnd.randint(0, 300)}") for _ in range(3000)]
    rows += [("d", None)] * 50
    df = spark.createDataFrame(rows, "day STRING, kw STRING")
    got = {r.kw: r.approx_count for r in heavy_hitters_by_key(df, ["day"], "kw", 0.01).collect()}
    counts = Counter(k for _, k in rows if k is not None)
    total = sum(counts.values())
    must = {k for k, c in counts.items() if c >= 0.01 * total}
    assert must <= set(got)
    assert all(counts[k] >= 0.005 * total and abs(got[k] - counts[k]) <= 0.1 * counts[k]
               for k in got)


def test_quantiles_are_members_within_rank_error(spark):
    rnd = random.Random(9)
    rows = [("d", float(rnd.randint(0, 10_000)) / 100) for _ in range(4000)]
    df = spark.createDataFrame(rows, "day STRING, amount DOUBLE")
    q = approx_quantiles_by_key(df, ["day"], "amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    row = q.first()
    values = sorted(v for _, v in rows)
    n = len(values)
    for p, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert got in values
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        exact = p * n
        assert min(abs(r - exact) for r in ranks) <= 0.01 * n + 1


def test_grouped_lists_survive_repartitioning(spark):
    rows = [("p", 3), ("q", -1), ("p", 3), ("p", 0)]
    df = spark.createDataFrame(rows, "cls STRING, score INT")
    sums = defaultdict(int)
    for c, s in rows:
        sums[c] += s
    for parts in (1, 4):
        out = df.repartition(parts).groupBy("cls").agg(
            F.sum("score").alias("t"), sorted_values("score").alias("l")
        )
        got = {r.cls: (r.t, r.l) for r in out.collect()}
        assert got == {"p": (6, [0, 3, 3]), "q": (-1, [-1])}


def test_null_safe_join_matches_null_keys_only_when_asked(spark):
    left = spark.createDataFrame([(1, "a"), (None, "n")], "k INT, l STRING")
    right = spark.createDataFrame([(1, 10), (1, 11), (None, None)], "k INT, r INT")
    plain = sorted(tuple(r) for r in join_on(left, right, ["k"]).collect())
    assert plain == [(1, "a", 10), (1, "a", 11)]
    safe = sorted(join_on(left, right, ["k"], null_safe=True).collect(), key=str)
    assert sorted(map(tuple, safe), key=str) == sorted(
        [(1, "a", 10), (1, "a", 11), (None, "n", None)], key=str)


def test_top_scores_padding(spark):
    rows = spark.createDataFrame([("x", 9, 1), ("x", 9, 2), ("x", 7, 3), ("x", 1, 4), ("y", 5, 5)],
                                 "class STRING, score INT, line_id BIGINT")
    got = {r["class"]: r.top_scores for r in class_top_scores(rows, pad=True).collect()}
    assert got == {"x": [9, 9, 7], "y": [5, None, None]}


def test_row_to_map(spark):
    df = spark.createDataFrame([("leo", 17), ("tom", None)], "name STRING, age INT")
    got = [r.m for r in df.select(row_to_map("name", "age").alias("m")).collect()]
    assert got == [{"name": "leo", "age": "17"}, {"name": "tom", "age": None}]


def test_sorted_value_lists_from_counted_runs(spark):
    rows = [("hot", 5)] * 300 + [("hot", None)] * 2 + [("hot", 1)] * 3 + [("cold", 7)]
    df = spark.createDataFrame(rows, "k STRING, v INT").repartition(5)
    up = {r.k: r.vs for r in sorted_value_lists(df, ["k"], "v", "vs").collect()}
    assert up == {"hot": [None, None, 1, 1, 1] + [5] * 300, "cold": [7]}
    down = {r.k: r.vs for r in sorted_value_lists(df, ["k"], "v", "vs", True).collect()}
    assert down["hot"] == [5] * 300 + [1, 1, 1, None, None]
