"""Property checks against brute-force models, on generated rows."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.functions.text import java_split, utf16_length
from logtally.operators.joins import cogroup
from logtally.plans import landing, text
from logtally.sources.landing import parse_visits, valid_rows


def split_model(s: str, sep: str) -> list[str]:
    """Java's String.split with a literal separator and no limit."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINE = st.text(alphabet=st.sampled_from(["a", "b", " ", ",", "\t", "\r", "　", "\U0001F600"]),
               max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=60), st.sampled_from([" ", ","]))
def test_java_split_matches_the_model(spark, lines, sep):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i INT, s STRING")
    got = {r.i: r.f for r in df.select("i", java_split(F.col("s"), sep).alias("f")).collect()}
    assert [got[i] for i in range(len(lines))] == [split_model(s, sep) for s in lines]


@settings(max_examples=5, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=60))
def test_word_counts_sum_to_tokens_under_any_partitioning(spark, lines):
    rows = [(i, "f", i, s) for i, s in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no INT, line STRING")
    expected = Counter(w for s in lines for w in split_model(s, " "))
    for parts in (1, 5):
        counts = {r.word: r["count"] for r in text.word_count(df.repartition(parts)).collect()}
        assert counts == dict(expected)
    assert text.line_tokens(df).count() == sum(expected.values())
    lengths = df.select(utf16_length(F.col("line")).alias("n")).collect()
    assert [r.n for r in lengths] == [len(s.encode("utf-16-le")) // 2 for s in lines]


VISIT = st.tuples(st.sampled_from(["d1", "d2", "d3"]),
                  st.sampled_from(["1", "2", "3", "007", " 4", "guest", "", "-5"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(VISIT, min_size=1, max_size=80))
def test_visitors_obey_uv_at_most_pv(spark, visits):
    texts = [f"{d},{u}" for d, u in visits]
    rows = [(i, "visits/p/b.csv", i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no INT, line STRING")
    got = {r.visit_day: (r.pv, r.uv) for r in
           landing.daily_visitors(valid_rows(parse_visits(df))).collect()}
    expected: dict[str, tuple[int, set]] = {}
    for d, u in visits:
        if u.isdigit():
            pv, users = expected.get(d, (0, set()))
            expected[d] = (pv + 1, users | {int(u)})
    assert got == {d: (pv, len(users)) for d, (pv, users) in expected.items()}
    assert all(1 <= uv <= pv for pv, uv in got.values())


KEYS = st.sampled_from([None, 1, 2, 3])
VALS = st.sampled_from([None, -1, 0, 5, 5, 9])


def _sorted_nulls_first(values):
    return sorted(values, key=lambda v: (v is not None, v if v is not None else 0))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(KEYS, VALS), max_size=40), st.lists(st.tuples(KEYS, VALS), max_size=40))
def test_cogroup_matches_the_model(spark, left_rows, right_rows):
    left = spark.createDataFrame(left_rows, "k INT, a INT")
    right = spark.createDataFrame(right_rows, "k INT, b INT")
    got = {r.k: (r.la, r.lb) for r in cogroup(left, right, "k", "a", "b", "la", "lb").collect()}
    keys = {k for k, _ in left_rows} | {k for k, _ in right_rows}
    expected = {
        k: (_sorted_nulls_first([v for kk, v in left_rows if kk == k]),
            _sorted_nulls_first([v for kk, v in right_rows if kk == k]))
        for k in keys
    }
    assert got == expected
