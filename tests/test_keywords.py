"""Spelling corrections and text lookup of keywords on rows worked out by hand, and by brute force."""

from __future__ import annotations

import random

import pytest

from logtally.plans import keywords

LOG = "keyword STRING, user_id BIGINT"
LINES = "line_id BIGINT, file_name STRING, line_no INT, line STRING"


def searched(spark, counts: dict[str, int]):
    return spark.createDataFrame([(k, u) for k, n in counts.items() for u in range(n)], LOG)


def corrections(df) -> dict:
    return {r.keyword: (r.n_users, r.correction, r.correction_users) for r in df.collect()}


@pytest.mark.parametrize("slip", ["weathr", "weatther", "weathor", "waether", "eather", "weatherr", "weather\U0001f34e"])
def test_every_kind_of_slip_is_put_right(spark, slip):
    got = corrections(keywords.spelling_corrections(searched(spark, {"weather": 20, slip: 2})))
    assert got == {slip: (2, "weather", 20)}


@pytest.mark.parametrize("other", ["wether s", "aewther", "weat", "waethre", "weather2x", "rweathe"])
def test_two_slips_are_another_word(spark, other):
    assert corrections(keywords.spelling_corrections(searched(spark, {"weather": 20, other: 1}))) == {}


def test_correction_has_most_users_then_comes_first(spark):
    counts = {"plant": 1, "plans": 30, "planb": 30, "plane": 29, "plank": 4, "car": 90, "cat": 1}
    assert corrections(keywords.spelling_corrections(searched(spark, counts))) == {"plant": (1, "planb", 30)}


def test_case_white_space_and_repeats_do_not_matter(spark):
    rows = [(k, u) for u in range(10) for k in ("　Train", "train \t", "train")]
    rows += [("TRIAN", 5), ("trian ", 5), ("trian", None), (None, 7)]
    got = corrections(keywords.spelling_corrections(spark.createDataFrame(rows, LOG)))
    assert got == {"trian": (1, "train", 10)}
    assert keywords.spelling_corrections(spark.createDataFrame([], LOG)).collect() == []


def one_slip(a: str, b: str) -> bool:
    """Tries every slip of the keyboard on ``a``."""
    letters = set(a + b)
    tries = {a[:i] + a[i + 1:] for i in range(len(a))}
    tries |= {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    tries |= {a[:i] + c + a[i + 1:] for i in range(len(a)) for c in letters}
    tries |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return a != b and b in tries


def test_corrections_equal_trying_every_slip(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choices("ab", k=rng.randint(5, 8))): rng.choice([1, 1, 2, 3, 15, 20, 31]) for _ in range(150)}
    expected = {}
    for k, n in counts.items():
        better = [(-m, c) for c, m in counts.items() if m >= 10 * n and one_slip(k, c)]
        if better:
            m, c = min(better)
            expected[k] = (n, c, -m)
    assert len(expected) > 20
    assert corrections(keywords.spelling_corrections(searched(spark, counts))) == expected


def test_lookup_needs_every_word_in_any_order(spark):
    lines = [
        ("b.txt", "Tea, hot TEA and cake"), ("b.txt", "cake\twith tea"), ("a.txt", "tea cake"), ("a.txt", "tea cake"),
        ("c.txt", "teacake"), ("c.txt", "cake, then tea"), ("d.txt", "cake: tea"), ("d.txt", ""), ("d.txt", "tea " * 3000),
    ]
    text = spark.createDataFrame([(i, f, i, line) for i, (f, line) in enumerate(lines)], LINES)
    asked = ["cake_tea tea", "TEACAKE", "tea coffee", "?!", "", None]
    got = sorted(tuple(r) for r in keywords.text_lookup(spark.createDataFrame([(k, 1) for k in asked], LOG), text).collect()
                 if r.file_name)
    assert got == [("TEACAKE", 1, "c.txt", 1), ("cake_tea tea", 1, "a.txt", 2), ("cake_tea tea", 2, "b.txt", 2),
                   ("cake_tea tea", 3, "c.txt", 1)]
    without = keywords.text_lookup(spark.createDataFrame([(k, 1) for k in asked], LOG), text).where("file_name IS NULL")
    assert [tuple(r) for r in without.collect()] == [("tea coffee", 1, None, 0)]
    nothing = keywords.text_lookup(spark.createDataFrame([("tea", 1)], LOG), text.limit(0))
    assert [tuple(r) for r in nothing.collect()] == [("tea", 1, None, 0)]
