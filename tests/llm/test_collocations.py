"""Collocations against a plain count of every phrase.

All texts here are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from logtally.llm import collocations

SCHEMA = "n BIGINT, text STRING, lang STRING, phrase STRING"


def plain(rows: list[tuple], longest: int, least: int, most: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = [
                n for other, n in f.items()
                if len(other) > len(phrase) and n >= least
                and any(other[i : i + len(phrase)] == phrase for i in range(len(other)))
            ]
            if any(100 * n >= 50 * a for n in longer):
                continue
            score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for i, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            out.append((lang, i, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def some_rows(seed: int) -> list[tuple]:
    random = np.random.default_rng(seed)
    words = np.array(["New", "york", "city", "of", "THE", "é", "日本", "a'b", "x_1", "hall", "town", "-"])
    marks = np.array([" "] * 12 + ["\t", " \t ", ", ", ".", "\n", "\r\n", " ! ", "\x0b", "\xa0"])
    rows = []
    for i in range(90):
        n = random.integers(1, 60)
        at = np.cumsum(random.choice([1, 1, 1, 2, 5], n)) % len(words)  # some words often follow others
        text = "".join(w + m for w, m in zip(words[at], random.choice(marks, n)))
        rows.append((i, text, ("en", None, "fr")[i % 3], "x"))
    return [*rows, (1, None, "en", "x"), (2, "", "de", "x"), (3, " .. ", "de", "x"), (4, "one", "it", "x"), *rows[:9]]


@pytest.mark.parametrize(("longest", "most"), [(3, 2_000), (4, 5)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, longest, most):
    monkeypatch.setattr(collocations, "PART_BYTES", 2_000)
    rows = some_rows(longest)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = collocations.collocations(docs, longest=longest, most=most)
    expected = plain(rows, longest, 10, most)
    assert expected
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
