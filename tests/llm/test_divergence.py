"""Source divergence against a plain count, also with digests that many terms share.

All texts here are made up for the tests.
"""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from logtally.llm.divergence import NO_LETTER, divergence, shares, slice_counts
from logtally.llm.words import split_words, text_bytes

SCHEMA = "source STRING, text STRING, lang STRING, n INT, digest INT"


def plain(rows: list[tuple], least_docs: int, top: int) -> set[tuple]:
    """The same audit, term by term."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for source, text, lang, *_ in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def share(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        of_lang = share(whole)
        p = {s: share(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources - {s}]
            terms = [
                (-((p[s][t] - of_lang[t]) ** 2 // of_lang[t]), t)
                for t in kept
                if counts[lang, s][t] and p[s][t] > of_lang[t]
            ]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda f: (f[0], f[1].encode()))
                out |= {
                    (lang, s, part, item, -value, i)
                    for i, (value, item) in enumerate(ranked, 1)
                    if part == "pair" or i <= top
                }
    return out


def some_rows() -> list[tuple]:
    random = np.random.default_rng(5)
    words = [f"{a}{b}" for a in "abcdEFGHéß日" for b in ("x", "Yz", "é", "ok", "ü")]
    weights = 1 / np.arange(1, len(words) + 1)
    rows = []
    for i in range(150):
        text = "; ".join(random.choice(words, random.integers(1, 40), p=weights / weights.sum()))
        rows.append((f"s{i % 5}", text, ("en", "fr")[i % 3 > 0], i, 1))
    odd = [(None, None, None, 0, 0), ("s9", "", "en", 0, 0), ("s1", "rare 123 _", "xx", 0, 0), ("s2", "RARE", "xx", 0, 0)]
    return rows + odd + rows[:20]


def test_divergence_equals_a_plain_audit(spark):
    rows = some_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = [tuple(r) for r in divergence(docs, top_terms=7).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(rows, 3, 7)


def test_terms_that_share_a_digest_are_counted_apart(spark):
    rows = some_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    got = divergence(docs, top_terms=7, digest=lambda c: F.xxhash64(c) % 16)
    assert {tuple(r) for r in got.collect()} == plain(rows, 3, 7)


def test_an_empty_table_has_no_groups(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_are_exact_beyond_64_bits():
    counts, totals = np.array([[0, 7, 12 * 10**12]]), np.array([3, 10**10, 13 * 10**12])
    expected = [1 + 10**9 * (int(c) + 1) // int(t) for c, t in zip(counts[0], totals)]
    assert shares(counts, totals).tolist() == [expected]


def test_counting_takes_little_memory_beside_the_text():
    texts = pa.array([row[1] for row in some_rows()] * 20, pa.string())
    batch = pa.record_batch({
        "text": texts, "lang": pa.array(["en"] * len(texts)), "source": pa.array(["a", "b"] * (len(texts) // 2))
    })
    for work in (lambda: split_words(text_bytes(texts), NO_LETTER), lambda: slice_counts(batch)):
        tracemalloc.start()
        work()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 12 * texts.nbytes
