"""Near duplicates in clusters that are too large for one task.

All texts here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import sketch_join


def groups(texts: list[str], size: int, percent: int) -> dict[int, int]:
    """The smallest text that each reaches, by comparing all pairs."""
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or {tuple(words)})
    root = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if root[a] != root[b] and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return dict(enumerate(root))


@pytest.mark.parametrize("seed", range(2))
def test_large_clusters_match_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(sketch_join, "BLOCK_DOCS", 12)
    random = np.random.default_rng(seed)
    # So short that their sketches have few cells, and most texts of a size meet in one cluster.
    texts = [" ".join(random.choice(list("abcdef"), random.integers(2, 9))) for _ in range(250)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").repartition(4)
    found = {r.doc_id: r.component_id for r in sketch_join.near_duplicates(docs, 2, 70).collect()}
    want = groups(texts, 2, 70)
    assert found == want
    assert 10 < len(set(want.values())) < 240


def test_work_grows_with_the_number_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(sketch_join, "BLOCK_DOCS", 60)
    read_sets, seen = sketch_join.read_sets, []

    def counted(docs, wanted, size):
        seen.append(wanted.agg(F.sum(F.size("places"))).first()[0] or 0)
        return read_sets(docs, wanted, size)

    monkeypatch.setattr(sketch_join, "read_sets", counted)
    work = []
    for n in (500, 2_000):
        words = np.array([f"word{i}" for i in range(150)])
        rows = [(i, " ".join(np.where(np.arange(150) == i % 150, f"own{i}", words))) for i in range(n)]
        seen.clear()
        found = sketch_join.near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
        assert {r.component_id for r in found} == {0}
        work.append(sum(seen))
    assert work[1] < 5 * work[0]
