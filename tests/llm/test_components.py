"""Connected components against a plain search over the same edges."""

from __future__ import annotations

import numpy as np
import pytest

from logtally.llm.components import components


def plain(edges: list[tuple[int, int]]) -> dict[int, int]:
    lowest = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and lowest[a] != lowest[b]:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                changed = True
    return lowest


def few_links() -> list[tuple[int, int]]:
    return [tuple(map(int, e)) for e in np.random.default_rng(3).integers(0, 3_000, (1_800, 2))]


@pytest.mark.parametrize("edges", [
    [],
    [(5, 5)],
    [(i, i + 1) for i in range(40)],  # a chain
    [(9_000, i) for i in range(3_000)],  # one node holds all edges and is the largest
    [(0, i) for i in range(1, 2_000)] + few_links() + [(i, i + 5_000) for i in range(5_000, 9_000)],
    few_links(),
])
def test_components_match_a_plain_search(spark, edges):
    found = components(spark.createDataFrame(edges, "a BIGINT, b BIGINT")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == plain(edges)
